"""Pack documents into as few fixed-length training sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999): fill one sequence at a time with the
combination of remaining pieces that leaves the least unused space. Pieces of equal length are
interchangeable, so the search needs only a length histogram, whose size is bounded by the sequence
length. A corpus of any size can therefore be planned at once, and Spark then assigns each piece its
position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when, xxhash64

from plaudit.llm.frames import documents, unwrap_rows, wrap_rows
from plaudit.llm.scratch import stored
from plaudit.llm.skew import numbered, salt
from plaudit.llm.texts import chunk_text_batches
from plaudit.llm.tokenization import ID_BYTES, Encoder
from plaudit.operators.lookup import Lookup

SEQUENCE_LENGTH = 4096

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_PIECES_PER_BATCH = 512

# Each plan row assigns the pieces of one length ranked in ``[first_place, end_place)`` to sequences
# starting at ``first_sequence``. Each gets ``per_sequence`` adjacent pieces from ``first_offset``.
_PLAN_COLUMNS = (
    "length",
    "first_place",
    "end_place",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    max_length: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only results longer than ``max_length``.

    See :class:`~plaudit.llm.tokenization.Encoder` for ``tokenizer`` and ``by_word``. The output
    follows :data:`PIECE_SCHEMA`, where ``start`` is the piece's token offset in the document and
    ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``eos_id``. Long texts are never
    truncated. Every row yields its own pieces, even if its id is null or duplicated.
    """
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    max_piece_bytes = max_length * ID_BYTES
    column_names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer, by_word)
        for batch in chunk_text_batches(batches, encoder.portion_bytes):
            encoded = (ids + eos_bytes for ids in encoder.encode(batch["text"]))
            for ids, doc_id in zip(encoded, batch["doc_id"].to_pylist()):
                for piece_index, byte_offset in enumerate(
                    range(0, len(ids), max_piece_bytes)
                ):
                    piece = ids[byte_offset : byte_offset + max_piece_bytes]
                    yield doc_id, piece_index, byte_offset // ID_BYTES, len(
                        piece
                    ) // ID_BYTES, piece

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_pieces(batches)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), _PIECE_TYPES)), column_names
            )

    texts = documents(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and ``length`` and passes other columns through, so pieces can be
    packed without their token ids. Pieces of equal length are ordered by row hash, and duplicate
    rows each get a position. Raises ValueError if a length is null or outside 1 to ``max_length``.
    """
    wrapped = wrap_rows(stored(pieces, "pieces"), length="bigint(length)")
    is_valid = col("length").between(1, max_length)
    counts = dict(wrapped.groupBy(when(is_valid, col("length"))).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are not 1 to {max_length} tokens long")
    plan_rows = np.array(list(_plan_packing(counts, max_length)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan = Lookup.of_numbers(
        pieces.sparkSession, pa.table(dict(zip(_PLAN_COLUMNS, plan_rows.T)))
    )

    hashable_cols = [
        col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    salted = wrapped.withColumn("cell", salt(wrapped, "row.doc_id", "row.piece"))
    with_plan = plan.attach(
        numbered(salted, "length", [xxhash64(*hashable_cols)]), ["length"]
    )
    return unwrap_rows(
        with_plan.filter("first_place <= place AND place < end_place"),
        sequence_id="first_sequence + (place - first_place) div per_sequence",
        offset="first_offset + (place - first_place) % per_sequence * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "binary(array_join(cast(pieces.ids AS array<string>), '')) AS ids",
        )
    )


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    A sequence starts with the longest remaining piece (Fleszar and Hindi, 2002), saving short
    pieces to fill gaps. A pattern stays optimal until its pieces run out, so it is reused.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        n_uses = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_uses
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_uses


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> list[int]:
    """Select lengths with the largest sum up to ``capacity``, preferring earlier ``counts`` keys.

    Bit ``s`` of the bitset is set if a subset of the pieces considered so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _plan_packing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    assigned, sequence_id = Counter(), 0
    for pattern, n_uses in minimum_slack_patterns(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + n * n_uses, n, sequence_id, offset
            assigned[length] += n * n_uses
            offset += n * length
        sequence_id += n_uses
