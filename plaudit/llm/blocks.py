"""Split a corpus into text blocks and select the seeds that represent each block's windows.

A window is a symbol sequence of the minimum length that counts as a duplicate. Its seed is the
shorter substring with the minimum hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal
windows have equal seeds, and adjacent windows usually share one, so searching only the seeds misses
no duplicates. Seeds are deduplicated per block, regardless of how many documents contain them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from plaudit.llm.arrays import (
    to_byte_matrix,
    find_parent_indices,
    concat_ranges,
    row_hashes,
    find_runs,
    sliding_hashes,
    sliding_minimum,
)
from plaudit.llm.frames import DOCUMENT_KEY, documents
from plaudit.llm.parcels import PAYLOAD_SCHEMA, pack_records, make_records

# A task needs about 100 bytes of memory per byte of a block. The most frequent seed produces one
# record per block, so prefer blocks of 16 MB or more for a multi-terabyte corpus.
BLOCK_BYTES = 1 << 20

# Each shard of the seed table is sized to hold this many blocks' worth of seeds.
BLOCKS_PER_SHARD = 16

# Seeds that occur more often than this are hot keys; their occurrences are not grouped by seed.
HOT_SEED_COUNT = 1 << 15

# A block's pieces (doc_id, text_key, offset, text) are a compressed Arrow batch, sorted by doc_id.
_CONTENT_SCHEMA = "n_bytes bigint, pieces binary"
BLOCK_SCHEMA = f"{_CONTENT_SCHEMA}, block bigint"

# Record sent to a block to indicate that the seed at a position also occurs elsewhere.
SHARED_SEED_DTYPE = np.dtype([("position", "u4"), ("is_hot", "?")])

# Per-piece overhead counted toward the block size, to limit the number of tiny texts in a block.
_PIECE_OVERHEAD_BYTES = 32

_NO_SEED = np.iinfo(np.uint32).max

# Windows are winnowed in batches that fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class WindowScheme(ABC):
    """Defines how texts are tokenized into symbols, and the window and seed lengths in symbols."""

    length: int
    seed_length: int
    block_bytes: int = BLOCK_BYTES
    hot_count: int = HOT_SEED_COUNT

    def __post_init__(self) -> None:
        if not 0 < self.seed_length < self.length < 1 << 16:
            raise ValueError(
                "A window must be 2 to 65,535 symbols long, and longer than its seed"
            )

    @property
    def reach(self) -> int:
        """The number of symbols in a window, excluding its seed."""
        return self.length - self.seed_length

    @property
    def entry_type(self) -> np.dtype:
        """The dtype of a seed table entry: key, block, and first position and count in it."""
        return np.dtype(
            [("key", self.key_type), ("block", "i8"), ("position", "u4"), ("n", "u4")]
        )

    @property
    @abstractmethod
    def symbol_type(self) -> str:
        """The NumPy dtype of a symbol."""

    @property
    @abstractmethod
    def key_type(self) -> str:
        """The NumPy dtype of a seed's key."""

    @abstractmethod
    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated symbols, the text boundaries and each symbol's byte offset."""

    @abstractmethod
    def keys(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the keys of the seeds that start at ``positions``."""

    @abstractmethod
    def cut(self, text: bytes, offset: int) -> tuple[int, int]:
        """Return the first symbol boundary from byte ``offset`` and the one ``length - 1`` symbols later."""

    def n_shards(self, n_bytes: int) -> int:
        """Return a power-of-two shard count large enough for the seeds of ``n_bytes`` of text."""
        return 1 << (n_bytes // (BLOCKS_PER_SHARD * self.block_bytes)).bit_length()


class Block:
    """A stored block, deserialized within a task.

    The ``counts[i]`` windows starting at ``starts[i]`` share the seed ``keys[i]`` at ``seeds[i]``.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, scheme: WindowScheme):
        self.windows = scheme
        self.number = row["block"][0].as_py()
        self.pieces = pa.ipc.open_stream(row["pieces"][0].as_buffer()).read_next_batch()
        self.symbols, self.bounds, self.first_bytes = scheme.read(self.pieces["text"])
        seed_positions = self._winnow()
        starts, counts = find_runs(seed_positions)
        has_seed = seed_positions[starts] != _NO_SEED
        self.starts = starts[has_seed]
        self.counts = counts[has_seed]
        self.seeds = seed_positions[self.starts].astype(np.int64)
        self.keys = scheme.keys(self.symbols, self.seeds)

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document that contains each position."""
        return self.pieces["doc_id"].to_numpy()[
            find_parent_indices(self.bounds, positions)
        ]

    def entries(self) -> np.ndarray:
        """Return one entry per distinct seed, sorted by key."""
        keys, first_idx, counts = np.unique(
            self.keys, return_index=True, return_counts=True
        )
        fields = {
            "key": keys,
            "block": self.number,
            "position": self.seeds[first_idx],
            "n": counts,
        }
        return make_records(self.windows.entry_type, len(keys), **fields)

    def _winnow(self) -> np.ndarray:
        """Return the seed position of each window. Hash ties resolve to the leftmost seed."""
        length = self.windows.length
        seed_positions = np.empty(len(self.symbols), np.uint32)
        for start in range(0, len(seed_positions) - length + 1, _WINDOWS_PER_BATCH):
            symbols = self.symbols[start : start + _WINDOWS_PER_BATCH + length - 1]
            ranks = sliding_hashes(symbols, self.windows.seed_length) >> 32 << 32
            ranks |= np.arange(start, start + len(ranks), dtype=np.uint64)
            min_ranks = sliding_minimum(ranks, self.windows.reach + 1)
            seed_positions[start : start + len(min_ranks)] = min_ranks.astype(np.uint32)
        tail_lengths = np.minimum(np.diff(self.bounds), length - 1)
        seed_positions[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = (
            _NO_SEED
        )
        return seed_positions


def split_into_blocks(docs: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Pack all documents with a non-null id into numbered blocks. Materialize them before use.

    A text longer than a block is split into overlapping pieces so that each window is in one piece.
    """
    texts = documents(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    blocks = texts.withColumn("text", col("text").cast("binary")).mapInArrow(
        lambda batches: _fill_blocks(_iter_pieces(batches, scheme), scheme.block_bytes),
        _CONTENT_SCHEMA,
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def total_bytes(blocks: DataFrame) -> int:
    """Return the total text size of the stored blocks, in bytes."""
    return blocks.agg(F.sum("n_bytes")).first()[0] or 0


def build_seed_table(
    blocks: DataFrame, scheme: WindowScheme, n_shards: int
) -> DataFrame:
    """Return the seed entries of all blocks as sorted payloads keyed by shard."""
    return partition_into_shards(
        blocks, lambda row: Block(row, scheme).entries(), n_shards
    )


def partition_into_shards(
    rows: DataFrame, get_entries: Callable[[pa.RecordBatch], np.ndarray], n_shards: int
) -> DataFrame:
    """Hash-partition each row's entries into shards by key."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in (get_entries(batch.slice(i, 1)) for i in range(len(batch))):
                yield from pack_records(
                    entries, row_hashes(to_byte_matrix(entries["key"])) % n_shards
                ).to_batches()

    return rows.mapInArrow(partition_batches, PAYLOAD_SCHEMA)


def find_shared_seeds(
    entries: np.ndarray, is_new: np.ndarray, scheme: WindowScheme
) -> pa.Table:
    """Return, per block, the repeated seeds with a new entry. ``entries`` must be sorted by key."""
    starts, lengths = find_runs(entries["key"])
    totals = np.repeat(np.add.reduceat(entries["n"], starts, dtype=np.int64), lengths)
    is_shared = (totals > 1) & np.repeat(
        np.logical_or.reduceat(is_new, starts), lengths
    )
    fields = {
        "position": entries["position"][is_shared],
        "is_hot": totals[is_shared] > scheme.hot_count,
    }
    return pack_records(
        make_records(SHARED_SEED_DTYPE, is_shared.sum(), **fields),
        entries["block"][is_shared],
    )


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], scheme: WindowScheme
) -> Iterator[dict]:
    for batch in batches:
        for doc_key, text_scalar in zip(
            batch.select(DOCUMENT_KEY).to_pylist(), batch["text"]
        ):
            text, start, end = text_scalar.as_py(), 0, 0
            while end < len(text):
                next_start, end = scheme.cut(text, start + scheme.block_bytes)
                yield doc_key | {"offset": start, "text": text[start:end]}
                start = next_start


def _fill_blocks(pieces: Iterator[dict], block_bytes: int) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for first_piece in pieces:
        block_pieces = [first_piece]
        n_bytes = len(first_piece["text"])
        while n_bytes + _PIECE_OVERHEAD_BYTES * len(block_pieces) < block_bytes and (
            piece := next(pieces, None)
        ):
            block_pieces.append(piece)
            n_bytes += len(piece["text"])
        batch = pa.RecordBatch.from_pylist(block_pieces)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch.sort_by("doc_id"))
        yield pa.record_batch(
            {"n_bytes": [n_bytes], "pieces": [sink.getvalue().to_pybytes()]}
        )
