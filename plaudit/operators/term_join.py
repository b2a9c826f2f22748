"""Shuffle join of comment terms with a vocabulary that is too large to broadcast.

The vocabulary and the distinct terms of each comment batch are hash-partitioned into the same
buckets. One shuffle co-locates a bucket's terms, and a second returns the matches to their batch.
Terms are shuffled as compressed payloads, one per batch and bucket: one row per term would take
several times the size of the text. Deduplicating per batch keeps common words from causing skew.
Bigrams are bucketed by their longer word, so payloads compress well even with very many buckets.
Each batch retains only its tokenized text, from which terms and counts are rebuilt after the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.functions.arrow_bytes import from_bytes, from_parquet, to_bytes, to_parquet
from plaudit.functions.text import WordSequence
from plaudit.operators.lookup import IDS_PER_PARTITION, Lookup
from plaudit.runtime.memory import release_memory, releasing_memory
from plaudit.runtime.parallel import round_up_to_core_multiple
from plaudit.runtime.workspace import checkpoint

# To keep buckets small without making payloads tiny, the bucket count is roughly the square root
# of the vocabulary size measured in this unit.
BUCKET_UNIT_BYTES = 128 << 10

# Terms with the same longer word share a bucket. Salting spreads them over one more bucket for
# every BUCKETS_PER_SHUFFLE buckets.
BUCKETS_PER_SHUFFLE = 128

# Each lookup rehashes the bucket's vocabulary, so payloads are buffered up to this many terms.
TERMS_PER_LOOKUP = 250_000

_PAYLOAD_SCHEMA = "batch bigint, bucket int, parcel binary"

# Sentinel batch id for vocabulary payloads, and sentinel buckets for data that bypasses the lookup.
_VOCABULARY_BATCH_ID = -1
_KEPT, _WORDS, _SEQUENCE = -3, -2, -1

_BYTE_HASH_CODES = np.random.RandomState(0).randint(1 << 32, size=256, dtype=np.uint32)


def join_terms(
    rows: DataFrame,
    vocabulary: Lookup,
    wanted: Sequence[str],
    finish: Callable,
    schema: StructType,
) -> DataFrame:
    """Join the terms of the ``_text`` column to the vocabulary and apply ``finish`` to each batch.

    ``finish`` receives the batch's other columns; each term's row index, count and match index; and
    the vocabulary's ``wanted`` columns, which the match indices refer to. Unknown terms get -1.
    """
    n_buckets = 2 + math.isqrt(vocabulary.n_bytes // BUCKET_UNIT_BYTES)
    arrow_schema = to_arrow_schema(schema)
    value_cols = [name for name in wanted if name != "term"] or ["term"]
    # Millions of terms share a few thousand idf values, so dictionary-encode them for the shuffle.
    levels = {
        name: values for name, values in vocabulary.levels.items() if name in value_cols
    }

    def assemble_batch(payloads: pa.Table) -> pa.Table:
        passthrough, *parquet_payloads = payloads.sort_by("bucket")[
            "parcel"
        ].to_pylist()
        words, sequence, *bucket_results = map(from_parquet, parquet_payloads)
        sequence_arrays = (column.to_numpy() for column in sequence.columns)
        matrix = WordSequence(
            words["word"].combine_chunks(), *sequence_arrays
        ).count_terms()
        # Lookup results arrive in the order in which the terms were partitioned.
        order, _ = argsort_by_bucket(matrix.terms, n_buckets)
        entries = pa.concat_tables(bucket_results)["known"].combine_chunks()
        matched_codes = order[entries.is_valid().to_numpy(zero_copy_only=False)]
        vocab_indices = np.full(len(order), -1)
        vocab_indices[matched_codes] = np.arange(len(matched_codes))
        fields = dict(
            zip(value_cols, entries.drop_null().flatten()),
            term=matrix.terms.take(matched_codes),
        )
        fields |= {name: values.take(fields[name]) for name, values in levels.items()}
        matched_entries = pa.StructArray.from_arrays(
            [fields[name] for name in wanted], wanted
        )
        matches = (
            matrix.rows,
            matrix.counts,
            vocab_indices[matrix.codes],
            matched_entries,
        )
        return pa.table(finish(from_bytes(passthrough).to_batches()[0], *matches)).cast(
            arrow_schema
        )

    def assemble_and_release(payloads: pa.Table) -> pa.Table:
        result = assemble_batch(payloads)
        release_memory()
        return result

    comment_payloads = checkpoint(
        rows.mapInArrow(partial(_partition_comments, n_buckets), _PAYLOAD_SCHEMA)
    )
    vocab_entries = vocabulary.rows.selectExpr(
        "term", f"struct({', '.join(value_cols)}) AS known"
    )
    empty_batch = pa.RecordBatch.from_pylist(
        [], to_arrow_schema(vocab_entries.schema.toNullable())
    )
    lookup_results = (
        vocab_entries.mapInArrow(
            partial(_partition_vocabulary, n_buckets, levels=levels), _PAYLOAD_SCHEMA
        )
        .union(comment_payloads.where("bucket >= 0"))
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "batch")
        .mapInArrow(
            partial(_join_buckets, _dictionary_encode(empty_batch, levels).schema),
            _PAYLOAD_SCHEMA,
        )
    )
    n_tasks = round_up_to_core_multiple(
        rows.sparkSession, comment_payloads.rdd.getNumPartitions()
    )
    batches = (
        comment_payloads.where("bucket < 0")
        .union(lookup_results)
        .repartition(n_tasks, "batch")
    )
    return batches.groupBy("batch").applyInArrow(assemble_and_release, schema)


@releasing_memory
def _partition_comments(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch_id = TaskContext.get().partitionId() * IDS_PER_PARTITION
    for batch_id, batch in enumerate(filter(len, batches), first_batch_id):
        tokens = WordSequence.of(batch["_text"]).sorted()
        _, partitions = _partition_by_term(
            pa.record_batch({"term": tokens.terms()}), n_buckets
        )
        partitions[_SEQUENCE] = pa.record_batch(
            {"row": tokens.rows.astype(np.int32), "code": tokens.codes}
        )
        partitions[_WORDS] = pa.record_batch({"word": tokens.words})
        partitions[_KEPT] = batch.drop_columns("_text")
        yield _build_payload_batch(
            (batch_id, bucket, content) for bucket, content in partitions.items()
        )


@releasing_memory
def _partition_vocabulary(
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
    levels: Mapping[str, pa.Array] | None = None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, partitions = _partition_by_term(
            _dictionary_encode(batch, levels or {}).sort_by("term"), n_buckets
        )
        yield _build_payload_batch(
            (_VOCABULARY_BATCH_ID, bucket, content)
            for bucket, content in partitions.items()
        )


def _dictionary_encode(
    entries: pa.RecordBatch, levels: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    """Replace each ``known`` field listed in ``levels`` with indices into its dictionary."""
    fields = dict(zip(entries["known"].type.names, entries["known"].flatten()))
    # Adding 0 normalizes -0.0 to 0.0, as Spark did when it computed the dictionary values.
    fields |= {
        name: pc.index_in(pc.add(fields[name], 0), levels[name]) for name in levels
    }
    encoded = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch({"term": entries["term"], "known": encoded})


def _partition_by_term(
    rows: pa.RecordBatch, n_buckets: int
) -> tuple[np.ndarray, dict[int, pa.RecordBatch]]:
    """Hash-partition rows by ``term``, returning the sort indices and each bucket's rows."""
    order, buckets = argsort_by_bucket(rows["term"], n_buckets)
    sorted_rows = rows.take(order)
    offsets = np.searchsorted(buckets, np.arange(n_buckets + 1))
    return order, {
        bucket: sorted_rows[offsets[bucket] : offsets[bucket + 1]]
        for bucket in range(n_buckets)
    }


def argsort_by_bucket(terms: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``terms`` by bucket, and the bucket ids in that order.

    Buckets come from an evenly distributed hash: the sum of a fixed random code for each byte.
    """
    terms = terms.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = terms.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[terms.offset :][: len(terms) + 1]
    byte_codes = _BYTE_HASH_CODES[np.frombuffer(data_buffer or b"", np.uint8)]
    prefix_sums = np.zeros(len(byte_codes) + 1, np.uint32)
    np.cumsum(byte_codes, out=prefix_sums[1:])

    # A unigram has no space (index -1), so the whole term is treated as the second word.
    starts, ends = offsets[:-1], offsets[1:]
    spaces = starts + pc.find_substring(terms, " ").to_numpy()
    first_hash = prefix_sums[spaces] - prefix_sums[starts]
    second_hash = prefix_sums[ends] - prefix_sums[spaces + 1]
    longer_word_hash = np.where(
        spaces - starts >= ends - spaces - 1, first_hash, second_hash
    )
    salt = np.diff(prefix_sums[offsets]) % math.ceil(n_buckets / BUCKETS_PER_SHUFFLE)
    buckets = ((longer_word_hash + salt) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


@releasing_memory
def _join_buckets(
    entry_schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each term payload. Input must be sorted by bucket, with its vocabulary first."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for bucket, payloads in groupby(rows, itemgetter("bucket")):
        entries = [entry_schema.empty_table()]
        pending = {}
        n_terms = 0
        for row in payloads:
            content = from_parquet(row["parcel"])
            if row["batch"] == _VOCABULARY_BATCH_ID:
                entries.append(content.cast(entry_schema))
                continue
            if not pending:
                entries = [pa.concat_tables(entries).combine_chunks()]
            pending[row["batch"]] = content
            n_terms += len(content)
            if n_terms >= max(TERMS_PER_LOOKUP, len(entries[0])):
                yield _lookup_terms(bucket, entries[0], pending)
                pending, n_terms = {}, 0
        if pending:
            yield _lookup_terms(bucket, entries[0], pending)


def _lookup_terms(
    bucket: int, entries: pa.Table, terms_by_batch: dict[int, pa.Table]
) -> pa.RecordBatch:
    """Return one payload per batch with each term's ``known`` struct, or null if unmatched."""
    vocab_indices = pc.index_in(
        pa.concat_tables(terms_by_batch.values())["term"], entries["term"]
    )
    results = pa.table({"known": entries["known"].take(vocab_indices.combine_chunks())})
    offsets = np.cumsum([0, *map(len, terms_by_batch.values())])
    return _build_payload_batch(
        (batch, bucket, results[offsets[i] : offsets[i + 1]])
        for i, batch in enumerate(terms_by_batch)
    )


def _build_payload_batch(
    contents: Iterable[tuple[int, int, pa.Table | pa.RecordBatch]],
) -> pa.RecordBatch:
    batch_ids, buckets, tables = zip(*contents)
    payloads = pa.array(map(_serialize_payload, buckets, tables), pa.binary())
    columns = [pa.array(batch_ids, pa.int64()), pa.array(buckets, pa.int32()), payloads]
    return pa.record_batch(columns, ["batch", "bucket", "parcel"])


def _serialize_payload(bucket: int, content: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize to Parquet, or to Arrow format for passthrough columns, which may have any type."""
    return to_bytes(content) if bucket == _KEPT else to_parquet(content)
