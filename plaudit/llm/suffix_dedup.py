"""Byte-level substring deduplication across documents using log-structured suffix arrays.

The arrays are sampled (Grabowski and Raniszewski, 2015): they index only suffixes that start at a
winnowed seed, about one in eighteen, and every sufficiently long match contains such a seed.
Entries store the first :data:`SORTED_BYTES` of their suffix as a sort key, so arrays can be merged
without reading the texts. Arrays are sharded by a hash of that key, and a task processes one shard
at a time.

Each new batch gets its own array, which is merge-scanned against all levels. Candidate matches are
then verified byte by byte in both directions, so the result is exact. Levels of similar size are
merged (Bentley and Saxe, 1980), so ``n`` batches leave only ``log n`` levels to scan.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from plaudit.llm.arrays import extract_windows, to_byte_strings
from plaudit.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    HOT_SEED_COUNT,
    WindowScheme,
    split_into_blocks,
    build_seed_table,
    find_shared_seeds,
    partition_into_shards,
    total_bytes,
)
from plaudit.llm.extension import remove_spans, extend_seeds
from plaudit.llm.parcels import (
    PAYLOAD_SCHEMA,
    apply_per_address,
    pack_records,
    unpack_records,
)
from plaudit.llm.scratch import ScratchStore
from plaudit.llm.texts import flatten
from plaudit.runtime.workspace import unique_folder_path
from plaudit.sources.tables import create_local_table
from plaudit.sources.versions import VersionedTable

MIN_BYTES = 50
SORTED_BYTES = 16

# A level is merged into a new one unless it is more than this many times as large.
LEVEL_RATIO = 1.5

# A payload's role in a scan: from the new batch, a level being merged, or a retained level.
_NEW, _MERGING, _STAYING = range(3)

_SCAN_SCHEMA = f"{PAYLOAD_SCHEMA}, part string"


class ByteWindows(WindowScheme):
    """Windows over UTF-8 bytes. A seed is the prefix of a suffix and serves as its own key."""

    symbol_type = "u1"

    @property
    def key_type(self) -> str:
        return f"S{self.seed_length}"

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        return (
            np.frombuffer(data, np.uint8),
            offsets,
            np.arange(len(data), dtype=np.int32),
        )

    def keys(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return to_byte_strings(extract_windows(symbols, positions, self.seed_length))

    def cut(self, text: bytes, target_offset: int) -> tuple[int, int]:
        return target_offset, target_offset + self.length - 1


class BatchMetadata(NamedTuple):
    """Metadata for an indexed batch. Its level covers batches ``oldest`` through ``number``."""

    number: int
    oldest: int
    min_bytes: int
    level_bytes: int
    n_shards: int
    first_block: int
    end_block: int
    blocks: str
    level: str
    matches: str


_BATCH_SCHEMA = (
    "number long, oldest long, min_bytes long, level_bytes long, n_shards long, "
    "first_block long, end_block long, blocks string, level string, matches string"
)


class SuffixIndex:
    """An incremental index of texts and suffix arrays, persisted in ``folder`` across runs.

    A batch is committed once :meth:`add` returns; an interrupted call can safely be retried.
    Only one job may write at a time. Merged levels are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = MIN_BYTES,
        block_bytes: int = BLOCK_BYTES,
        hot_count: int = HOT_SEED_COUNT,
    ):
        key_bytes = min(SORTED_BYTES, min_bytes // 2)
        self.windows = ByteWindows(min_bytes, key_bytes, block_bytes, hot_count)
        self.spark = spark
        self.files = ScratchStore(spark, folder)
        self._log = VersionedTable(spark, f"{folder}/batches", _BATCH_SCHEMA)
        self.batches = sorted(
            BatchMetadata(*row) for row in self._log.read().drop("version").collect()
        )
        if self.batches and self.batches[0].min_bytes != min_bytes:
            raise ValueError(
                f"{folder} indexes repeats of {self.batches[0].min_bytes} bytes"
            )

    @property
    def levels(self) -> list[BatchMetadata]:
        """The batches whose levels have not been merged, from the largest level to the smallest."""
        levels, batch_number = [], len(self.batches) - 1
        while batch_number >= 0:
            levels.insert(0, self.batches[batch_number])
            batch_number = levels[0].oldest - 1
        return levels

    def add(self, docs: DataFrame) -> int:
        """Index a batch, record matches within it and with earlier ones, and return its number."""
        batch_number = len(self.batches)
        first_block = self.batches[-1].end_block if batch_number else 0
        blocks_path = self.files.write(split_into_blocks(docs, self.windows), "blocks")
        blocks = self._blocks(blocks_path, first_block)
        end_block = blocks.agg(F.max("block") + 1).first()[0] or first_block

        n_bytes = total_bytes(blocks)
        retained = self.levels
        to_merge = []
        while retained and retained[-1].level_bytes <= LEVEL_RATIO * n_bytes:
            to_merge.append(retained.pop())
            n_bytes += to_merge[-1].level_bytes
        n_shards = self.windows.n_shards(
            n_bytes + sum(level.level_bytes for level in retained)
        )
        arrays = [
            (_NEW, build_seed_table(blocks, self.windows, n_shards)),
            *((_MERGING, self._array(level, n_shards)) for level in to_merge),
            *((_STAYING, self._array(level, n_shards)) for level in retained),
        ]
        level_path = self.files.write(
            _merge_scan(arrays, self.windows), "level", "part"
        )
        matches_path = self.files.write(self._part(level_path, "matches"), "matches")

        oldest = to_merge[-1].oldest if to_merge else batch_number
        sizes = (self.windows.length, n_bytes, n_shards, first_block, end_block)
        batch = BatchMetadata(
            batch_number, oldest, *sizes, blocks_path, level_path, matches_path
        )
        self._log.write(
            create_local_table(self.spark, [batch], _BATCH_SCHEMA), batch_number
        )
        self.batches.append(batch)
        self.files.discard(*(merged.level for merged in to_merge))
        return batch_number

    def repeats(self, start_batch: int = 0) -> DataFrame:
        """Return the spans of all duplicates that involve batch ``start_batch`` or a later one.

        Spans can also be in older documents, for example when a new document has a smaller id.
        """
        block_dfs = [
            self._blocks(batch.blocks, batch.first_block) for batch in self.batches
        ]
        blocks = reduce(
            DataFrame.unionByName,
            block_dfs,
            self.spark.read.schema(BLOCK_SCHEMA).parquet(),
        )
        match_paths = [batch.matches for batch in self.batches[start_batch:]]
        return extend_seeds(
            blocks,
            self.spark.read.schema(PAYLOAD_SCHEMA).parquet(*match_paths),
            self.windows,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch and deduplicate it against all batches. See :func:`remove_repeated_bytes`."""
        return remove_spans(docs, self.repeats(self.add(docs)), "kept_bytes", "binary")

    def _blocks(self, folder: str, first_block: int) -> DataFrame:
        blocks = self.spark.read.schema(BLOCK_SCHEMA).parquet(folder)
        return blocks.withColumn("block", col("block") + first_block)

    def _part(self, folder: str, partition: str) -> DataFrame:
        scan_df = self.spark.read.schema(_SCAN_SCHEMA).parquet(folder)
        return scan_df.filter(col("part") == partition).drop("part")

    def _array(self, batch: BatchMetadata, n_shards: int) -> DataFrame:
        """Read a level's suffix array, resharding it if the index's shard count has grown."""
        shards = self._part(batch.level, "array")
        entry_type = self.windows.entry_type
        if batch.n_shards == n_shards:
            return shards
        return partition_into_shards(
            shards, lambda shard: unpack_records(shard, entry_type), n_shards
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    n_batches: int = 3,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = HOT_SEED_COUNT,
) -> DataFrame:
    """Remove every run of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Duplicates are detected in the original input, not in the text left after removal. Adds
    ``removed``, the maximal ``(start, end)`` byte ranges, and ``kept_bytes``, which is binary
    because a removal can split a character. The corpus is loaded into a temporary index in
    ``n_batches`` batches; more batches reduce the work per step without changing the result. Use
    :class:`SuffixIndex` to deduplicate a growing corpus incrementally.

    Null texts and texts shorter than the threshold are unchanged. Long texts are searched without
    truncation. Rows with a null id are excluded from matching. Rows that share an id are
    processed independently and never compared with each other.
    """
    spark = docs.sparkSession
    index = SuffixIndex(
        spark, unique_folder_path(spark, "suffixes"), min_bytes, block_bytes, hot_count
    )
    with index.files:
        for batch_number in range(n_batches):
            index.add(
                docs.filter(pmod(xxhash64("doc_id"), lit(n_batches)) == batch_number)
            )
        index.files.discard(*(batch.level for batch in index.levels))
        return remove_spans(docs, index.repeats(), "kept_bytes", "binary")


def _merge_scan(arrays: list[tuple[int, DataFrame]], scheme: WindowScheme) -> DataFrame:
    """Build each shard's new level (part ``array``) and candidate matches (part ``matches``)."""
    payloads = reduce(
        DataFrame.unionByName, (df.withColumn("role", lit(role)) for role, df in arrays)
    )
    return apply_per_address(
        payloads, lambda shard: _scan_shard(shard, scheme), _SCAN_SCHEMA
    )


def _scan_shard(shard: pa.Table, scheme: WindowScheme) -> pa.Table:
    roles = np.array([_NEW, _MERGING, _STAYING], np.int8)
    arrays = [
        unpack_records(shard.filter(pc.field("role") == role), scheme.entry_type)
        for role in roles
    ]
    suffixes = np.concatenate(arrays)
    # Each payload is already sorted, and the stable sort detects and merges sorted runs.
    order = np.argsort(suffixes["key"], kind="stable")
    suffixes, roles = (
        suffixes.take(order),
        np.repeat(roles, list(map(len, arrays)))[order],
    )
    merged_level = suffixes.compress(roles != _STAYING)
    partitions = {
        "array": pack_records(
            merged_level, np.full(len(merged_level), shard["address"][0].as_py())
        ),
        "matches": find_shared_seeds(suffixes, roles == _NEW, scheme),
    }
    return pa.concat_tables(
        table.append_column("part", pa.repeat(name, len(table)))
        for name, table in partitions.items()
    )
