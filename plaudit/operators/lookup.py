"""Skew-aware joins against fitted lookup tables, such as a vocabulary.

Lookup tables grow with the data, and their join keys are heavily skewed: one word or one subreddit
can appear in a third of all rows. A table's size is therefore estimated before the join. Small
tables are broadcast. For larger ones, only the rows for hot keys are broadcast and the rest are
shuffled, so that no key can overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    expr,
    inline,
    monotonically_increasing_id,
)

from plaudit.functions.sql import to_aliased_columns
from plaudit.runtime.settings import MAX_BROADCAST_BYTES
from plaudit.runtime.workspace import checkpoint

# Fraction of rows sampled to detect hot keys. Affects only the join strategy, never the result.
KEY_PROBE_FRACTION = 0.01

ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8

# A query plan holds one object per local row, so larger tables are packed into chunks of this size.
MAX_LOCAL_ROWS = 1 << 16

# Maximum cardinality of a column whose distinct values are sent to tasks as a dictionary.
MAX_LEVELS = 1 << 17

# monotonically_increasing_id() starts each partition at a multiple of this number.
IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and a known size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, **totals: str) -> Lookup:
        """Checkpoint ``df``, then compute its size and the ``totals`` aggregates in one pass."""
        return cls.of_stored(checkpoint(df), **totals)

    @classmethod
    def of_stored(cls, df: DataFrame, **totals: str) -> Lookup:
        """Build a lookup from an already materialized DataFrame, computing its size."""
        stats = df.selectExpr("count(*)", f"sum({_row_bytes(df)})", *totals.values())
        n_rows, n_bytes, *values = stats.first()
        return cls(df, n_rows, n_bytes or 0, dict(zip(totals, values)))

    @classmethod
    def of_numbers(cls, spark: SparkSession, table: pa.Table) -> Lookup:
        """Load a numeric Arrow table, checkpointing it only if too large to embed in plans."""
        row_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * table.num_columns
        size = len(table), len(table) * row_bytes
        if len(table) > MAX_LOCAL_ROWS:
            return cls(checkpoint(_from_array_chunks(spark, table)), *size)
        lookup = cls(spark.createDataFrame(table), *size)
        return lookup if lookup.fits else replace(lookup, rows=checkpoint(lookup.rows))

    @classmethod
    def numbered(cls, df: DataFrame, index_col: str) -> Lookup:
        """Checkpoint ``df`` with a consecutive zero-based index that follows any sort order.

        Rows are indexed within each partition, and only the partition sizes are collected.
        """
        indexed = checkpoint(df.withColumn(index_col, monotonically_increasing_id()))
        partition_expr = f"int({index_col} div {IDS_PER_PARTITION})"
        sizes = (
            indexed.groupBy(expr(partition_expr))
            .agg(
                *to_aliased_columns(
                    n_rows="count(*)", n_bytes=f"sum({_row_bytes(indexed)})"
                )
            )
            .collect()
        )
        counts = {partition_id: n_rows for partition_id, n_rows, _ in sizes}
        offsets = accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
        )
        offset = f"array({', '.join(map(str, offsets))})[{partition_expr}]"
        return cls(
            indexed.withColumn(
                index_col, expr(f"{offset} + {index_col} % {IDS_PER_PARTITION}")
            ),
            n_rows=sum(counts.values()),
            n_bytes=sum(size.n_bytes for size in sizes),
        )

    @property
    def fits(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast hint if small enough, else a merge hint. For unskewed joins."""
        return self.rows.hint("broadcast" if self.fits else "merge")

    @cached_property
    def collected(self) -> pa.Table:
        """The rows as an Arrow table for Python tasks. Must be within the broadcast limit."""
        if not self.fits:
            raise ValueError(f"A table of {self.n_bytes} bytes is too large to collect")
        return self.rows.toArrow().combine_chunks()

    @cached_property
    def levels(self) -> dict[str, pa.Array]:
        """The distinct values of each low-cardinality double column, in descending order."""
        distinct = {
            name: self.rows.select(name).distinct().limit(MAX_LEVELS + 1).toArrow()[0]
            for name, dtype in self.rows.dtypes
            if dtype == "double"
        }
        levels = {
            name: values
            for name, values in distinct.items()
            if len(values) <= MAX_LEVELS
        }
        return {
            name: values.combine_chunks().sort("descending")
            for name, values in levels.items()
        }

    def select(self, *expressions: str) -> Lookup:
        """Project the table. The size estimate is reused, so rows must not get much wider."""
        return Lookup(self.rows.selectExpr(*expressions), self.n_rows, self.n_bytes)

    def settle(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if :meth:`attach` would scan it more than once."""
        return df if self.fits else checkpoint(df)

    def attach(
        self, facts: DataFrame, keys: Sequence[str], keep_unknown: bool = False
    ) -> DataFrame:
        """Join ``facts`` to this table with an inner join, or a left join if ``keep_unknown``.

        If the table is too large to broadcast, ``facts`` is read three times; see :meth:`settle`.
        """
        how = "left" if keep_unknown else "inner"
        if self.fits:
            return null_safe_join(facts, self.join_side, keys, how)
        hot_rows = self._frequent_rows(facts, keys)
        hot_lookup = hot_rows if keep_unknown else hot_rows.filter("_known")
        hot_joined = null_safe_join(facts, broadcast(hot_lookup.drop("_known")), keys)
        cold_facts = null_safe_join(
            facts, broadcast(hot_rows.select(*keys)), keys, "left_anti"
        )
        return hot_joined.unionByName(
            null_safe_join(cold_facts, self.join_side, keys, how)
        )

    def _frequent_rows(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per hot key in ``facts``, including keys missing from this table.

        A key is hot if its share of the facts is at least its row's share of the broadcast
        limit. The shares of the facts sum to 1, so the selected rows cannot exceed the limit.
        """
        sample = facts.select(*keys).sample(KEY_PROBE_FRACTION, seed=0)
        counts = Lookup.of(
            sample.groupBy(*keys).agg(*to_aliased_columns(_uses="count(*)")),
            total="sum(_uses)",
        )
        bytes_per_use = MAX_BROADCAST_BYTES.of(facts.sparkSession) / (
            counts.totals["total"] or 1
        )
        lookup_df = self.join_side.selectExpr("*", "true AS _known")
        is_hot = F.col("_uses") * bytes_per_use >= expr(_row_bytes(self.rows))
        return checkpoint(
            null_safe_join(counts.rows, lookup_df, keys, "left")
            .filter(is_hot)
            .drop("_uses")
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _from_array_chunks(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame by packing ``table`` into a few rows of arrays that executors explode."""
    offsets = [*range(0, len(table), MAX_LOCAL_ROWS), len(table)]
    names = table.column_names
    chunks = [
        pa.ListArray.from_arrays(offsets, col.combine_chunks()) for col in table.columns
    ]
    return spark.createDataFrame(pa.table(chunks, names)).select(
        inline(arrays_zip(*names))
    )


def _row_bytes(df: DataFrame) -> str:
    """Return SQL estimating the size in bytes of a row of numbers, strings and numeric arrays."""
    sizes = [f"{ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            sizes.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            sizes.append(f"coalesce(array_size(`{name}`), 0) * {FIELD_BYTES}")
    return " + ".join(sizes)
