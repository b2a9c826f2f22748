"""Skew-tolerant aggregation, joins and row numbering, where one key may hold a third of all rows.

Each key is salted into as many buckets as there are shuffle partitions. Input rows are only
shuffled by key and salt. Any step that shuffles by key alone sees at most one row per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from plaudit.functions.sql import to_aliased_columns


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add the group's ``aggregates`` to each row, and drop the groups that fail ``having``.

    Supports ``min``, ``max``, ``sum``, ``count`` and a distinct count of ``spread_by``.
    """
    salted = _with_salt(rows, spread_by)
    partial_aggs = salted.groupBy(*keys, "salt").agg(*to_aliased_columns(**aggregates))
    merge_funcs = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: merge_funcs[sql.split("(")[0]](name).over(window)
        for name, sql in aggregates.items()
    }
    return salted.join(
        partial_aggs.withColumns(final_aggs).filter(having), [*keys, "salt"]
    ).drop("salt")


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on salted keys, replicating each ``dim_df`` row to the salts its key uses."""
    salted = _with_salt(fact_df, spread_by)
    replicated = salted.select(*keys, "salt").distinct().join(dim_df, list(keys))
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def numbered(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``place``, a zero-based row number per group, ordered by ``cell`` and then ``order_by``.

    Each cell is sorted separately. Pass ``like`` to compute the cell sizes from a DataFrame that
    is cheaper to read.
    """
    cell_sizes = (rows if like is None else like).groupBy(group_col, "cell").count()
    cell_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("cell")
    ) - col("count")
    index_in_cell = (
        row_number().over(Window.partitionBy(group_col, "cell").orderBy(*order_by)) - 1
    )
    return (
        rows.withColumn("place", index_in_cell)
        .join(
            cell_sizes.select(group_col, "cell", cell_offset.alias("before")),
            [group_col, "cell"],
        )
        .withColumn("place", col("before") + col("place"))
        .drop("before")
    )


def salt(rows: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic salt below the number of shuffle partitions."""
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(n_salts)).cast("int")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("salt", salt(rows, spread_by))
