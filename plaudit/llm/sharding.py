"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

Follows Gustedt (2003). Under a uniform permutation, the row counts that each partition sends to
each shard follow a multivariate hypergeometric distribution, so those counts are sampled first.
Each partition then permutes its rows and distributes them accordingly, and each shard permutes the
rows it receives. No global sort is needed, and no task holds a whole shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from plaudit.llm.frames import unwrap_rows, wrap_rows
from plaudit.llm.skew import numbered

SEED = 42

# Target row count for each partition and for each sort bucket (``cell``) within a shard.
ROWS_PER_SORT = 256

# The matrix is broadcast. Partitions grow beyond their target size to keep it within this limit.
MAX_MATRIX_ENTRIES = 1 << 20


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = SEED, rows_per_sort: int = ROWS_PER_SORT
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based position in it. Shard sizes differ by at most one.

    The result depends only on the rows and the seed, not on file layout or partitioning, so task
    retries are deterministic. Texts pass through unchanged, even if null, empty or very long. Rows
    with a null or duplicate id each get their own slot.
    """
    if not 0 < n_shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(f"There must be 1 to {MAX_MATRIX_ENTRIES} shards")
    n_rows = docs.count()
    n_partitions = min(n_rows // rows_per_sort + 1, MAX_MATRIX_ENTRIES // n_shards)
    n_buckets = n_rows // (n_shards * rows_per_sort) + 1
    wrapped = wrap_rows(
        docs,
        partition=f"int(pmod(xxhash64({seed:d}L, 'partition', doc_id), {n_partitions}))",
        draw=f"xxhash64({seed:d}L, 'order', doc_id)",
    )
    counts = dict(wrapped.groupBy("partition").count().collect())
    matrix = communication_matrix(
        np.array([counts.get(partition, 0) for partition in range(n_partitions)]),
        n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards),
        np.random.default_rng(seed),
    )

    def distribute_rows(*order_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy("partition").orderBy(*order_by)) - 1
        assigned = _assign_shards(wrapped.withColumn("rank", rank), matrix)
        sort_key = xxhash64(lit(seed), "partition", "rank")
        return assigned.withColumns(
            {"draw": sort_key, "cell": pmod(sort_key, lit(n_buckets))}
        )

    # Tie-breaking between duplicate ids does not affect bucket sizes, so counting needs only ids.
    with_texts = distribute_rows("draw", xxhash64("row.text"))
    ids_only = distribute_rows("draw")
    ranked = numbered(with_texts, "shard", ["draw", "partition", "rank"], like=ids_only)
    return unwrap_rows(ranked, shard="shard", slot="place")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new directory partitioned by ``shard``, with file names sorting in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard under a uniform permutation."""
    remaining_capacity = shard_sizes.astype(np.int64)
    matrix = []
    for size in partition_sizes:
        matrix.append(_sample_hypergeometric(remaining_capacity, size, rng))
        remaining_capacity = remaining_capacity - matrix[-1]
    return np.array(matrix)


def _sample_hypergeometric(
    population: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_draws`` items from ``population`` without replacement; return counts per category.

    NumPy's own sampler is limited to a billion items. Each round here runs a Bernoulli trial per
    item. If too few are selected, they are accepted and sampling continues on the rest; if too many
    are, it continues on the selected items only.
    """
    sampled = np.zeros_like(population)
    while n_remaining := n_draws - sampled.sum():
        selected = rng.binomial(population, n_remaining / population.sum())
        if selected.sum() <= n_remaining:
            sampled = sampled + selected
            population = population - selected
        else:
            population = selected
    return sampled


def _assign_shards(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add ``shard`` by binary search for each row's ``rank`` in its partition's cumulative counts."""
    ends = from_json(
        lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    boundaries = df.sparkSession.range(1).select(
        posexplode(ends).alias("partition", "ends")
    )
    assigned = df.join(broadcast(boundaries), "partition").withColumn("shard", lit(0))
    for bit in reversed(range(matrix.shape[1].bit_length())):
        candidate = f"shard + {1 << bit}"
        next_shard = expr(f"if(get(ends, {candidate} - 1) <= rank, {candidate}, shard)")
        assigned = assigned.withColumn("shard", next_shard)
    return assigned.drop("ends")
