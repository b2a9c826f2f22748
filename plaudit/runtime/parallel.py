"""Concurrent job submission and partition sizing to utilize all cores."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

MAX_ROWS_PER_COALESCED_TASK = 4_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    They inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores if it would otherwise use fewer than half of them."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if 0 < df.rdd.getNumPartitions() < n_cores / 2
        else df
    )


def round_up_to_core_multiple(spark: SparkSession, n_tasks: float) -> int:
    """Round ``n_tasks`` up to a positive multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_tasks / n_cores), 1)


def coalesce_for_cores(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to fewer partitions while still using all cores, for tasks with large results."""
    return df.coalesce(
        round_up_to_core_multiple(df.sparkSession, n_rows / MAX_ROWS_PER_COALESCED_TASK)
    )
