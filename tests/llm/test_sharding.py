"""Tests for uniform shuffling into shards of exact sizes."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from plaudit.llm.sharding import communication_matrix, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
)


def places(sharded_df):
    return Counter(
        map(tuple, sharded_df.select("shard", "slot", "doc_id", "text").collect())
    )


def test_communication_matrix_is_hypergeometric():
    rng, n_draws = np.random.default_rng(0), 4000
    partition_sizes = np.array([3, 5, 4])
    shard_sizes = np.array([4, 8])
    counts = Counter(
        communication_matrix(partition_sizes, shard_sizes, rng)[1, 0]
        for _ in range(n_draws)
    )
    for k in range(5):
        expected_probability = comb(4, k) * comb(8, 5 - k) / comb(12, 5)
        assert counts[k] / n_draws == pytest.approx(expected_probability, abs=0.025)


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    partition_sizes = np.array([0, 7 * 10**10, 3 * 10**10])
    shard_sizes = np.full(40, 25 * 10**8)
    matrix = communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(0)
    )
    assert matrix.sum(axis=1).tolist() == partition_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == shard_sizes.tolist()


@pytest.mark.parametrize("n_shards", [1, 8, 100])
def test_shuffle_assigns_unique_slots_with_exact_shard_sizes(
    spark, many_partitions, n_shards
):
    rows = make_edge_case_documents()
    sharded_df = shuffle_into_shards(
        make_documents_df(spark, rows), n_shards, rows_per_sort=3
    )
    assignments = list(places(sharded_df).elements())
    assert Counter(assignment[2:] for assignment in assignments) == Counter(rows)
    expected_slots = sorted((i % n_shards, i // n_shards) for i in range(len(rows)))
    assert sorted(assignment[:2] for assignment in assignments) == expected_slots
    assert_other_columns_preserved(sharded_df, ["shard", "slot"])


def test_shuffle_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    baseline = places(shuffle_into_shards(docs_df, 4, rows_per_sort=5))
    assert (
        places(shuffle_into_shards(docs_df.repartition(5), 4, rows_per_sort=5))
        == baseline
    )
    assert places(shuffle_into_shards(docs_df, 4, seed=1, rows_per_sort=5)) != baseline


def test_shard_and_slot_are_independent_of_input_position(spark):
    docs_df = spark.range(8000).selectExpr("id AS doc_id", "'' AS text")
    sharded_df = shuffle_into_shards(docs_df, 4, rows_per_sort=500)
    binned_df = sharded_df.selectExpr(
        "doc_id div 2000 AS origin", "shard", "slot div 500 AS quarter"
    )
    counts = np.array(
        [row[-1] for row in binned_df.groupBy(*binned_df.columns).count().collect()]
    )
    assert len(counts) == 64 and 25 < ((counts - 125) ** 2 / 125).sum() < 95


def test_written_shards_are_in_slot_order(spark, many_partitions, tmp_path):
    write_shards(
        shuffle_into_shards(make_documents_df(spark, make_edge_case_documents()), 2),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(make_edge_case_documents()) // 2))
