"""Test that samples and splits are deterministic, independent and, where guaranteed, exact."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plaudit.operators import sampling
from plaudit.operators.sampling import ClassCounts
from tests.compare import assert_rows, get_executed_plan


def labelled(spark, n):
    columns = ("id AS record_id", "string(id) AS id", "int(id % 4 = 0) AS target")
    return spark.range(n).selectExpr(*columns)


@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_quotas_sum_to_test_size_and_are_proportional_within_rounding(
    n_other, n_popular
):
    counts = ClassCounts(n_other, n_popular)
    quotas = sampling.allocate_test_counts(counts, 0.2)
    assert quotas.total == -(-counts.total // 5)
    for quota, count in zip(quotas, counts):
        assert 0 <= quota <= count
        assert 2 * abs(quota * counts.total - quotas.total * count) <= counts.total


def test_allocation_breaks_ties_in_favour_of_other_class():
    assert sampling.allocate_test_counts(ClassCounts(2, 2), 0.2) == ClassCounts(
        other=1, popular=0
    )


@pytest.mark.parametrize(
    "n, fraction", [(0, 0.2), (1, 0.2), (8, 1.0), (8, 0.0), (400_000, 0.2)]
)
def test_stratified_split_has_exact_class_counts(spark, n, fraction):
    split_df = sampling.stratified_split(labelled(spark, n), "record_id", fraction)
    test_df = split_df.where("split = 'test'")
    n_test = math.ceil(n * fraction)
    assert ClassCounts.of(test_df) == (n_test * 3 // 4, math.ceil(n_test / 4))


def test_sampling_is_independent_of_partitioning_and_avoids_shuffle(spark):
    def add_sampling_columns(df):
        flagged_df = df.selectExpr(
            "*", sampling.is_training(), sampling.is_sampled("record_id")
        )
        return sampling.stratified_split(flagged_df, "record_id")

    df = labelled(spark, 500)
    assert_rows(
        add_sampling_columns(df.repartition(5)), add_sampling_columns(df).collect()
    )
    assert "Exchange" not in get_executed_plan(add_sampling_columns(df))


def test_sampling_flags_are_uncorrelated_with_each_other_and_key(spark):
    split_df = sampling.stratified_split(labelled(spark, 40_000), "record_id")
    flags_df = split_df.selectExpr(
        "record_id",
        "split = 'test'",
        sampling.is_training(),
        sampling.is_sampled("record_id"),
    )
    correlations = flags_df.toArrow().to_pandas().corr().abs().to_numpy()
    assert (correlations > 0.02).sum() == len(correlations)


def test_balanced_weight_is_one_for_single_class(spark):
    weighted_df = sampling.with_balanced_weights(labelled(spark, 8).where("target = 1"))
    assert_rows(weighted_df.select("weight"), [(1.0,), (1.0,)])


def test_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="fraction"):
        sampling.is_sampled("record_id", 10)
