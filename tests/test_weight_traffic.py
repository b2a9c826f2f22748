"""Test that large weight tables are collected compactly and broadcast only once."""

import numpy as np
from pyspark import SparkContext

from plaudit.models.weights import weights_from_table, weights_from_arrays
from plaudit.operators.lookup import Lookup
from plaudit.sources.tables import create_local_table
from tests.compare import assert_rows


def test_large_weight_table_is_collected_losslessly_and_compactly(spark, monkeypatch):
    indices_df = spark.range(100_000).selectExpr("id * 7919 % 100003 AS index")
    lookup = Lookup.of(indices_df.selectExpr("index", "sqrt(index) AS weight"))
    chunk_sizes = []
    original_collect = type(indices_df).collect

    def spy_collect(df):
        rows = original_collect(df)
        chunk_sizes.extend(len(chunk) for (chunk,) in rows)
        return rows

    monkeypatch.setattr(type(indices_df), "collect", spy_collect)
    actual = weights_from_table(lookup)
    assert 0 < sum(chunk_sizes) < 10 * lookup.n_rows
    assert np.array_equal(
        np.sort(actual.indices), np.sort(np.arange(100_000) * 7919 % 100003)
    )
    assert np.array_equal(actual.weights, np.sqrt(actual.indices))


def test_weights_are_broadcast_once_across_dot_products(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(context, value):
        broadcast_values.append(value)
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    weights = weights_from_arrays(spark, np.arange(2), np.array([2.0, 3.0]))
    schema = "indices array<bigint>, values array<double>"
    vectors_df = create_local_table(spark, [([0, 1], [1.0, 10.0])], schema)
    assert_rows(weights.dot(vectors_df, [], {"both": range(2)}), [(32.0,)])
    assert_rows(weights.dot(vectors_df, [], {"first": range(1)}), [(2.0,)])
    assert len(broadcast_values) == 1
