"""Tests that large models and vocabularies give the same results with bounded memory and network I/O."""

import logging
import re
import threading

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from plaudit.models.named import (
    TrainingSet,
    fit_balanced_logistic,
    fit_naive_bayes_per_label,
)
from plaudit.models.weights import WeightArray, weights_from_arrays
from plaudit.operators import vocabulary
from plaudit.operators.lookup import Lookup
from plaudit.operators.sampling import train_test_split
from plaudit.queries import live, named
from plaudit.queries.inputs import read_corpus
from plaudit.runtime.settings import MAX_BROADCAST_BYTES, MAX_MLLIB_FEATURES
from plaudit.sources.tables import create_local_table
from tests import brute_force as brute
from tests.compare import assert_rows, get_executed_plan

NUM_FEATURES = 300_000
ACTIVE_FEATURE_INDICES = (1, 2, 150_000, NUM_FEATURES - 1)


@pytest.fixture(scope="module")
def wide_rows(spark):
    """Return a multi-partition DataFrame with four widely spaced features, and an exact solver for it."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, len(ACTIVE_FEATURE_INDICES)))
    targets = (values[:, 0] - values[:, 3] + rng.normal(size=400) > 0.5).astype(int)
    rows = [
        (int(y), [0, *ACTIVE_FEATURE_INDICES], [9.0, *map(float, x)])
        for y, x in zip(targets, values)
    ]
    df = create_local_table(
        spark, rows, "target int, indices array<bigint>, values array<double>"
    )
    vectors = [dict(enumerate(x)) for x in values]
    return df.repartition(12), lambda c: brute.fit_logistic_newton(
        vectors, targets, np.ones(400), 4, 1 / c
    )


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("MLlib got the model")
    )


def allow_one_fit_at_a_time(monkeypatch, module):
    fit_lock = threading.Lock()

    def fit_with_lock(*args, **kwargs):
        assert fit_lock.acquire(blocking=False), "Two fits hold their state at once"
        try:
            return fit_balanced_logistic(*args, **kwargs)
        finally:
            fit_lock.release()

    monkeypatch.setattr(module, "fit_balanced_logistic", fit_with_lock)


def test_large_weight_table_is_not_inlined_in_query_plan(spark):
    weights_df = weights_from_arrays(
        spark, np.arange(NUM_FEATURES), np.arange(NUM_FEATURES) / 2
    ).table()
    assert not weights_df.isLocal()
    assert (
        weights_df.count()
        == weights_df.filter("weight = index / 2").distinct().count()
        == NUM_FEATURES
    )


def test_batch_terms_are_not_shuffled_as_individual_rows(spark, awkward_dir, configure):
    expected = named.sublinear_tfidf(spark, awkward_dir).collect()
    configure(
        {
            MAX_BROADCAST_BYTES.key: 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    joined_df = named.sublinear_tfidf(spark, awkward_dir)
    assert_rows(joined_df, expected)
    assert not re.search("posexplode|collect_list", get_executed_plan(joined_df))


def test_large_named_model_converges_in_few_passes(
    spark, awkward_dir, configure, without_mllib, caplog
):
    configure({MAX_MLLIB_FEATURES.key: 10})
    training_set = TrainingSet.encode(
        train_test_split(read_corpus(spark, awkward_dir))[0], "record_id"
    )
    with caplog.at_level(logging.INFO, "plaudit"):
        model = fit_balanced_logistic(training_set)
    reference_model = brute.ReferenceArchive(awkward_dir).logistic
    assert_rows(
        model.coefficients().drop("index"),
        reference_model.weights.items(),
        absolute=1e-3,
    )
    assert int(re.search(r"after (\d+) passes", caplog.text)[1]) < 50


def test_large_vocabulary_is_not_broadcast_to_workers(spark, monkeypatch):
    # Synthetic vocabulary: w0, w1 and so on.
    term_lookup = Lookup.of(
        spark.range(100_000).selectExpr("concat('w', id) AS term", "2D AS idf")
    )
    assert term_lookup.fits
    monkeypatch.setattr(
        Lookup, "collected", property(lambda _: pytest.fail("It was collected"))
    )
    rows = [(1, "w7 W99999 unknown"), (2, None), (3, ""), (4, "w100000"), (5, "w5 w5")]
    comments_df = create_local_table(spark, rows, "id int, body string").repartition(5)
    assert_rows(
        vocabulary.explode_tfidf(comments_df, term_lookup, "id"),
        [(1, "w7", 0.5**0.5), (1, "w99999", 0.5**0.5), (5, "w5", 1.0)],
    )


def test_broadcast_limit_applies_to_weights_per_label(spark, awkward_dir, configure):
    training_set = TrainingSet.encode(
        train_test_split(read_corpus(spark, awkward_dir))[0], "record_id"
    )
    configure({MAX_BROADCAST_BYTES.key: 16 * training_set.features.n_features})
    fit_results = fit_naive_bayes_per_label(
        training_set, ["int(ups >= 2)", "int(ups >= 5)"]
    )
    assert [type(model.weights) for model, _ in fit_results] == [
        WeightArray,
        WeightArray,
    ]


def test_term_join_preserves_forecast_times_and_votes(spark, awkward_dir, monkeypatch):
    expected = live.stream_settle_forecasts(spark, awkward_dir).collect()
    monkeypatch.setattr(vocabulary, "MAX_IN_PLACE_BYTES", 0)
    assert_rows(live.stream_settle_forecasts(spark, awkward_dir), expected)
