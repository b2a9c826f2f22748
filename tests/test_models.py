"""Tests for model fitting, persistence and resumed training."""

import logging
import random
import re

import numpy as np
import pytest

from plaudit.models.gradient_descent import TrainingRun, fit_gradient_descent
from plaudit.models.named import (
    NamedModel,
    TrainingSet,
    fit_balanced_logistic,
    fit_named_naive_bayes,
)
from plaudit.models.stochastic import fit_stochastic_gradient
from plaudit.operators.hashed_features import TextStatistics, with_word_counts
from plaudit.operators.lookup import Lookup
from plaudit.operators.sampling import train_test_split, with_split
from plaudit.queries import hashed
from plaudit.queries.inputs import comments, read_corpus
from plaudit.runtime.settings import MAX_BROADCAST_BYTES, MAX_DENSE_FEATURES
from plaudit.runtime.workspace import checkpoint
from plaudit.sources.tables import create_local_table
from tests import brute_force as brute
from tests.compare import assert_rows, get_executed_plan

EXAMPLES_SCHEMA = (
    "number bigint, target int, indices array<bigint>, values array<double>"
)


@pytest.fixture(scope="module")
def counted(spark, awkward_dir):
    return checkpoint(with_word_counts(with_split(comments(spark, awkward_dir))))


@pytest.fixture(scope="module")
def noisy_rows():
    """Return data that is not linearly separable. Feature 0 is in every row but is not fitted."""
    rng = random.Random(3)
    vectors = [
        {j: rng.gauss(0, 1) for j in [*rng.sample([1, 2, 3], 2), 0]} for _ in range(300)
    ]
    targets = [
        int(v.get(1, 0) - v.get(2, 0) + v[0] + rng.gauss(0, 2) > 1) for v in vectors
    ]
    return vectors, np.array(targets)


def examples(spark, noisy_rows):
    vectors, targets = noisy_rows
    rows = [
        (i, int(targets[i]), list(v), list(v.values())) for i, v in enumerate(vectors)
    ]
    return create_local_table(spark, rows, EXAMPLES_SCHEMA)


def test_unregularised_fit_is_independent_of_size_limits(spark, awkward_dir, configure):
    expected = hashed.logistic_regression(spark, awkward_dir).collect()
    configure({MAX_DENSE_FEATURES.key: 10, MAX_BROADCAST_BYTES.key: 500})
    assert_rows(hashed.logistic_regression(spark, awkward_dir), expected)


def test_wide_solver_fits_named_features_without_reshuffling_blocks(
    spark, awkward_dir, configure, monkeypatch
):
    configure({MAX_DENSE_FEATURES.key: 10})
    training_set = TrainingSet.encode(
        train_test_split(read_corpus(spark, awkward_dir))[0], "record_id"
    )
    captured_dfs, original_lookup_of = [], Lookup.of

    def spy_lookup_of(table, **totals):
        captured_dfs.append(table)
        return original_lookup_of(table, **totals)

    monkeypatch.setattr(Lookup, "of", spy_lookup_of)
    model = fit_balanced_logistic(training_set)
    reference_model = brute.ReferenceArchive(awkward_dir).logistic
    assert_rows(
        model.coefficients().drop("index"),
        reference_model.weights.items(),
        absolute=1e-4,
    )
    no_shuffle_pattern = (
        r"FlatMapCoGroupsInArrow.*\n(.*(Project|TableCache).*\n)*.*InMemoryTableScan"
    )
    assert re.search(no_shuffle_pattern, get_executed_plan(captured_dfs[1]))


def test_model_over_broadcast_limit_can_be_fitted_saved_and_applied(
    spark, awkward_dir, configure, tmp_path
):
    configure({MAX_BROADCAST_BYTES.key: 2_000, MAX_DENSE_FEATURES.key: 10})
    train_df, test_df = train_test_split(comments(spark, awkward_dir))
    fit_named_naive_bayes(TrainingSet.encode(train_df, "record_id")).save(str(tmp_path))
    model = NamedModel.load(spark, str(tmp_path))
    assert not (model.features.terms.fits or model.features.categories.fits)
    assert not model.weights.lookup.fits

    reference = brute.ReferenceArchive(awkward_dir)
    assert_rows(
        model.score(test_df, "record_id").select("record_id", "log_odds"),
        [
            (row["record_id"], reference.naive_bayes.log_odds(row))
            for row in reference.test
        ],
    )


def test_resumed_run_skips_completed_steps_and_matches_uninterrupted_run(
    counted, tmp_path, caplog
):
    TrainingRun(counted, str(tmp_path)).advance_to(1)
    resumed_run = TrainingRun(counted, str(tmp_path))
    with caplog.at_level(logging.INFO, "plaudit"):
        model = resumed_run.advance_to(2)
    assert caplog.messages == ["Stored gradient step 2"]
    uninterrupted_model = fit_gradient_descent(
        resumed_run.train, resumed_run.text, steps=2
    )
    np.testing.assert_allclose(
        model.bucket_weights, uninterrupted_model.bucket_weights, atol=1e-12
    )
    with pytest.raises(ValueError, match="another rate"):
        TrainingRun(counted, str(tmp_path), rate=0.1).advance_to(3)


@pytest.mark.parametrize("size", [100_000, 40], ids=["four shards", "many shards"])
def test_sgd_is_independent_of_partitioning_and_stable_on_long_comments(counted, size):
    text_stats = TextStatistics.fit(counted)
    baseline_weights, repartitioned_weights = (
        fit_stochastic_gradient(
            df, text_stats, "record_id", shard_rows=size
        ).bucket_weights
        for df in (counted, counted.repartition(3))
    )
    np.testing.assert_allclose(baseline_weights, repartitioned_weights, atol=1e-12)
    assert 0 < np.abs(baseline_weights).max() < 1
