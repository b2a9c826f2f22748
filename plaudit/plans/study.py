"""End-to-end jobs for the popularity study and its three component reports.

Every job writes Parquet tables to ``output_dir`` and returns its main result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.comments import MIN_POPULAR_UPS
from plaudit.models import explain
from plaudit.operators import diagnostics, distributions, metrics, sampling
from plaudit.operators.prepare import prepare
from plaudit.plans.holdout import (
    BALANCED_LOGISTIC,
    GRADIENT_DESCENT,
    KEY,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    HoldoutResult,
    evaluate_hashed_models,
    evaluate_named_models,
)
from plaudit.plans.ingest import ingest_dump, require_dump_columns
from plaudit.runtime.parallel import run_concurrently
from plaudit.sources.tables import create_local_table, write_table, write_tables

log = logging.getLogger(__name__)

TableBuilders = dict[str, Callable[[], DataFrame]]

SCORE_COLUMNS = ("model", "actual", "prob", "pred")


def run_popularity_study(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    multiline: bool | None = None,
    split_by: str = "id",
    min_ups: int = MIN_POPULAR_UPS,
) -> DataFrame:
    """Load a JSON dump, compare all five classifiers on one split, and write their diagnostics.

    Rows with the same ``split_by`` fall in the same split. For a dump without ids, use ``body``.
    """
    require_dump_columns(spark, dump_path, multiline)
    loaded = ingest_dump(spark, dump_path, output_dir, multiline, min_ups)
    train, test = sampling.train_test_split(loaded.comments, by=split_by)
    hashed_holdout, named_holdout = run_concurrently(
        spark,
        lambda: evaluate_hashed_models(
            train, test, [LOGISTIC_REGRESSION, NAIVE_BAYES, GRADIENT_DESCENT]
        ),
        lambda: evaluate_named_models(train, test),
    )
    scores = _union_scores(hashed_holdout, named_holdout)
    plot_scores = scores.filter(
        f"model NOT IN ('{LOGISTIC_REGRESSION}', '{NAIVE_BAYES}')"
    )
    balanced_scores = scores.filter(f"model = '{BALANCED_LOGISTIC}'")
    builders = {
        **_diagnostic_table_builders(named_holdout),
        **_score_table_builders(plot_scores),
        "metrics": lambda: _build_metrics_table(hashed_holdout, named_holdout),
        "classification_report": lambda: metrics.classification_report(balanced_scores),
    }
    return write_tables(spark, builders, output_dir)["metrics"]


def hashed_models_report(
    archive: DataFrame, output_dir: str, min_ups: int = MIN_POPULAR_UPS
) -> DataFrame:
    """Compare logistic regression and Naive Bayes on hashed text and metadata."""
    train, test = sampling.train_test_split(prepare(archive, min_ups=min_ups))
    holdout = evaluate_hashed_models(train, test, [LOGISTIC_REGRESSION, NAIVE_BAYES])
    log.info(
        "Used %d clean comments", holdout.train_classes.total + holdout.test.count()
    )
    return write_table(_build_metrics_table(holdout), output_dir, "metrics")


def gradient_descent_report(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    multiline: bool | None = None,
    split_by: str = "id",
    min_ups: int = MIN_POPULAR_UPS,
) -> DataFrame:
    """Load a JSON dump and return a one-row summary of the text-only model's metrics and scores."""
    loaded = ingest_dump(spark, dump_path, output_dir, multiline, min_ups)
    train, test = sampling.train_test_split(loaded.comments, by=split_by)
    holdout = evaluate_hashed_models(train, test, [GRADIENT_DESCENT])
    builders = {
        **_score_table_builders(holdout.evaluation),
        "metrics": lambda: _build_metrics_table(holdout),
    }
    tables = write_tables(spark, builders, output_dir)
    summary_cols = (
        "n_train",
        "n_test",
        "n_popular",
        "accuracy",
        "auc",
        "mean_prob",
        "median_prob",
    )
    return (
        tables["metrics"]
        .join(tables["score_summary"], "model", "left")
        .selectExpr(*summary_cols)
    )


def named_models_report(
    archive: DataFrame,
    output_dir: str,
    sample_fraction: float | None = None,
    min_ups: int = MIN_POPULAR_UPS,
) -> DataFrame:
    """Write per-class metrics and diagnostics for both explainable models on a stratified split.

    All comments are used unless a fraction is given. A ``record_id``, if present, must be unique.
    """
    comments = prepare(sampling.with_row_key(archive), [KEY], min_ups)
    return _build_stratified_report(comments, output_dir, sample_fraction)


def named_models_dump_report(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    multiline: bool | None = None,
    sample_fraction: float | None = None,
    min_ups: int = MIN_POPULAR_UPS,
) -> DataFrame:
    """Load a JSON dump and build the same report as :func:`named_models_report`."""
    require_dump_columns(spark, dump_path, multiline)
    loaded = ingest_dump(spark, dump_path, output_dir, multiline, min_ups)
    return _build_stratified_report(loaded.comments, output_dir, sample_fraction)


def _build_stratified_report(
    comments: DataFrame, output_dir: str, sample_fraction: float | None
) -> DataFrame:
    if sample_fraction is not None:
        comments = sampling.bernoulli_sample(comments, KEY, sample_fraction)
    comments = sampling.stratified_split(comments, KEY)
    holdout = evaluate_named_models(
        comments.filter("split = 'train'"), comments.filter("split = 'test'")
    )
    builders = {
        **_diagnostic_table_builders(holdout),
        **_score_table_builders(holdout.evaluation),
        "classification_report": lambda: metrics.classification_report(
            holdout.evaluation
        ),
    }
    return write_tables(comments.sparkSession, builders, output_dir)[
        "classification_report"
    ]


def _union_scores(*holdouts: HoldoutResult) -> DataFrame:
    scores = (holdout.evaluation.selectExpr(*SCORE_COLUMNS) for holdout in holdouts)
    return reduce(DataFrame.union, scores)


def _build_metrics_table(*holdouts: HoldoutResult) -> DataFrame:
    """Return one row of metrics per model, even if the test set is empty."""
    scores = _union_scores(*holdouts)
    train_sizes = [
        (name, holdout.train_classes.total)
        for holdout in holdouts
        for name in holdout.models
    ]
    return (
        create_local_table(
            scores.sparkSession, train_sizes, "model string, n_train bigint"
        )
        .join(metrics.quality(scores), "model", "left")
        .fillna(0, ["n_rows", "n_popular"])
        .selectExpr(
            "model",
            "n_train",
            "n_rows AS n_test",
            "n_popular",
            *metrics.RATE_EXPRESSIONS,
            "auc",
        )
    )


def _score_table_builders(scores: DataFrame) -> TableBuilders:
    return {
        "score_density": lambda: distributions.probability_density(scores),
        "score_histogram": lambda: distributions.probability_histogram(scores),
        "score_summary": lambda: distributions.probability_summary(scores),
    }


def _diagnostic_table_builders(holdout: HoldoutResult) -> TableBuilders:
    """Return builders for the balanced model's explainability and error tables, slowest first."""
    model = holdout.models[BALANCED_LOGISTIC]
    test = holdout.test.drop(*diagnostics.CONTEXT_COLUMNS)
    evaluation = holdout.evaluation.filter(f"model = '{BALANCED_LOGISTIC}'")
    return {
        "error_by_subreddit": lambda: diagnostics.error_by_subreddit(evaluation),
        "feature_attribution": lambda: explain.feature_attribution(model, test),
        "residual_histogram": lambda: diagnostics.residual_histogram(evaluation),
        "residual_density": lambda: diagnostics.residual_density(evaluation),
        "comment_attributions": lambda: explain.comment_attributions(model, test),
        "top_coefficients": lambda: explain.top_coefficients(model),
        "evaluation_rows": lambda: evaluation,
        "rmse_r2": lambda: metrics.rmse_r2(evaluation),
        "actual_vs_predicted": lambda: diagnostics.actual_vs_predicted(evaluation),
        "error_by_length": lambda: diagnostics.error_by_length(evaluation),
        "daily_mae": lambda: diagnostics.daily_mae(evaluation),
    }
