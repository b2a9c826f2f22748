"""Classifier error analysis by probability, subreddit, comment length and date.

The operators take evaluation rows, produced by :func:`evaluate_log` from logged scores or by
:func:`with_errors` directly from model output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plaudit.functions.comments import COMMENT_LENGTH, POST_DATE
from plaudit.functions.probability import predicted_class
from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.distributions import (
    RESIDUAL_POINTS,
    box_plot,
    density_curve,
    histogram,
)
from plaudit.operators.lookup import Lookup
from plaudit.operators.metrics import quality
from plaudit.runtime.workspace import checkpoint

CALIBRATION_BUCKETS = 20
N_TOP_SUBREDDITS = 10

# A failed scoring call logs null or -1.
IS_PROBABILITY = "prob BETWEEN 0 AND 1"

# Comment columns required by the diagnostics, in addition to the label.
CONTEXT_COLUMNS = ("subreddit", "length", "date")


def with_context(comments: DataFrame) -> DataFrame:
    """Add the ``length`` and the posting ``date`` to prepared comments."""
    return comments.selectExpr(
        "*", f"{COMMENT_LENGTH} AS length", f"{POST_DATE} AS date"
    )


def with_errors(predictions: DataFrame) -> DataFrame:
    """Rename ``target`` to ``actual`` and add the classification error and probability residual."""
    return predictions.withColumnRenamed("target", "actual").selectExpr(
        "*", "abs(actual - pred) AS absolute_error", "actual - prob AS residual"
    )


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Drop failed scoring calls, deduplicate the rest and add the predicted class ``pred``."""
    # Duplicates share the same model. Adding that string column to the key allows hash aggregation.
    deduplicated = score_log.filter(IS_PROBABILITY).dropDuplicates(
        ["score_id", "model"]
    )
    return deduplicated.selectExpr("*", f"{predicted_class()} AS pred")


def evaluate_log(
    score_log: DataFrame, comments: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Join valid scores to their prepared comments, retaining ``keep_cols``, and add errors."""
    metadata = with_context(comments).selectExpr(
        "record_id", "target", *CONTEXT_COLUMNS, *keep_cols
    )
    return with_errors(valid_scores(score_log).join(metadata, "record_id"))


def actual_vs_predicted(
    predictions: DataFrame, n_buckets: int = CALIBRATION_BUCKETS
) -> DataFrame:
    """Compare the mean predicted probability with observed outcomes per probability bucket."""
    bucket_expr = f"least(int(floor({n_buckets:d} * prob)), {n_buckets - 1:d})"
    metrics = to_aliased_columns(
        n_popular="count_if(actual = 1)",
        n_other="count_if(actual = 0)",
        mean_prob="avg(prob)",
        popular_share="avg(actual)",
    )
    return predictions.groupBy("model", *to_aliased_columns(bucket=bucket_expr)).agg(
        *metrics
    )


def residual_histogram(predictions: DataFrame) -> DataFrame:
    """Return a histogram of each model's residuals with automatically sized bins."""
    return histogram(predictions, "residual", ["model"]).drop("density")


def residual_density(predictions: DataFrame) -> DataFrame:
    """Return a smoothed density estimate of each model's residuals over their range."""
    return density_curve(predictions, "residual", ["model"], RESIDUAL_POINTS)


def top_subreddits(predictions: DataFrame, k: int = N_TOP_SUBREDDITS) -> DataFrame:
    """Return each model's top ``k`` subreddits by row count, with their share of its total rows."""
    # The model's total row ranks first, so a single top-k per model also provides the denominator.
    row_counts = (
        predictions.groupBy("model", "subreddit")
        .count()
        .groupingSets([["model", "subreddit"], ["model"]], "model", "subreddit")
        .agg(
            *to_aliased_columns(n_rows="sum(count)", is_total="grouping(subreddit) = 1")
        )
        .filter("is_total OR subreddit IS NOT NULL")
    )
    return (
        _top_k_by_size(row_counts, k + 1)
        .selectExpr(
            "model",
            "place - 1 AS rank",
            "subreddit",
            "n_rows",
            "n_rows / max(n_rows) OVER (PARTITION BY model) AS share",
        )
        .filter("rank > 0")
    )


def error_by_subreddit(predictions: DataFrame, k: int = N_TOP_SUBREDDITS) -> DataFrame:
    """Return box-plot statistics of class and probability errors in each model's top subreddits."""
    group_cols = ["model", "subreddit"]
    with_subreddit = predictions.filter("subreddit IS NOT NULL")
    errors = checkpoint(
        with_subreddit.selectExpr(*group_cols, "absolute_error", "residual")
    )
    row_counts = errors.groupBy(*group_cols).agg(*to_aliased_columns(n_rows="count(*)"))
    top_k = Lookup.of(_top_k_by_size(row_counts, k).selectExpr(*group_cols))
    unpivot_expr = "stack(2, 'class', double(absolute_error), 'prob', abs(residual)) AS (error_kind, error)"
    unpivoted = top_k.attach(errors, group_cols).selectExpr(*group_cols, unpivot_expr)
    box_stats = box_plot(unpivoted, "error", [*group_cols, "error_kind"])
    return box_stats.withColumnRenamed("mean", "mean_error")


def subreddit_predictability(predictions: DataFrame) -> DataFrame:
    """Return accuracy, AUC and majority-class baseline accuracy per model and subreddit."""
    return quality(
        predictions.filter("subreddit IS NOT NULL"), ["model", "subreddit"]
    ).selectExpr(
        "model",
        "subreddit",
        "n_rows",
        "n_popular",
        "accuracy",
        "greatest(n_popular, n_rows - n_popular) / n_rows AS majority_accuracy",
        "auc",
    )


def error_by_length(predictions: DataFrame, bin_width: int = 1) -> DataFrame:
    """Aggregate errors by model and comment length bin, labelling each bin by its lower bound."""
    metrics = to_aliased_columns(
        n_rows="count(*)",
        n_wrong="sum(absolute_error)",
        mae="avg(absolute_error)",
        prob_mae="avg(abs(residual))",
    )
    return predictions.groupBy(
        "model", *to_aliased_columns(length=f"length - length % {bin_width:d}")
    ).agg(*metrics)


def daily_mae(predictions: DataFrame) -> DataFrame:
    """Return mean absolute errors per model and posting date, excluding null dates."""
    metrics = to_aliased_columns(
        n_rows="count(*)", mae="avg(absolute_error)", prob_mae="avg(abs(residual))"
    )
    return predictions.groupBy("model", "date").agg(*metrics).filter("date IS NOT NULL")


def _top_k_by_size(row_counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest subreddits per model. Spark also applies the limit pre-shuffle."""
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY n_rows DESC, subreddit NULLS FIRST)"
    return row_counts.selectExpr("*", f"{rank_expr} AS place").filter(f"place <= {k:d}")
