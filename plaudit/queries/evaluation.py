"""Queries that evaluate deployed models from the score log. Results are reported per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.times import utc_month
from plaudit.operators import (
    agreement,
    calibration,
    diagnostics,
    distributions,
    metrics,
)
from plaudit.operators.sampling import with_split
from plaudit.queries.inputs import comments
from plaudit.runtime.workspace import checkpoint, unique_folder_path
from plaudit.sources.tables import read_table, write_table


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class for each successful scoring call."""
    return _read_valid_scores(spark, data_dir).selectExpr(
        "score_id", "record_id", "model", "prob", "pred"
    )


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its actual label and the error columns used by diagnostics."""
    score_columns = (
        "score_id",
        "record_id",
        "model",
        "subreddit",
        "actual",
        "prob",
        "pred",
    )
    diagnostic_columns = ("length", "date", "absolute_error", "residual")
    return _read_labelled_scores(spark, data_dir).selectExpr(
        *score_columns, *diagnostic_columns
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of correct predictions."""
    confusion_df = metrics.confusion_metrics(_read_labelled_scores(spark, data_dir))
    return confusion_df.selectExpr("model", "tp + fp + fn + tn AS n_rows", "accuracy")


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, and the popular class's precision, recall and F1."""
    return metrics.confusion_metrics(_read_labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(_read_labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(_read_labelled_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC from a ROC curve downsampled to 1,000 points."""
    return metrics.binned_roc_auc(_read_labelled_scores(spark, data_dir))


def rmse_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared of the predicted probabilities against the binary label."""
    return metrics.rmse_r2(_read_labelled_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all models, ranked by AUC."""
    return metrics.rank_models(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves over 101 thresholds and flag the best F1."""
    return metrics.threshold_sweep(_read_labelled_scores(spark, data_dir))


def subreddit_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, the majority-class baseline and AUC per subreddit."""
    return diagnostics.subreddit_predictability(_read_labelled_scores(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models agrees, and which is correct when they disagree."""
    score_log_df = read_table(spark, data_dir, "score_log")
    return agreement.model_agreement(score_log_df, comments(spark, data_dir))


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant AUC difference on the comments both scored."""
    score_log_df = read_table(spark, data_dir, "score_log")
    return agreement.auc_significance(score_log_df, comments(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save calibration curves on the training split, then apply them to the test split."""
    score_log_df = read_table(spark, data_dir, "score_log")
    comments_df = with_split(comments(spark, data_dir))
    columns = ("score_id", "model", "actual", "prob", "split")
    labelled_df = checkpoint(
        diagnostics.evaluate_log(score_log_df, comments_df, ["split"]).select(*columns)
    )
    curves_df = calibration.fit_calibration(labelled_df.filter("split = 'train'"))
    saved_curves_df = write_table(
        curves_df, unique_folder_path(spark, "calibration"), "curves"
    )
    return calibration.calibrate(
        labelled_df.filter("split = 'test'").drop("split"), saved_curves_df
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the predicted probabilities with 35 equal-width bins."""
    return distributions.probability_histogram(_read_valid_scores(spark, data_dir))


def probability_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the predicted probabilities at 400 points."""
    return distributions.probability_density(_read_valid_scores(spark, data_dir))


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and central 95% range of the predicted probabilities."""
    return distributions.probability_summary(_read_valid_scores(spark, data_dir))


def probability_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly statistics of the predicted probabilities to track drift."""
    month_expr = f"{utc_month('unix_seconds(scored_at)')} AS month"
    scores_df = _read_valid_scores(spark, data_dir).selectExpr("*", month_expr)
    return distributions.approximate_probability_summary(scores_df, ["model", "month"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration as the observed fraction of popular comments per probability bucket."""
    return diagnostics.actual_vs_predicted(_read_labelled_scores(spark, data_dir))


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the residuals with automatically sized bins."""
    return diagnostics.residual_histogram(_read_labelled_scores(spark, data_dir))


def residual_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the residuals over their range."""
    return diagnostics.residual_density(_read_labelled_scores(spark, data_dir))


def top_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten subreddits with the most evaluated comments."""
    return diagnostics.top_subreddits(_read_labelled_scores(spark, data_dir))


def error_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the error for the top ten subreddits by row count."""
    return diagnostics.error_by_subreddit(_read_labelled_scores(spark, data_dir))


def error_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction error by comment length."""
    return diagnostics.error_by_length(_read_labelled_scores(spark, data_dir))


def daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error by comment creation date."""
    return diagnostics.daily_mae(_read_labelled_scores(spark, data_dir))


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.valid_scores(read_table(spark, data_dir, "score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log_df = read_table(spark, data_dir, "score_log")
    return diagnostics.evaluate_log(score_log_df, comments(spark, data_dir))
