"""Text-only logistic regression using batch gradient descent, with no intercept or regularisation.

Each step scores comments within their partitions and shuffles only partial sums by bucket. Cache
the comments with their word counts before training, since every step rescans them.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.probability import log_loss, sigmoid
from plaudit.functions.sql import to_aliased_columns
from plaudit.models.hashed import HashedModel
from plaudit.operators.hashed_features import (
    N_BUCKETS,
    TextStatistics,
    explode_buckets,
    to_bucket_array,
    with_weighted_sum,
)
from plaudit.sources.versions import VersionedTable

log = logging.getLogger(__name__)

STEPS = 5
LEARNING_RATE = 0.25


def fit_gradient_descent(
    train: DataFrame,
    text_stats: TextStatistics,
    steps: int = STEPS,
    rate: float = LEARNING_RATE,
) -> HashedModel:
    """Fit a model with ``steps`` full-batch gradient updates, starting from zero weights."""
    weights = np.zeros(N_BUCKETS)
    for step in range(1, steps + 1):
        weights = weights - rate * mean_gradient(train, text_stats, weights)
        log.info("Finished gradient step %d of %d", step, steps)
    return HashedModel(text_stats.idf, weights)


def mean_gradient(
    train: DataFrame, text_stats: TextStatistics, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean log loss. Comments without words count towards the mean."""
    if weights.any():
        margins = with_weighted_sum(train, text_stats.idf * weights, "margin")
        errors = margins.selectExpr(
            "word_counts", f"{sigmoid('margin')} - target AS error"
        )
        entries = explode_buckets(errors, ["error"])
        bucket_sums = entries.groupBy("bucket").agg(
            *to_aliased_columns(pull="sum(error * tf)")
        )
        error_weighted_tf = to_bucket_array(bucket_sums.toArrow(), "pull")
    else:
        # With zero weights every probability is 1/2, so the per-class term frequencies suffice.
        error_weighted_tf = (text_stats.tf_other - text_stats.tf_popular) / 2
    return text_stats.idf * error_weighted_tf / max(text_stats.classes.total, 1)


def weight_table(
    spark: SparkSession, model: HashedModel, text_stats: TextStatistics
) -> DataFrame:
    """Return ``(bucket, weight)`` for each bucket present in the training data."""
    buckets = np.flatnonzero(text_stats.df).astype(np.int32)
    table = pa.table({"bucket": buckets, "weight": model.bucket_weights[buckets]})
    return spark.createDataFrame(table)


class TrainingRun:
    """A resumable gradient descent run that saves its weights and losses after each step."""

    SCHEMA = (
        "n_train bigint, rate double, train_loss double, test_loss double, weight_norm double, "
        "weights array<double>"
    )

    def __init__(self, comments: DataFrame, path: str, rate: float = LEARNING_RATE):
        """Open or create the run at ``path``. ``comments`` must have a ``split`` column."""
        self.comments = comments
        self.train = comments.where("split = 'train'")
        self.text = TextStatistics.fit(self.train)
        self.rate = rate
        self.steps = VersionedTable(comments.sparkSession, path, self.SCHEMA)

    def advance_to(self, target_step: int) -> HashedModel:
        """Run any remaining steps up to ``target_step`` and return the model at that step."""
        saved_step = min(self.steps.last(), target_step)
        weights = (
            self._stored_weights(saved_step) if saved_step >= 0 else np.zeros(N_BUCKETS)
        )
        for step in range(saved_step + 1, target_step + 1):
            if step:
                weights = weights - self.rate * mean_gradient(
                    self.train, self.text, weights
                )
            self._store(step, weights)
            log.info("Stored gradient step %d", step)
        return HashedModel(self.text.idf, weights)

    def loss_curve(self) -> DataFrame:
        """Return the mean losses and L2 weight norm for each saved step, starting at step 0."""
        metric_cols = ("train_loss", "test_loss", "weight_norm")
        return self.steps.read().selectExpr("int(version) AS step", *metric_cols)

    def _store(self, step: int, weights: np.ndarray) -> None:
        margins = with_weighted_sum(self.comments, self.text.idf * weights, "margin")
        losses = margins.selectExpr(
            f"avg(if(split = 'train', {log_loss('margin')}, NULL)) AS train_loss",
            f"avg(if(split = 'test', {log_loss('margin')}, NULL)) AS test_loss",
        ).toArrow()
        row = {
            "n_train": [self.text.classes.total],
            "rate": [float(self.rate)],
            "train_loss": losses["train_loss"],
            "test_loss": losses["test_loss"],
            "weight_norm": [np.sqrt(np.square(weights).sum())],
            "weights": [weights],
        }
        self.steps.write(self.steps.spark.createDataFrame(pa.table(row)), step)

    def _stored_weights(self, step: int) -> np.ndarray:
        saved_row = self.steps.read([step]).toArrow().to_pandas().iloc[0]
        if (saved_row["n_train"], saved_row["rate"]) != (
            self.text.classes.total,
            self.rate,
        ):
            raise ValueError(
                f"{self.steps.path} holds a run on other rows or at another rate"
            )
        return saved_row["weights"]
