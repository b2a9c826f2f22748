"""Text-only logistic regression using stochastic gradient descent (SGD).

Comments are randomly assigned to shards of bounded size. In each epoch, every shard runs mini-batch
SGD on a local copy of the weights. Each bucket's weight is then updated by its mean delta across
the shards that contain it. This is iterative parameter mixing (McDonald, Hall and Mann, 2010),
which needs only one weight synchronisation for thousands of updates.

TF-IDF values grow with comment length, so an undamped update on a very long comment would
overshoot. Each comment's step size is therefore damped by the maximum curvature of its loss.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plaudit.functions.sql import to_aliased_columns
from plaudit.models.hashed import HashedModel
from plaudit.operators.hashed_features import (
    N_BUCKETS,
    TextStatistics,
    to_bucket_array,
    with_weighted_counts,
)
from plaudit.operators.sampling import SEED, draw
from plaudit.runtime.workspace import cached

log = logging.getLogger(__name__)

PASSES = 3
LEARNING_RATE = 0.2
BATCH_ROWS = 16
SHARD_ROWS = 100_000
MIN_SHARDS = 4

# Added to the shard size when computing the step size, so that small shards do not overfit.
SMOOTHING_ROWS = 1_000


def fit_stochastic_gradient(
    train: DataFrame,
    text_stats: TextStatistics,
    key_col: str,
    epochs: int = PASSES,
    rate: float = LEARNING_RATE,
    batch_size: int = BATCH_ROWS,
    seed: int = SEED,
    shard_rows: int = SHARD_ROWS,
    min_shards: int = MIN_SHARDS,
) -> HashedModel:
    """Fit a model with SGD, using a step size of ``rate / k / sqrt(shard size)`` in epoch ``k``.

    Uses at least ``min_shards`` shards, and more if needed to limit each to about ``shard_rows``
    rows. Like the learning rate, both settings affect the result: an epoch makes one sequential
    update per ``batch_size`` rows of a shard, and extra shards only reduce the variance of the
    average. Each shard must fit in a task's memory.

    Shard assignment and row order are determined by ``key_col`` and ``seed``, so the weights are
    reproducible regardless of input partitioning.
    """
    n_shards = max(min_shards, math.ceil(text_stats.classes.total / shard_rows))
    step_size = rate / math.sqrt(text_stats.classes.total / n_shards + SMOOTHING_ROWS)
    vectors = with_weighted_counts(train, text_stats.idf, "tfidf").selectExpr(
        f"pmod({draw('shard', key_col, seed)}, {n_shards}) AS shard",
        f"{draw('order', key_col, seed)} AS place",
        "target",
        "tfidf.indices",
        "tfidf.values",
    )
    weights = np.zeros(N_BUCKETS)
    with cached(vectors.repartition("shard").sortWithinPartitions("shard")) as shards:
        for epoch in range(1, epochs + 1):
            weights = _run_epoch(
                shards, weights, step_size / epoch, batch_size, seed=epoch
            )
            log.info("Finished stochastic pass %d of %d", epoch, epochs)
    return HashedModel(text_stats.idf, weights)


def _run_epoch(
    shards: DataFrame,
    initial_weights: np.ndarray,
    step_size: float,
    batch_size: int,
    seed: int,
) -> np.ndarray:
    def compute_deltas(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, initial_weights, step_size, batch_size, seed)

    deltas = shards.groupBy("shard").applyInArrow(
        compute_deltas, "bucket int, move double"
    )
    mean_deltas = deltas.groupBy("bucket").agg(*to_aliased_columns(move="avg(move)"))
    return initial_weights + to_bucket_array(mean_deltas.toArrow(), "move")


def _train_shard(
    shard: pa.Table,
    initial_weights: np.ndarray,
    step_size: float,
    batch_size: int,
    seed: int,
) -> pa.Table:
    """Train on a shard for one epoch and return the weight delta for each bucket it contains."""
    sort_order = pc.sort_indices(shard["place"]).to_numpy()
    shard = shard.take(np.random.default_rng(seed).permutation(sort_order))
    indices = shard["indices"].combine_chunks()
    offsets = indices.offsets.to_numpy()
    row_ids = pc.list_parent_indices(indices).to_numpy()
    buckets = indices.flatten().to_numpy()
    values = pc.list_flatten(shard["values"]).to_numpy()
    targets = shard["target"].to_numpy()
    damped_steps = step_size / (
        1 + step_size * np.bincount(row_ids, values**2, len(targets)) / 4
    )

    weights = initial_weights.copy()
    for batch_start in range(0, len(targets), batch_size):
        labels = targets[batch_start : batch_start + batch_size]
        entries = slice(offsets[batch_start], offsets[batch_start + len(labels)])
        row_id = row_ids[entries] - batch_start
        bucket = buckets[entries]
        value = values[entries]
        margins = np.bincount(row_id, weights[bucket] * value, len(labels))
        errors = (1 + np.tanh(margins / 2)) / 2 - labels
        np.subtract.at(
            weights, bucket, damped_steps[batch_start + row_id] * errors[row_id] * value
        )
    active_buckets = np.unique(buckets)
    return pa.table(
        {"bucket": active_buckets, "move": (weights - initial_weights)[active_buckets]}
    )
