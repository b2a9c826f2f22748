"""Probability calibration using isotonic regression.

The pool adjacent violators algorithm (PAVA) finds the best non-decreasing curve by merging adjacent
blocks of scores until their positive rates increase. The result does not depend on merge order, so
each range partition is pooled locally first. Only the remaining blocks, roughly the cube root of a
partition's row count, are shuffled by model for the final merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.lookup import Lookup


def fit_calibration(train: DataFrame) -> DataFrame:
    """Fit a curve per model on evaluation rows and return its knots ``(model, prob, calibrated)``."""
    blocks = (
        train.groupBy("model", "prob")
        .agg(*to_aliased_columns(n="count(*)", n_popular="sum(actual)"))
        .selectExpr("model", "prob AS low", "prob AS high", "n", "n_popular")
    )
    locally_pooled = blocks.orderBy("model", "low").mapInArrow(
        _pool_adjacent_violators, blocks.schema
    )
    by_model = locally_pooled.repartition("model").sortWithinPartitions("model", "low")
    return by_model.mapInArrow(_pool_adjacent_violators, blocks.schema).selectExpr(
        "model",
        "explode(array_distinct(array(low, high))) AS prob",
        "n_popular / n AS calibrated",
    )


def calibrate(scores: DataFrame, knots: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column by linear interpolation between the model's knots.

    Out-of-range scores take the nearest endpoint's value. Models without a curve get null.
    """
    curve_agg = to_aliased_columns(curve="sort_array(collect_list((prob, calibrated)))")
    xy_exprs = ("curve.prob AS _x", "curve.calibrated AS _y")
    curves = Lookup.of(
        knots.groupBy("model").agg(*curve_agg).selectExpr("model", *xy_exprs)
    )
    # Binary search for the last knot at or below the score, defaulting to the first knot.
    knot_index = """aggregate(sequence(int(log2(size(_x))), 0), 0, (at, bit) ->
        if(get(_x, at + shiftleft(1, bit)) <= prob, at + shiftleft(1, bit), at))"""
    fraction = "greatest((prob - _x[_at]) / (get(_x, _at + 1) - _x[_at]), 0D)"
    calibrated = f"_y[_at] + coalesce((get(_y, _at + 1) - _y[_at]) * {fraction}, 0D)"
    return (
        curves.attach(scores, ["model"], keep_unknown=True)
        .selectExpr("*", f"{knot_index} AS _at")
        .selectExpr("* EXCEPT (_x, _y, _at)", f"{calibrated} AS calibrated")
    )


def _pool_adjacent_violators(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each model's adjacent blocks until positive rates increase. Input must be sorted."""
    blocks = []
    for batch in batches:
        for model, low, high, n, n_popular in zip(*batch.to_pydict().values()):
            while blocks:
                prev_model, prev_low, _, prev_n, prev_n_popular = blocks[-1]
                if prev_model != model or prev_n_popular * n < n_popular * prev_n:
                    break
                low = prev_low
                n = n + prev_n
                n_popular = n_popular + prev_n_popular
                blocks.pop()
            blocks.append((model, low, high, n, n_popular))
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=batch.schema)
