"""Evaluation metrics for binary classifiers.

Every operator reads rows with ``actual`` and ``pred`` (0 or 1) and ``prob``, and reports per group
of the ``by`` columns. No group is ever collected or sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.arrow_lists import find_group_starts
from plaudit.functions.sql import to_aliased_columns, double, ratio_or_zero
from plaudit.operators.distributions import SKETCH_ACCURACY

CONFUSION_EXPRESSIONS = {
    "tp": "count_if(pred = 1 AND actual = 1)",
    "fp": "count_if(pred = 1 AND actual = 0)",
    "fn": "count_if(pred = 0 AND actual = 1)",
    "tn": "count_if(pred = 0 AND actual = 0)",
}

RATE_EXPRESSIONS = {
    "accuracy": "(tp + tn) / (tp + fp + fn + tn)",
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

CURVE_POINTS = 1_000


def confusion_metrics(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the confusion matrix, accuracy, and the popular class's precision, recall and F1."""
    return (
        scored.groupBy(*by)
        .agg(*to_aliased_columns(**CONFUSION_EXPRESSIONS))
        .select("*", *to_aliased_columns(**RATE_EXPRESSIONS))
    )


def quality(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute all scalar metrics in one pass, including the exact ROC AUC.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting half. Pair
    counts can be merged across adjacent score ranges: sum each range's own count, plus its
    positives times the negatives in lower ranges. The distinct scores are therefore
    range-partitioned and sorted, and each partition emits a single row per batch and group.
    """
    sums = {
        **CONFUSION_EXPRESSIONS,
        "prob_sum": "sum(prob)",
        "squares": "sum(pow(actual - prob, 2))",
    }
    n_pos, n_neg = "double(tp + fn)", "(fp + tn)"
    per_score = (
        scored.groupBy(*by, "prob")
        .agg(*to_aliased_columns(**sums))
        .selectExpr("*", f"{n_pos} * {n_neg} / 2 AS right_pairs")
    )
    ranges = per_score.orderBy(*by, "prob").mapInArrow(
        lambda batches: _merge_adjacent_rows(batches, by), per_score.schema
    )
    aggs = to_aliased_columns(
        **{name: f"sum({name})" for name in sums},
        right_pairs=f"sum(right_pairs + {n_pos} * others_below)",
    )
    running_neg = F.sum(F.expr(n_neg)).over(Window.partitionBy(*by).orderBy("prob"))
    totals = (
        ranges.withColumn("others_below", running_neg - F.expr(n_neg))
        .groupBy(*by)
        .agg(*aggs)
    )
    n_rows = "(tp + fp + fn + tn)"
    return totals.selectExpr(
        *by,
        f"{n_rows} AS n_rows",
        "tp + fn AS n_popular",
        f"prob_sum / {n_rows} AS mean_prob",
        *(f"{rate} AS {name}" for name, rate in RATE_EXPRESSIONS.items()),
        f"try_divide(right_pairs, {n_pos} * {n_neg}) AS auc",
        f"sqrt(squares / {n_rows}) AS rmse",
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the class counts and the exact ROC AUC, which is null if a class is absent."""
    return quality(scored, by).selectExpr(
        *by, "n_popular AS n_positive", "n_rows - n_popular AS n_negative", "auc"
    )


def binned_roc_auc(
    scored: DataFrame, by: Sequence[str] = ("model",), points: int = CURVE_POINTS
) -> DataFrame:
    """Approximate :func:`roc_auc` to within about ``2 / points``, without shuffling the scores.

    Each class is summarized by evenly spaced quantiles from a sketch. Unlike equal-width bins,
    quantiles adapt to the score distribution.
    """
    n = points // 2
    quantiles = ", ".join(f"{(i + 0.5) / n!r}D" for i in range(n))

    def build_quantiles_expr(target: int) -> str:
        scores = f"if(actual = {target}, prob, NULL)"
        return f"percentile_approx({scores}, array({quantiles}), {SKETCH_ACCURACY})"

    class_counts = {
        "n_positive": "count_if(actual = 1)",
        "n_negative": "count_if(actual = 0)",
    }
    partition_by = f"PARTITION BY {', '.join(by)}"
    n_neg = f"count_if(position >= {n})"
    return (
        scored.groupBy(*by)
        .agg(
            *to_aliased_columns(
                **class_counts,
                curve=f"concat({build_quantiles_expr(1)}, {build_quantiles_expr(0)})",
            )
        )
        .selectExpr(*by, *class_counts, "posexplode_outer(curve) AS (position, prob)")
        .selectExpr(
            "*",
            f"{n_neg} OVER ({partition_by} ORDER BY prob) - {n_neg} OVER ({partition_by}, prob) / 2 AS beaten",
        )
        .groupBy(*by, *class_counts)
        .agg(*to_aliased_columns(auc=f"avg(if(position < {n}, beaten, NULL)) / {n}"))
    )


def rank_models(scored: DataFrame) -> DataFrame:
    """Return one row per model, ranked from 1 by descending AUC, then by name."""
    rank = "row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS rank"
    return quality(scored).selectExpr("model", "n_rows", *RATE_EXPRESSIONS, "auc", rank)


def classification_report(
    scored: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    supports = ("(tn + fp)", "(tp + fn)")
    n_rows = "(tp + fp + fn + tn)"
    neg_rates = _class_rates("tn", "fn", "fp")
    pos_rates = _class_rates("tp", "fp", "fn")
    macro = [f"({a} + {b}) / 2" for a, b in zip(neg_rates, pos_rates)]
    weighted = [
        f"({a} * {supports[0]} + {b} * {supports[1]}) / {n_rows}"
        for a, b in zip(neg_rates, pos_rates)
    ]
    rows = [
        ("'0'", *neg_rates, supports[0]),
        ("'1'", *pos_rates, supports[1]),
        ("'accuracy'", "NULL", "NULL", RATE_EXPRESSIONS["accuracy"], n_rows),
        ("'macro avg'", *macro, n_rows),
        ("'weighted avg'", *weighted, n_rows),
    ]
    stack_args = ", ".join(expr for row in rows for expr in row)
    report = (
        f"stack({len(rows)}, {stack_args}) AS (label, precision, recall, f1, support)"
    )
    return (
        scored.groupBy(*by)
        .agg(*to_aliased_columns(**CONFUSION_EXPRESSIONS))
        .selectExpr(*by, report)
    )


def rmse_r2(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute RMSE and R2 of ``prob`` against the 0/1 label. R2 is null for a constant label."""
    mse = "avg((actual - prob) * (actual - prob))"
    aggregations = to_aliased_columns(
        n_rows="count(*)",
        rmse=f"sqrt({mse})",
        r2=f"1 - try_divide({mse}, avg(actual) * avg(1 - actual))",
    )
    return scored.groupBy(*by).agg(*aggregations)


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute ROC and precision-recall metrics in 1% threshold steps, flagging the best F1."""
    # 100 * prob is subject to floating-point error, so compare with the nearest threshold directly.
    nearest = "int(rint(100 * prob))"
    highest_passed = f"{nearest} - int(prob < {nearest} / {double(100)})"
    partition_by = f"PARTITION BY {', '.join(by)}"
    f1_rank = f"row_number() OVER ({partition_by} ORDER BY f1 DESC, cutoff_percent)"
    at_or_above = f"OVER ({partition_by} ORDER BY cutoff_percent DESC)"
    return (
        scored.selectExpr(*by, "actual", f"{highest_passed} AS level")
        .groupBy(*by, "level")
        .agg(
            *to_aliased_columns(
                popular="count_if(actual = 1)", other="count_if(actual = 0)"
            )
        )
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                levels="map_from_entries(collect_list((level, struct(popular, other))))"
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff_percent")
        .selectExpr(
            *by,
            "cutoff_percent",
            "coalesce(levels[cutoff_percent].popular, 0) AS popular",
            "coalesce(levels[cutoff_percent].other, 0) AS other",
        )
        .selectExpr(
            *by,
            "cutoff_percent",
            f"sum(popular) {at_or_above} AS tp",
            f"sum(other) {at_or_above} AS fp",
            f"sum(popular) OVER ({partition_by}) - sum(popular) {at_or_above} AS fn",
            f"sum(other) OVER ({partition_by}) AS n_other",
        )
        .selectExpr(
            *by,
            "cutoff_percent",
            "tp",
            "fp",
            f"{RATE_EXPRESSIONS['precision']} AS precision",
            f"{RATE_EXPRESSIONS['recall']} AS recall",
            f"{ratio_or_zero('fp', 'n_other')} AS false_positive_rate",
            f"{RATE_EXPRESSIONS['f1']} AS f1",
        )
        .selectExpr("*", f"{f1_rank} = 1 AS best")
    )


def _merge_adjacent_rows(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each sorted batch to one row per group, keyed by its lowest ``prob``."""
    for batch in batches:
        starts, keys = find_group_starts(batch, by), [*by, "prob"]
        columns = {
            name: batch[name].to_numpy()
            for name in batch.column_names
            if name not in keys
        }
        n_pos = columns["tp"] + columns["fn"]
        n_neg = columns["fp"] + columns["tn"]
        neg_below = np.cumsum(n_neg) - n_neg
        neg_below -= np.repeat(neg_below[starts], np.diff(starts, append=len(batch)))
        columns["right_pairs"] = columns["right_pairs"] + n_pos * neg_below.astype(
            float
        )
        sums = {
            name: np.add.reduceat(values, starts) for name, values in columns.items()
        }
        yield pa.record_batch({key: batch[key].take(starts) for key in keys} | sums)


def _class_rates(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
    return (
        ratio_or_zero(tp, f"{tp} + {fp}"),
        ratio_or_zero(tp, f"{tp} + {fn}"),
        ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )
