"""Pairwise model comparisons on the comments scored by both models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plaudit.functions.probability import DEFAULT_THRESHOLD
from plaudit.functions.sql import to_aliased_columns, double
from plaudit.operators.diagnostics import IS_PROBABILITY
from plaudit.operators.lookup import Lookup
from plaudit.operators.quantiles import running_totals
from plaudit.runtime.workspace import checkpoint

# Two-sided critical z-value at the 5% significance level.
CRITICAL_VALUE = 1.96

# Differences and standard errors below this value are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12

_PAIR_COUNTS_SCHEMA = "model_a string, model_b string, n_common bigint, n_only_a bigint, n_only_b bigint, gap double"


def model_agreement(score_log: DataFrame, comments: DataFrame) -> DataFrame:
    """Return agreement counts and the mean absolute probability difference for each model pair.

    Disagreements are split by which model is correct. Only the latest score per record and model
    is used. Each task pivots its records into a matrix with one column per model and compares the
    columns, which avoids exploding each record into one row per model pair.
    """
    totals = to_aliased_columns(
        n_common="sum(n_common)",
        n_agree="sum(n_common - n_only_a - n_only_b)",
        n_only_a="sum(n_only_a)",
        n_only_b="sum(n_only_b)",
        mean_gap="sum(gap) / sum(n_common)",
    )
    partial_counts = _latest_scores(score_log, comments).mapInArrow(
        _count_pair_agreement, _PAIR_COUNTS_SCHEMA
    )
    return (
        partial_counts.filter("n_common > 0").groupBy("model_a", "model_b").agg(*totals)
    )


def auc_significance(score_log: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each model pair's AUCs on their common records and test for a significant difference.

    Uses the DeLong test (DeLong, DeLong and Clarke-Pearson, 1988). A record's placement value is
    the fraction of the opposite class that a model ranks correctly relative to it. The standard
    error of the AUC difference is derived from the differences between the two models' placement
    values. These come from cumulative counts over each model's distinct scores, which avoids a
    pairwise join of records.
    """
    paired_scores = (
        checkpoint(_latest_scores(score_log, comments))
        .selectExpr("*", "posexplode(scores) AS (place, a)")
        .selectExpr(
            "target", "a", "explode(slice(scores, place + 2, size(scores))) AS b"
        )
        .selectExpr("a.model", "b.model", "target", "a.prob", "b.prob")
        .toDF("model_a", "model_b", "target", "prob_a", "prob_b")
    )
    pair_cols = ["model_a", "model_b"]
    count_exprs = {"popular": "sum(target)", "other": "sum(1 - target)"}
    unpivoted = paired_scores.selectExpr(
        "*", "stack(2, 'a', prob_a, 'b', prob_b) AS (side, prob)"
    )
    counts = unpivoted.groupBy(*pair_cols, "side", "prob").agg(
        *to_aliased_columns(**count_exprs)
    )
    # Number of correctly ranked records of the opposite class, indexed by target.
    # Ties count as 0.5, which sums exactly in floating point.
    placement_expr = (
        "array(popular_total - popular_below - popular / 2, other_below + other / 2)"
    )
    cumulative = running_totals(counts, [*pair_cols, "side"], "prob", list(count_exprs))
    ranks = Lookup.of(
        cumulative.selectExpr(*pair_cols, "side", "prob", f"{placement_expr} AS beaten")
    )
    for side in "ab":
        with_join_keys = ranks.settle(paired_scores).selectExpr(
            "*", f"'{side}' AS side", f"prob_{side} AS prob"
        )
        paired_scores = ranks.attach(
            with_join_keys, [*pair_cols, "side", "prob"]
        ).selectExpr(*paired_scores.columns, f"beaten[target] AS beaten_{side}")

    agg_exprs = to_aliased_columns(
        n_positive="count_if(target = 1)",
        n_negative="count_if(target = 0)",
        **{
            f"mean_{side}": f"avg(beaten_{side}) FILTER (WHERE target = 1)"
            for side in "ab"
        },
        spread_1="var_samp(beaten_a - beaten_b) FILTER (WHERE target = 1)",
        spread_0="var_samp(beaten_a - beaten_b) FILTER (WHERE target = 0)",
    )
    variance = """try_divide(spread_1, n_positive * pow(n_negative, 2))
        + try_divide(spread_0, n_negative * pow(n_positive, 2))"""
    margin_of_error = (
        f"{double(CRITICAL_VALUE)} * std_error + {double(ROUNDING_TOLERANCE)}"
    )
    return (
        paired_scores.groupBy(*pair_cols)
        .agg(*agg_exprs)
        .selectExpr(
            *pair_cols,
            "n_positive",
            "n_negative",
            *(f"try_divide(mean_{side}, n_negative) AS auc_{side}" for side in "ab"),
            f"if(sqrt({variance}) < {double(ROUNDING_TOLERANCE)}, 0D, sqrt({variance})) AS std_error",
        )
        .selectExpr("*", f"abs(auc_a - auc_b) > {margin_of_error} AS significant")
    )


def _latest_scores(score_log: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``target`` and ``scores`` for each record scored by more than one model.

    ``scores`` contains each model's latest valid score, sorted by model name.
    """
    return (
        score_log.filter(IS_PROBABILITY)
        .groupBy("record_id", "model")
        .agg(*to_aliased_columns(prob="max_by(prob, (scored_at, score_id))"))
        .groupBy("record_id")
        .agg(*to_aliased_columns(scores="sort_array(collect_list((model, prob)))"))
        .filter("size(scores) > 1")
        .join(comments.selectExpr("record_id", "target"), "record_id")
    )


def _count_pair_agreement(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = batch["scores"].flatten()
        models = scores.field("model").unique().sort()
        row_ids = pc.list_parent_indices(batch["scores"]).to_numpy()
        probs = np.full((len(batch), len(models)), np.nan)
        probs[row_ids, pc.index_in(scores.field("model"), models).to_numpy()] = (
            scores.field("prob")
        )
        has_score = ~np.isnan(probs)
        correct = (probs >= DEFAULT_THRESHOLD) == (batch["target"].to_numpy() == 1)[
            :, None
        ]
        for a in range(len(models) - 1):
            a_rows = has_score[:, a]
            b_cols = slice(a + 1, None)
            both_scored = has_score[a_rows, b_cols]
            a_correct = correct[a_rows, a, None]
            b_correct = correct[a_rows, b_cols]
            yield pa.record_batch(
                {
                    "model_a": pa.repeat(models[a], len(models[b_cols])),
                    "model_b": models[b_cols],
                    "n_common": both_scored.sum(axis=0),
                    "n_only_a": (both_scored & a_correct & ~b_correct).sum(axis=0),
                    "n_only_b": (both_scored & ~a_correct & b_correct).sum(axis=0),
                    "gap": np.nansum(
                        np.abs(probs[a_rows, a, None] - probs[a_rows, b_cols]), axis=0
                    ),
                }
            )
