"""Monitoring of deployed models based on the score log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.probability import predicted_class
from plaudit.functions.sql import to_aliased_columns
from plaudit.functions.times import utc_date
from plaudit.operators.diagnostics import IS_PROBABILITY
from plaudit.operators.key_ranges import ranges_around
from plaudit.operators.lookup import Lookup
from plaudit.sources.versions import KeyedTable, VersionedTable
from plaudit.streaming.jobs import deduplicate_stream, start

_SUM_EXPRS = {
    "n_rows": "sum(n)",
    "n_wrong": "sum(if(target = 1, n - n_predicted, n_predicted))",
    "prob_sum": "sum(prob_sum)",
}


class DailyError:
    """Tracks each model's error by UTC scoring date.

    Late scores update the date they were scored on. Unlabelled scores stay pending until labelled.
    """

    SCHEMA = "model string, date date, n_rows bigint, n_wrong bigint, prob_sum double"
    CALL_SCHEMA = (
        "record_id bigint, model string, date date, n bigint, n_predicted bigint, "
        "prob_sum double, target int"
    )

    def __init__(
        self, spark: SparkSession, folder: str, comments: Callable[[], DataFrame]
    ):
        """``comments`` is a callable that returns the current snapshot of the prepared comments."""
        self.folder = folder
        self.comments = comments
        self.calls = VersionedTable(spark, f"{folder}/calls", self.CALL_SCHEMA)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", self.SCHEMA, ["model", "date"]
        )

    def start(
        self, score_log_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        scores_df = deduplicate_stream(score_log_df.filter(IS_PROBABILITY), "score_id")
        return start(
            scores_df.writeStream.foreachBatch(self.process), self.folder, interval
        )

    def process(self, scores_df: DataFrame, batch_id: int) -> None:
        date_expr = f"{utc_date('unix_seconds(scored_at)')} AS date"
        incoming_df = scores_df.selectExpr(
            "record_id", "model", date_expr, "1L", predicted_class(), "prob"
        )
        # Pre-aggregate before the join to reduce a hot record to one row per model and date.
        agg_exprs = to_aliased_columns(
            **{name: f"sum({name})" for name in ("n", "n_predicted", "prob_sum")}
        )
        by_record = (
            self._waiting(batch_id - 1)
            .union(incoming_df)
            .groupBy("record_id", "model", "date")
        )
        prediction_lookup = Lookup.of(by_record.agg(*agg_exprs))
        # A retried batch may see newer labels, so keep its first committed attempt.
        if self.calls.last() < batch_id:
            self.calls.write(self._labelled(prediction_lookup), batch_id)
        self.totals.add(_aggregate_daily(self.calls.read([batch_id])), batch_id)

    def read(self) -> DataFrame:
        batch_id = self.totals.versions.last()
        newly_labelled_df = _aggregate_daily(
            self._labelled(Lookup.of_stored(self._waiting(batch_id)))
        )
        agg_exprs = to_aliased_columns(**{name: f"sum({name})" for name in _SUM_EXPRS})
        totals_df = (
            self.totals.read(batch_id)
            .union(newly_labelled_df)
            .groupBy("model", "date")
            .agg(*agg_exprs)
        )
        metric_exprs = ("n_wrong / n_rows AS mae", "prob_sum / n_rows AS mean_prob")
        return totals_df.selectExpr("model", "date", "n_rows", "n_wrong", *metric_exprs)

    def _waiting(self, batch_id: int) -> DataFrame:
        predictions_df = self.calls.read([batch_id] if batch_id >= 0 else [])
        return predictions_df.filter("target IS NULL").drop("target", "version")

    def _labelled(self, prediction_lookup: Lookup) -> DataFrame:
        comments_df = self.comments().filter(
            ranges_around(prediction_lookup.rows, "record_id")
        )
        labels_df = comments_df.select("record_id", "target").join(
            prediction_lookup.join_side, "record_id", "semi"
        )
        return prediction_lookup.rows.join(labels_df, "record_id", "left")


def _aggregate_daily(predictions_df: DataFrame) -> DataFrame:
    return (
        predictions_df.filter("target IS NOT NULL")
        .groupBy("model", "date")
        .agg(*to_aliased_columns(**_SUM_EXPRS))
    )
