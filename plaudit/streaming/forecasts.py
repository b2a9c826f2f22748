"""Popularity forecasts from each new comment's first message, evaluated against later votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.sql import to_aliased_columns
from plaudit.models.named import NamedModel
from plaudit.operators.key_ranges import ranges_around
from plaudit.operators.lookup import Lookup
from plaudit.operators.prepare import prepare_unlabelled
from plaudit.runtime.workspace import checkpoint
from plaudit.sources.versions import KeyedTable
from plaudit.streaming.jobs import start


class ForecastOutcomes:
    """Tracks the first message's score and the latest votes for each comment not in the archive.

    Only the earliest message and the latest one with votes are kept. Arrival order and duplicates
    affect neither, so late messages correct the result and no deduplication state is needed.
    """

    SCHEMA = (
        "id string, forecast struct<sent_at: timestamp, message_id: bigint, prob: double, "
        "pred: int>, votes struct<sent_at: timestamp, message_id: bigint, target: int>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str, archive_df: DataFrame
    ):
        self.folder = folder
        self.model = NamedModel.load(spark, model_folder)
        self.archived_ids = archive_df.select("id")
        self.comments = KeyedTable(spark, f"{folder}/forecasts", self.SCHEMA, ["id"])

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        messages_df = prepare_unlabelled(feed_df, ["sent_at", "message_id"])
        return start(
            messages_df.writeStream.foreachBatch(self.process), self.folder, interval
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        agg_exprs = to_aliased_columns(
            first="min_by(struct(*), (sent_at, message_id))",
            votes="max(if(target IS NULL, NULL, (sent_at, message_id, target)))",
        )
        incoming_df = checkpoint(
            messages_df.groupBy("id").agg(*agg_exprs).select("first.*", "votes")
        )
        id_lookup = Lookup.of_stored(incoming_df.select("id"))
        key_filter = ranges_around(incoming_df, "id")
        archived_df = (
            self.archived_ids.filter(key_filter)
            .join(id_lookup.join_side, "id", "semi")
            .distinct()
        )
        new_df = incoming_df.join(archived_df, "id", "anti")
        scored_df = self.model.score(
            new_df, "id", ["sent_at", "message_id", "votes"]
        ).selectExpr("id", "(sent_at, message_id, prob, pred) AS forecast", "votes")
        existing_df = self.comments.read(batch_id - 1, key_filter).join(
            id_lookup.join_side, "id", "semi"
        )
        merge_exprs = to_aliased_columns(forecast="min(forecast)", votes="max(votes)")
        self.comments.upsert(
            scored_df.union(existing_df).groupBy("id").agg(*merge_exprs), batch_id
        )

    def read(self) -> DataFrame:
        """Return each forecast and its outcome, if any, ignoring the forecast message's own votes."""
        outcome_expr = (
            "if(votes.message_id = forecast.message_id, NULL, votes) AS outcome"
        )
        outcomes_df = self.comments.read().selectExpr("*", outcome_expr)
        return outcomes_df.selectExpr(
            "id",
            "forecast.message_id AS forecast_message",
            "forecast.prob",
            "forecast.pred",
            "outcome.message_id AS outcome_message",
            "outcome.target AS actual",
            "abs(outcome.target - forecast.pred) AS absolute_error",
        )
