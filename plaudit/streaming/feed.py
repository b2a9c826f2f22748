"""Streaming jobs that consume the crawler's live feed.

Each job owns one folder and can be stopped and restarted at any point: its tables still match
the result of a batch run over the deduplicated messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, log
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.comments import HAS_TEXT, SUBREDDIT_NAME, popularity_label
from plaudit.functions.sql import to_aliased_columns
from plaudit.models.named import NamedModel
from plaudit.operators.fetches import FETCH_ORDER, feed_fetches, winning_fetches
from plaudit.operators.hashed_features import (
    TOTALS_BUCKET,
    TextStatistics,
    bucket_statistics,
)
from plaudit.operators.prepare import PREPARED_SCHEMA, prepare, prepare_unlabelled
from plaudit.runtime.parallel import run_concurrently
from plaudit.runtime.workspace import cached, checkpoint
from plaudit.sources.versions import KeyedTable, VersionedTable
from plaudit.streaming.jobs import deduplicate_stream, start

MESSAGE_KEY = "message_id"


class PreparedFeed:
    """Maintains a table of cleaned, labelled and deduplicated messages."""

    SCHEMA = f"message_id bigint, sent_at timestamp, {PREPARED_SCHEMA}"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        messages_df = deduplicate_stream(
            prepare(feed_df, [MESSAGE_KEY, "sent_at"]), MESSAGE_KEY
        )
        writer = messages_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/prepared"
        )
        return start(writer, self.folder, interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/prepared")


class ScoredFeed:
    """Maintains a popularity prediction for each message, using the model in ``model_folder``."""

    SCHEMA = "message_id bigint, id string, log_odds double, prob double, pred int"

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        self.folder = folder
        self.model = NamedModel.load(spark, model_folder)
        self.scores = VersionedTable(spark, f"{folder}/scores", self.SCHEMA)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        messages_df = deduplicate_stream(
            prepare_unlabelled(feed_df, [MESSAGE_KEY]), MESSAGE_KEY
        )
        return start(
            messages_df.writeStream.foreachBatch(self.process), self.folder, interval
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        # A large model reads its input more than once, so cache it to avoid rerunning the stateful step.
        with cached(messages_df) as cached_df:
            self.scores.write(
                self.model.score(cached_df, MESSAGE_KEY, ["id"]), batch_id
            )

    def read(self) -> DataFrame:
        return self.scores.read().drop("version")


class TokenStatistics:
    """Maintains running document frequencies and per-class term counts by hash bucket."""

    SCHEMA = "bucket int, df bigint, tf_popular bigint, tf_other bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.totals = KeyedTable(spark, f"{folder}/totals", self.SCHEMA, ["bucket"])

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        labelled_df = prepare(feed_df, [MESSAGE_KEY]).selectExpr(
            MESSAGE_KEY, "body", "target"
        )
        messages_df = deduplicate_stream(labelled_df, MESSAGE_KEY)
        return start(
            messages_df.writeStream.foreachBatch(self.process), self.folder, interval
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        self.totals.add(bucket_statistics(messages_df), batch_id)

    def read(self) -> DataFrame:
        """Return the counts and current ``idf`` of each observed bucket."""
        totals_df = self.totals.read()
        n_messages = (
            totals_df.filter(f"bucket = {TOTALS_BUCKET}").selectExpr("sum(df)").scalar()
        )
        idf = log((n_messages + 1) / expr("df + 1"))
        return totals_df.filter(f"bucket <> {TOTALS_BUCKET}").withColumn("idf", idf)

    def text_statistics(self) -> TextStatistics:
        """Return the counts as ``TextStatistics`` for fitting hashed TF-IDF and Naive Bayes."""
        return TextStatistics.from_table(self.totals.read())


class SubredditPopularity:
    """Maintains popular comment counts per subreddit, using the latest fetch of each comment.

    A newer fetch retracts the previous one's contribution, even if the subreddit changed. Stale
    fetches and redeliveries do not supersede the stored fetch, so they have no effect.
    """

    FETCH_SCHEMA = (
        "id string, retrieved_on bigint, origin string, sequence bigint, subreddit string, "
        "target int"
    )
    SCHEMA = "subreddit string, n_comments bigint, n_labelled bigint, n_popular bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.fetches = KeyedTable(spark, f"{folder}/fetches", self.FETCH_SCHEMA, ["id"])
        self.totals = KeyedTable(spark, f"{folder}/totals", self.SCHEMA, ["subreddit"])

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        fetches_df = feed_fetches(feed_df).selectExpr(
            "id",
            *FETCH_ORDER,
            f"{SUBREDDIT_NAME} AS subreddit",
            f"if({HAS_TEXT}, {popularity_label()}, NULL) AS target",
        )
        return start(
            fetches_df.writeStream.foreachBatch(self.process), self.folder, interval
        )

    def process(self, fetches_df: DataFrame, batch_id: int) -> None:
        tracked_cols = ["subreddit", "target"]
        latest_df = checkpoint(
            winning_fetches(fetches_df, self.fetches, batch_id - 1, tracked_cols)
        )
        deltas_df = latest_df.selectExpr(
            """stack(2, 1, subreddit, target, -1, replaced.subreddit, replaced.target)
               AS (sign, subreddit, target)"""
        ).filter("subreddit IS NOT NULL")
        agg_exprs = to_aliased_columns(
            n_comments="sum(sign)",
            n_labelled="sum(if(target IS NULL, 0, sign))",
            n_popular="sum(if(target = 1, sign, 0))",
        )
        run_concurrently(
            self.spark,
            lambda: self.fetches.upsert(latest_df.drop("replaced"), batch_id),
            lambda: self.totals.add(
                deltas_df.groupBy("subreddit").agg(*agg_exprs), batch_id
            ),
        )

    def read(self) -> DataFrame:
        share_expr = "try_divide(n_popular, n_labelled) AS popular_share"
        return self.totals.read().filter("n_comments > 0").selectExpr("*", share_expr)
