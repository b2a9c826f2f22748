"""Queries that replay the feed or the score log through a streaming job and read its output table.

The job is stopped after each input batch and resumed for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.models.named import TrainingSet, fit_named_naive_bayes
from plaudit.operators.sampling import train_test_split
from plaudit.queries.inputs import archive, comments, read_corpus
from plaudit.runtime.workspace import unique_folder_path
from plaudit.sources.tables import read_table
from plaudit.streaming.feed import (
    PreparedFeed,
    ScoredFeed,
    SubredditPopularity,
    TokenStatistics,
)
from plaudit.streaming.forecasts import ForecastOutcomes
from plaudit.streaming.jobs import StreamJob, replay
from plaudit.streaming.monitor import DailyError


def stream_prepare_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and deduplicate the feed messages."""
    job = PreparedFeed(spark, unique_folder_path(spark, "prepared-feed"))
    return _replay_and_read(spark, data_dir, "comment_feed", job)


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming messages with the named-feature Naive Bayes model trained on the archive."""
    job = ScoredFeed(
        spark,
        unique_folder_path(spark, "scored-feed"),
        _fit_and_save_model(spark, data_dir),
    )
    return _replay_and_read(spark, data_dir, "comment_feed", job)


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new comment when it first arrives and check the prediction against later votes."""
    model_dir = _fit_and_save_model(spark, data_dir)
    archive_df = archive(spark, data_dir)
    job = ForecastOutcomes(
        spark, unique_folder_path(spark, "forecasts"), model_dir, archive_df
    )
    return _replay_and_read(spark, data_dir, "comment_feed", job)


def stream_subreddit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count popular comments per subreddit, updating the counts as comments are refetched."""
    job = SubredditPopularity(spark, unique_folder_path(spark, "popularity"))
    return _replay_and_read(spark, data_dir, "comment_feed", job)


def stream_token_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's document frequencies and per-class term frequencies by hash bucket."""
    job = TokenStatistics(spark, unique_folder_path(spark, "tokens"))
    return _replay_and_read(spark, data_dir, "comment_feed", job)


def stream_daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's mean absolute error by scoring date."""
    job = DailyError(
        spark,
        unique_folder_path(spark, "daily-error"),
        lambda: comments(spark, data_dir),
    )
    return _replay_and_read(spark, data_dir, "score_log", job)


def _fit_and_save_model(spark: SparkSession, data_dir: str) -> str:
    train, _ = train_test_split(read_corpus(spark, data_dir))
    model_dir = unique_folder_path(spark, "model")
    fit_named_naive_bayes(TrainingSet.encode(train, "record_id")).save(model_dir)
    return model_dir


def _replay_and_read(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> DataFrame:
    replay(
        read_table(spark, data_dir, table),
        table,
        unique_folder_path(spark, "inbox"),
        job,
    )
    return job.read()
