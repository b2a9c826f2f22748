"""Queries that clean, label, count and split the archive.

Queries for individual preparation steps include their inputs so each rule can be checked manually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions import comments as comment
from plaudit.operators import prepare, profile, sampling
from plaudit.queries.inputs import archive, comments
from plaudit.runtime.workspace import unique_folder_path
from plaudit.sources.tables import write_table


def prepare_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned comments with their metadata features and label."""
    return comments(spark, data_dir)


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archive rows whose body is missing or deleted."""
    return prepare.drop_tombstones(archive(spark, data_dir))


def drop_missing_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archive rows with a null upvote count."""
    return prepare.drop_missing_ups(archive(spark, data_dir))


def drop_non_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifiers, net score and columns replaced by derived features from the archive."""
    return prepare.drop_non_features(archive(spark, data_dir))


def fill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stickied and controversiality flags as integers, filling nulls with 0."""
    return _select_derived_columns(
        spark,
        data_dir,
        f"{comment.STICKIED_FLAG} AS stickied",
        f"{comment.CONTROVERSY_FLAG} AS controversiality",
    )


def gilded_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows with at least one award."""
    return _select_derived_columns(
        spark, data_dir, "gilded", f"{comment.GILDED_FLAG} AS gilded_flag"
    )


def popularity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with five or more upvotes as popular. The label is null if ``ups`` is null."""
    return _select_derived_columns(
        spark, data_dir, "ups", f"{comment.popularity_label()} AS target"
    )


def edit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each comment's creation and its edit."""
    delay_expr = f"{comment.EDIT_DELAY} AS edit_delay"
    return _select_derived_columns(
        spark, data_dir, "created_utc", "edited_at", delay_expr
    )


def post_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour in which each comment was posted."""
    return _select_derived_columns(
        spark, data_dir, "created_utc", f"{comment.POST_HOUR} AS hour"
    )


def post_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC weekday on which each comment was posted (Monday = 1, Sunday = 7)."""
    return _select_derived_columns(
        spark, data_dir, "created_utc", f"{comment.POST_WEEKDAY} AS weekday"
    )


def post_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC date on which each comment was posted."""
    return _select_derived_columns(
        spark, data_dir, "created_utc", f"{comment.POST_DATE} AS date"
    )


def comment_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in each comment's body."""
    return _select_derived_columns(
        spark, data_dir, f"{comment.COMMENT_LENGTH} AS length"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage from raw archive to train/test split, with the class balance."""
    return profile.row_counts(archive(spark, data_dir))


def popularity_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of popular comments by subreddit, hour, weekday and each flag."""
    return profile.popularity_by_metadata(comments(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment to train or test using the deterministic 85/15 split."""
    split_df = sampling.with_split(comments(spark, data_dir))
    return split_df.selectExpr("record_id", "id", "target", "split")


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample with all columns and return each comment's sampled flag."""
    comments_df = comments(spark, data_dir)
    write_table(
        sampling.bernoulli_sample(comments_df, "record_id"),
        unique_folder_path(spark, "sample"),
        "sample",
    )
    sampled_expr = f"{sampling.is_sampled('record_id')} AS sampled"
    return comments_df.selectExpr("record_id", "id", "target", sampled_expr)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment to an 80/20 split that exactly preserves the class proportions."""
    split_df = sampling.stratified_split(comments(spark, data_dir), "record_id")
    return split_df.selectExpr("record_id", "target", "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training comment so that both classes have the same total weight."""
    train_df, _ = sampling.train_test_split(comments(spark, data_dir))
    return sampling.with_balanced_weights(train_df).selectExpr(
        "record_id", "target", "weight"
    )


def _select_derived_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return prepare.conform_schema(archive(spark, data_dir)).selectExpr(
        "record_id", *columns
    )
