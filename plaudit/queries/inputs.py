"""Helpers that read and prepare query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.prepare import prepare, prepare_unlabelled
from plaudit.runtime.parallel import spread
from plaudit.runtime.workspace import unique_folder_path
from plaudit.sources.tables import read_table
from plaudit.sources.unpack import unpack_files, unpack_lines


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw comment archive, with one row per fetch."""
    return read_table(spark, data_dir, "forum_comments")


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and labelled comments from the archive."""
    return prepare(archive(spark, data_dir), ["record_id"])


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared archive, partitioned across all cores for expensive text processing."""
    return prepare(spread(archive(spark, data_dir), "record_id"), ["record_id"])


def read_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages that have text, deduplicated and prepared for scoring."""
    feed_df = read_table(spark, data_dir, "comment_feed")
    return prepare_unlabelled(feed_df, ["message_id", "sent_at"]).distinct()


def unpack_dump(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``dump_lines`` table into JSON Lines files and return their directory."""
    dump_dir = unique_folder_path(spark, "dump")
    unpack_lines(read_table(spark, data_dir, "dump_lines"), dump_dir)
    return dump_dir


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``dump_files`` table into export files and return their directory."""
    exports_dir = unique_folder_path(spark, "exports")
    unpack_files(
        spread(read_table(spark, data_dir, "dump_files"), "file_name"), exports_dir
    )
    return exports_dir
