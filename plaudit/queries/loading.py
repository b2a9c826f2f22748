"""Queries that ingest dumps and maintain the comment archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.sampling import is_sampled
from plaudit.plans import ingest
from plaudit.plans.archive import CurrentComments, describe_months, extract_period
from plaudit.queries.inputs import archive, unpack_dump, unpack_exports
from plaudit.runtime.workspace import unique_folder_path
from plaudit.sources.dumps import read_dump
from plaudit.sources.tables import read_table
from plaudit.sources.unpack import unpack_lines
from plaudit.streaming.dump_loader import DumpLoader


def read_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain and gzipped dump files into one typed row per complete JSON object."""
    return read_dump(spark, unpack_dump(spark, data_dir))


def read_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one typed row per export record. The ``.json`` extension selects multiline parsing."""
    return read_dump(spark, unpack_exports(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing columns, acceptance status and comment count."""
    manifest_df = read_table(spark, data_dir, "dump_files")
    output_dir = unique_folder_path(spark, "conformed")
    return ingest.conform_exports(
        spark, unpack_exports(spark, data_dir), output_dir, manifest_df
    )


def validate_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected lines in each dump file, with rejection reasons."""
    output_dir = unique_folder_path(spark, "validation")
    return ingest.validate_dump(spark, unpack_dump(spark, data_dir), output_dir)


def ingest_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump and return the resulting table of prepared comments."""
    dump_dir = unpack_dump(spark, data_dir)
    output_dir = unique_folder_path(spark, "ingest")
    return ingest.ingest_dump(spark, dump_dir, output_dir).comments.drop("record_id")


def resume_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump incrementally over three runs and return load statistics per file.

    The first run loads about half of the files, the second the rest, and the third finds none new.
    """
    lines_df = read_table(spark, data_dir, "dump_lines")
    input_dir = unique_folder_path(spark, "dump")
    loader = DumpLoader(spark, unique_folder_path(spark, "load"))
    in_first_batch = is_sampled("file_name", 0.5)
    for batch_filter in (in_first_batch, f"NOT {in_first_batch}"):
        unpack_lines(lines_df.filter(batch_filter), input_dir)
        loader.start(input_dir).awaitTermination()
    loader.start(input_dir).awaitTermination()
    return loader.describe_files(lines_df)


def extract_study_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's 2009-2011 records partitioned by month and summarise each partition."""
    return describe_months(
        extract_period(archive(spark, data_dir), unique_folder_path(spark, "period"))
    )


def merge_refetched_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and the feed, and return each comment's latest text, votes and label."""
    current_comments = CurrentComments(spark, unique_folder_path(spark, "current"))
    current_comments.merge_archive(archive(spark, data_dir))
    current_comments.merge_feed(read_table(spark, data_dir, "comment_feed"))
    columns = ("id", "origin", "subreddit", "body", "ups", "retrieved_on", "target")
    return current_comments.read().selectExpr(*columns)
