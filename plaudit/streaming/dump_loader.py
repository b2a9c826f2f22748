"""Incremental ingestion of JSON Lines dump files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.prepare import PREPARED_SCHEMA, prepare
from plaudit.sources.dumps import (
    parse_line_records,
    select_file_name_and_text,
    cast_record_fields,
)
from plaudit.sources.file_names import find_hidden_dumps
from plaudit.streaming.jobs import MAX_BATCH_BYTES, file_stream_reader, start

log = logging.getLogger(__name__)


class DumpLoader:
    """Ingests each dump file exactly once into a table of prepared comments.

    The streaming checkpoint durably tracks processed files, and the file sink's metadata log lists
    only the output of committed batches. Partial output from an interrupted batch is never read.
    """

    SCHEMA = f"file_name string, {PREPARED_SCHEMA}"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start ingesting the files under ``input_path`` that no previous run has committed."""
        for path in find_hidden_dumps(self.spark, input_path):
            log.warning(
                "%s is not loaded for as long as its name starts with _ or .", path
            )
        reader = file_stream_reader(self.spark, max_batch_bytes)
        lines_df = select_file_name_and_text(
            reader.text(input_path, recursiveFileLookup=True)
        )
        comments_df = prepare(
            cast_record_fields(parse_line_records(lines_df)), ["file_name"]
        )
        writer = comments_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/prepared"
        )
        return start(writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Read the prepared comments with their source ``file_name``."""
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/prepared")

    def describe_files(self, manifest_df: DataFrame) -> DataFrame:
        """Return summary statistics for each file that was loaded or is listed in ``manifest_df``."""
        agg_exprs = to_aliased_columns(
            n_rows="count(target)",
            n_popular="count_if(target = 1)",
            sum_ups="coalesce(sum(ups), 0)",
            first_created="min(created_utc)",
            last_created="max(created_utc)",
        )
        combined_df = self.read().unionByName(
            manifest_df.selectExpr("file_name"), allowMissingColumns=True
        )
        return combined_df.groupBy("file_name").agg(*agg_exprs)
