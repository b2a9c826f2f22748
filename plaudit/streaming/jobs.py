"""Utilities for reading at-least-once streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plaudit.operators.sampling import SEED
from plaudit.sources.tables import SCHEMAS

# Approximate upper limit on micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 << 30

# By default Spark skips files a week older than the newest, but late files may keep an old mtime.
MAX_FILE_AGE = "36500d"

REPLAY_BATCHES = 3


class StreamJob(Protocol):
    """A job that keeps a stored table up to date from a stream."""

    def start(
        self, stream_df: DataFrame, /, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process the available data and stop."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""


def file_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def read_stream(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` using the declared schema of ``table_name``."""
    return (
        file_stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS[table_name])
        .parquet(input_path)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate messages, however late they arrive. ``key`` must be a non-null numeric column.

    No watermark would be safe, so the state store keeps one key per message. Duplicates within an
    Arrow batch are dropped before the shuffle, so a burst of redeliveries cannot overload one task.
    """
    return stream_df.mapInArrow(
        partial(_deduplicate_within_batch, key), stream_df.schema
    ).dropDuplicates([key])


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint in ``<folder>/progress``.

    The query triggers every ``interval``. Without one, it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/progress")
        .start()
    )


def replay(
    df: DataFrame,
    table_name: str,
    input_path: str,
    job: StreamJob,
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job with ``df``, the stored rows of ``table_name``.

    Rows are randomly split into ``n_batches``, so they arrive out of order and duplicates span
    batches. After each batch is written, the job resumes from its checkpoint, catches up and stops.
    """
    for batch_df in df.randomSplit([1.0] * n_batches, SEED):
        batch_df.write.mode("append").parquet(input_path)
        job.start(
            read_stream(df.sparkSession, input_path, table_name)
        ).awaitTermination()


def _deduplicate_within_batch(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
        yield batch.take(first_indices)
