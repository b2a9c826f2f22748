"""Schemas, readers and writers for Parquet input and result tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaudit.runtime.parallel import map_concurrently
from plaudit.sources.versions import list_complete_versions, write_next_version

# Raw comment fields. Timestamps and flags are strings because their formats vary.
COMMENT_FIELDS = (
    "id string, link_id string, parent_id string, subreddit string, body string, ups bigint, "
    "score bigint, created_utc string, edited string, gilded bigint, stickied string, "
    "controversiality bigint, retrieved_on bigint"
)

SCHEMAS = {
    # The archive: one row per fetch of a comment, with a unique record_id.
    "forum_comments": f"record_id bigint, {COMMENT_FIELDS}",
    # The crawler's messages, delivered at least once.
    "comment_feed": f"message_id bigint, sent_at timestamp, {COMMENT_FIELDS}",
    # Predictions from deployed models for archived comments, logged at least once.
    "score_log": (
        "score_id bigint, record_id bigint, model string, prob double, scored_at timestamp"
    ),
    # Landed JSON Lines dumps, one row per line.
    "dump_lines": "line_id bigint, file_name string, line string",
    # Landed whole-file JSON exports, one row per file.
    "dump_files": "file_name string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the result table ``name`` in ``folder`` and return the stored copy.

    Each write creates a new version, which supersedes earlier ones only once it is complete.
    """
    spark = df.sparkSession
    version_path = write_next_version(
        spark, df.write.format("parquet"), f"{folder}/{name}"
    )
    return spark.read.schema(df.schema).parquet(version_path)


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest complete version of the result table ``name`` in ``folder``."""
    versions = list_complete_versions(spark, f"{folder}/{name}")
    if not versions:
        raise FileNotFoundError(f"{folder} holds no finished table {name}")
    return spark.read.parquet(versions[max(versions)])


def write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently."""
    result_dfs = map_concurrently(
        spark, lambda name: write_table(builders[name](), folder, name), builders
    )
    return dict(zip(builders, result_dfs))
