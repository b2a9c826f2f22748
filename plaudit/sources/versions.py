"""Versioned tables with atomic writes.

Each write goes to a new folder and is committed only once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so a job can stop at any point and safely retry a write. Each
table supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, regexp_extract, struct

from plaudit.runtime.workspace import checkpoint
from plaudit.sources.filesystem import glob_paths, get_folder_size

# A keyed table compacts its latest versions once a read would span more than this many.
MAX_LIVE_VERSIONS = 16

_VERSION_OF_FILE = r"/v([0-9]{10})-[0-9a-f]{32}(?:-from[0-9]+)?/[^/]*$"


def list_complete_versions(
    spark: SparkSession, path: str, pattern: str = "*"
) -> dict[int, str]:
    """Map each committed version under ``path`` to its folder, in ascending version order.

    If a version was written more than once, only one of the attempts is returned.
    """
    return {
        int(match[1]): marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{path}/v{pattern}-*/_SUCCESS")
        if (match := re.search(_VERSION_OF_FILE, marker))
    }


def write_version(
    writer: DataFrameWriter, path: str, version: int, first: int | None = None
) -> str:
    """Write ``version`` under ``path`` and return its folder.

    If ``first`` is given, the folder name records that it supersedes all versions from ``first`` on.
    """
    folder = f"{path}/v{version:010d}-{uuid.uuid4().hex}{'' if first is None else f'-from{first}'}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(folder)
    return folder


def write_next_version(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    """Write the next version under ``path`` and return its folder."""
    return write_version(
        writer, path, max(list_complete_versions(spark, path), default=-1) + 1
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered versions that share a schema, stored as Parquet under ``path``."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, version: int, first: int | None = None) -> None:
        """Write ``rows`` as ``version``. See :func:`write_version`."""
        write_version(rows.write.format("parquet"), self.path, version, first)

    def last(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(list_complete_versions(self.spark, self.path), default=-1)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default) and add a ``version`` column."""
        if versions is None:
            folders = list_complete_versions(self.spark, self.path)
        else:
            version_list = ",".join(f"{version:010d}" for version in versions)
            folders = (
                list_complete_versions(self.spark, self.path, f"{{{version_list}}}")
                if versions
                else {}
            )
            if missing := sorted(set(versions) - set(folders)):
                raise FileNotFoundError(f"{self.path} lacks the versions {missing}")
        df = self.spark.read.schema(self.schema).parquet(*folders.values())
        version_col = regexp_extract("_metadata.file_path", _VERSION_OF_FILE, 1)
        return df.withColumn("version", version_col.cast("long"))


class KeyedTable:
    """A table with one row per key, updated by upserts with consecutive versions starting at 0.

    An upsert writes only the changed rows, sorted by key so that key-range reads can skip data.
    Periodically it also compacts earlier versions, but only those of similar size: a large table
    is rewritten once the accumulated changes reach its own size. Keys must be non-null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.versions = VersionedTable(spark, path, schema)
        self.keys = list(keys)

    def read(
        self, as_of: int | None = None, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Read the snapshot at version ``as_of`` (latest by default); empty before the first upsert.

        ``key_filter`` is a predicate on the key columns and is pushed down to the scans.
        """
        live_folders = self.live_versions(
            self.versions.last() if as_of is None else as_of
        )
        return self._combined(list(live_folders), key_filter)

    def live_versions(self, as_of: int) -> dict[int, str]:
        """Return the version folders in snapshot ``as_of``, latest first. Others can be expired."""
        committed_folders = list_complete_versions(
            self.versions.spark, self.versions.path
        )
        live_folders = {}
        while as_of >= 0:
            if as_of not in committed_folders:
                raise FileNotFoundError(f"{self.versions.path} lacks version {as_of}")
            live_folders[as_of] = committed_folders[as_of]
            compaction_match = re.search("-from([0-9]+)$", committed_folders[as_of])
            as_of = (int(compaction_match[1]) if compaction_match else as_of) - 1
        return live_folders

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Insert or replace the rows of ``updates_df``, which must have unique keys."""
        live_folders = self.live_versions(version - 1)
        if len(live_folders) < MAX_LIVE_VERSIONS:
            self.versions.write(updates_df.sortWithinPartitions(*self.keys), version)
            return
        sizes = [
            get_folder_size(self.versions.spark, folder)
            for folder in live_folders.values()
        ]
        candidate_counts = (
            i + 1 for i in range(len(sizes)) if sizes[i] <= sum(sizes[:i])
        )
        n_to_compact = max(candidate_counts, default=1)
        versions = [*live_folders, -1]
        compacted_df = self._apply(
            self._combined(versions[:n_to_compact]), checkpoint(updates_df)
        )
        self.versions.write(
            compacted_df.orderBy(*self.keys), version, first=versions[n_to_compact] + 1
        )

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add ``increments_df`` to the running totals and upsert the result as ``version``."""
        value_cols = [name for name in increments_df.columns if name not in self.keys]
        totals_df = (
            self.read(version - 1)
            .withColumn("changed", lit(False))
            .unionByName(increments_df.withColumn("changed", lit(True)))
            .groupBy(*self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in value_cols),
                F.max("changed").alias("changed"),
            )
        )
        self.upsert(totals_df.filter("changed").drop("changed"), version)

    def _combined(
        self, versions_desc: list[int], key_filter: Column | str = "true"
    ) -> DataFrame:
        base_df = (
            self.versions.read(versions_desc[-1:]).filter(key_filter).drop("version")
        )
        if len(versions_desc) < 2:
            return base_df
        updates_df = (
            self.versions.read(versions_desc[:-1])
            .filter(key_filter)
            .groupBy(*self.keys)
            .agg(max_by(struct(*base_df.columns), "version").alias("row"))
            .select("row.*")
        )
        return self._apply(base_df, updates_df)

    def _apply(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            rows.join(updates_df, self.keys, "left_anti")
            .unionByName(updates_df)
            .select(*rows.columns)
        )
