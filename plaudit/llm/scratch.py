"""Intermediate tables on shared storage, for jobs that shuffle the whole corpus at each step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plaudit.runtime.workspace import unique_folder_path

# Makes Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes wide, so row groups are small and their size is checked after every row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


class ScratchStore:
    """Writes tables to new folders under ``parent``, and only ever deletes folders it created.

    When used as a context manager, it deletes all of them on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.parent = parent
        self._written: set[str] = set()

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._written)

    def write(self, rows: DataFrame, prefix: str, *partition_by: str) -> str:
        """Write ``rows`` to a new Parquet folder and return its path."""
        if self.parent is None:
            folder = unique_folder_path(self.spark, prefix)
        else:
            folder = f"{self.parent}/{prefix}-{uuid.uuid4().hex}"
        conf = self.spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, True)
        try:
            rows.write.options(**PARQUET_OPTIONS).parquet(
                folder, partitionBy=partition_by or None
            )
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        self._written.add(folder)
        return folder

    def store(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads it back."""
        return self.spark.read.schema(rows.schema).parquet(self.write(rows, prefix))

    def discard(self, *folders: str) -> None:
        """Delete the given folders, ignoring any that this store did not write."""
        for folder in self._written.intersection(folders):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
            path.getFileSystem(hadoop_conf).delete(path, True)
            self._written.remove(folder)


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` without cleanup, since the returned DataFrame reads the files lazily."""
    return ScratchStore(rows.sparkSession).store(rows, prefix)
