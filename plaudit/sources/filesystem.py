"""Path utilities backed by the same Hadoop file systems that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, defaulting to the session's file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
