"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory. If neither is set, uses a temporary folder in
    local mode and raises an error otherwise.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="plaudit-")
        folder = folder.rstrip("/")
        if (
            not checkpoint_dir
            or f"{urlparse(folder).path}/" not in f"{checkpoint_dir}/"
        ):
            sc.setCheckpointDir(folder)
    return folder


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An existing cache is left unchanged.

    Caching preserves lineage, so partitions on a lost executor can be recomputed.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
