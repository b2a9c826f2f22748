"""Spark session builder with defaults tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative fits checkpoint on every step; let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every message id, which is too much to keep in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A study reuses more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "plaudit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Settings passed here or to ``spark-submit`` override the defaults.

    The recommended settings affect only performance, not results.
    """
    overrides = dict(settings or {})
    if master:
        overrides["spark.master"] = master
    # Settings passed to spark-submit are only visible once the JVM gateway is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    conf = SparkConf().setAppName(name).setAll(overrides.items())
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
