"""Size thresholds at which operators switch execution strategy.

They do not affect results, except for small solver-dependent differences in regularized fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigurableLimit(NamedTuple):
    """An integer limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.plaudit.maxBroadcastBytes", 128 << 20)

# Feature limit for regularized fits in MLlib, which stores and transfers dozens of vectors that long.
MAX_MLLIB_FEATURES = ConfigurableLimit("spark.plaudit.maxMllibFeatures", 1 << 16)

# Feature limit for regularized fits that hold their coefficients in memory and broadcast them.
MAX_DENSE_FEATURES = ConfigurableLimit("spark.plaudit.maxDenseFeatures", 16 << 20)
