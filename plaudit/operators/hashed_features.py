"""Hashed features: TF-IDF in a fixed number of buckets, one-hot subreddit and raw metadata.

Regardless of corpus size, each fitted text statistic is an array of length ``N_BUCKETS``.
These arrays are sent to the tasks, so weighting and scoring text never shuffles the comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, explode, expr, unwrap_udt

from plaudit.functions.sql import to_aliased_columns
from plaudit.functions.text import ascii_words
from plaudit.operators.lookup import Lookup
from plaudit.operators.sampling import ClassCounts
from plaudit.runtime.parallel import run_concurrently

N_BUCKETS = 262_144

# Sentinel bucket added once per comment, so the same aggregation also counts the comments.
TOTALS_BUCKET = -1

# The metadata features, in feature vector order.
METADATA_COLUMNS = (
    "stickied",
    "controversiality",
    "gilded_flag",
    "hour",
    "weekday",
    "edit_delay",
)


def with_word_counts(comments: DataFrame) -> DataFrame:
    """Add ``word_counts``, a sparse vector of word counts by bucket, if not already present."""
    if "word_counts" in comments.columns:
        return comments
    return _apply_hashing_tf(comments, ascii_words("body"), "word_counts")


def with_bucket(tokens: DataFrame) -> DataFrame:
    """Add the hash ``bucket`` of each ``token``."""
    hashed = _apply_hashing_tf(tokens, array("token"), "_vector")
    return hashed.withColumn("bucket", unwrap_udt("_vector")["indices"][0]).drop(
        "_vector"
    )


def with_weighted_counts(
    comments: DataFrame, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of bucket ``indices`` and weighted counts as ``values``."""
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(weights), inputCol="word_counts", outputCol="_vector"
    )
    weighted = scaler.transform(with_word_counts(comments))
    return weighted.withColumn(output_col, unwrap_udt("_vector")).drop("_vector")


def with_weighted_sum(
    comments: DataFrame, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``, the dot product of the word counts and ``weights``."""
    total = expr(f"aggregate({output_col}.values, 0D, (total, term) -> total + term)")
    return with_weighted_counts(comments, weights, output_col).withColumn(
        output_col, total
    )


def explode_buckets(comments: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per comment and non-empty ``bucket``, with its term frequency ``tf``."""
    counts = with_word_counts(comments).withColumn("counts", unwrap_udt("word_counts"))
    return counts.selectExpr(
        *keep, "inline(arrays_zip(counts.indices, counts.values)) AS (bucket, tf)"
    )


def token_counts(comments: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``n_occurrences`` and ``bucket``."""
    tokens = comments.select(explode(ascii_words("body")).alias("token"))
    return with_bucket(
        tokens.groupBy("token").agg(*to_aliased_columns(n_occurrences="count(*)"))
    )


def bucket_statistics(comments: DataFrame) -> DataFrame:
    """Compute each bucket's document frequency ``df`` and per-class ``tf_popular``/``tf_other``.

    The ``TOTALS_BUCKET`` row holds the comment counts. All statistics are additive across batches.
    """
    buckets = f"array_append(counts.indices, {TOTALS_BUCKET})"
    entries = f"inline(arrays_zip({buckets}, array_append(counts.values, 1D))) AS (bucket, tf)"
    aggregations = to_aliased_columns(
        df="count(*)",
        tf_popular="sum(bigint(tf) * target)",
        tf_other="sum(bigint(tf) * (1 - target))",
    )
    counts = with_word_counts(comments).withColumn("counts", unwrap_udt("word_counts"))
    return counts.selectExpr("target", entries).groupBy("bucket").agg(*aggregations)


def to_bucket_array(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column of an Arrow table with one row per ``bucket`` to a dense array."""
    dense = np.zeros(N_BUCKETS)
    dense[table["bucket"].to_numpy()] = table[column].to_numpy()
    return dense


@dataclass(frozen=True)
class TextStatistics:
    """Per-bucket statistics of the training set, as arrays of length ``N_BUCKETS``."""

    classes: ClassCounts
    df: np.ndarray
    tf_popular: np.ndarray
    tf_other: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame) -> TextStatistics:
        return cls.from_table(bucket_statistics(train))

    @classmethod
    def from_table(cls, statistics: DataFrame) -> TextStatistics:
        """Collect the output of :func:`bucket_statistics` (at most ``N_BUCKETS + 1`` rows)."""
        table = statistics.toArrow().sort_by("bucket")
        totals, buckets = table[:1], table[1:]
        class_counts = (
            sum(totals[name].to_pylist()) for name in ("tf_other", "tf_popular")
        )
        columns = (
            to_bucket_array(buckets, name) for name in ("df", "tf_popular", "tf_other")
        )
        return cls(ClassCounts(*class_counts), *columns)

    @property
    def idf(self) -> np.ndarray:
        """Smoothed IDF, ``ln((N + 1) / (df + 1))``, including buckets unseen in training."""
        return np.log((self.classes.total + 1) / (self.df + 1))

    def tfidf(self, comments: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per comment and non-empty ``bucket``, with its TF-IDF ``value``."""
        entries = "inline(arrays_zip(tfidf.indices, tfidf.values)) AS (bucket, value)"
        return with_weighted_counts(comments, self.idf, "tfidf").selectExpr(
            *keep, entries
        )


def fit_subreddit_slots(train: DataFrame) -> Lookup:
    """Index the training subreddits from 0 by descending comment count, then by name."""
    counts = train.filter("subreddit IS NOT NULL").groupBy("subreddit").count()
    return Lookup.numbered(
        counts.orderBy(desc("count"), "subreddit").drop("count"), "slot"
    )


@dataclass(frozen=True)
class HashedFeatures:
    """Vector layout: text buckets, one slot per training subreddit, then ``METADATA_COLUMNS``."""

    text: TextStatistics
    subreddits: Lookup

    @classmethod
    def fit(cls, train: DataFrame) -> HashedFeatures:
        jobs = (lambda: TextStatistics.fit(train), lambda: fit_subreddit_slots(train))
        return cls(*run_concurrently(train.sparkSession, *jobs))

    @property
    def metadata_slots(self) -> range:
        start = N_BUCKETS + self.subreddits.n_rows
        return range(start, start + len(METADATA_COLUMNS))

    @property
    def n_features(self) -> int:
        return self.metadata_slots.stop

    def vectors(self, comments: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with each comment's feature ``indices`` and ``values``."""
        weighted = with_weighted_counts(comments, self.text.idf, "tfidf")
        metadata_slots = self.metadata_slots
        known_flag = "int(slot IS NOT NULL)"
        return self.subreddits.attach(
            weighted, ["subreddit"], keep_unknown=True
        ).selectExpr(
            *keep,
            f"""concat(cast(tfidf.indices AS array<bigint>),
                       array_repeat({N_BUCKETS} + slot, {known_flag}),
                       sequence({metadata_slots[0]}L, {metadata_slots[-1]}L)) AS indices""",
            f"""concat(tfidf.values,
                       array_repeat(1D, {known_flag}),
                       array({", ".join(METADATA_COLUMNS)})) AS values""",
        )


def _apply_hashing_tf(df: DataFrame, words: Column, output_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol=output_col, numFeatures=N_BUCKETS
    )
    return hashing_tf.transform(df.withColumn("_words", words)).drop("_words")
