"""Sampling, train/test splits and class weights.

Every random value is a hash of the row's key, so the same rows are selected across reruns, task
retries and repartitioning. None of these operators shuffles the comments.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from plaudit.functions.sql import to_aliased_columns, double
from plaudit.runtime.workspace import cached, checkpoint

SEED = 42

# Comments hash into SPLIT_BUCKETS buckets; buckets below TRAINING_BUCKETS form the training set.
SPLIT_BUCKETS = 10_000
TRAINING_BUCKETS = 8_500

SAMPLE_FRACTION = 0.1
STRATIFIED_TEST_FRACTION = 0.2

# Bits of the 64-bit hash resolved per pass when searching for a stratified split's cutoff.
CUTOFF_STEP_BITS = 13

CLASS_COUNT_EXPRS = ("count_if(target = 0)", "count_if(target = 1)")


class ClassCounts(NamedTuple):
    """Row counts for target 0 and target 1, indexable by target."""

    other: int
    popular: int

    @classmethod
    def of(cls, rows: DataFrame) -> ClassCounts:
        return cls(*rows.selectExpr(*CLASS_COUNT_EXPRS).first())

    @property
    def total(self) -> int:
        return self.other + self.popular

    @property
    def log_odds(self) -> float:
        """The log-odds of target 1: infinite with a single class, 0 without rows."""
        if all(self):
            return math.log(self.popular / self.other)
        return math.copysign(math.inf, self.popular - self.other) if self.total else 0.0

    def balanced_weight(self) -> str:
        """Return SQL for row weights that balance the classes present and sum to the row count."""
        n_classes = sum(n > 0 for n in self)
        weights = {
            t: double(self.total / (n_classes * n)) for t, n in enumerate(self) if n
        }
        return f"double({_value_by_target_sql(weights)})"


def with_row_key(rows: DataFrame, key: str = "record_id") -> DataFrame:
    """Add a unique ``key`` column if it is missing, checkpointing to keep the new ids stable."""
    if key in rows.columns:
        return rows
    return checkpoint(rows.selectExpr(f"monotonically_increasing_id() AS {key}", "*"))


def lot(seed: int = SEED, by: str = "id") -> str:
    """Return SQL that hashes ``by`` to a bucket below ``SPLIT_BUCKETS``. Null hashes as ``''``."""
    digest = f"md5(concat('{seed:d}:', coalesce(string({by}), '')))"
    return f"(bigint(conv(left({digest}, 8), 16, 10)) % {SPLIT_BUCKETS})"


def is_training(
    training_buckets: int = TRAINING_BUCKETS, seed: int = SEED, by: str = "id"
) -> str:
    """Return a SQL predicate for the training set, about 85% of comments by default.

    All fetches of the same comment fall in the same split.
    """
    return f"({lot(seed, by)} < {training_buckets:d})"


def with_split(rows: DataFrame, train_predicate: str | None = None) -> DataFrame:
    """Add ``split``: ``train`` where ``train_predicate`` holds, by default :func:`is_training`."""
    return rows.selectExpr(
        "*", f"if({train_predicate or is_training()}, 'train', 'test') AS split"
    )


def train_test_split(
    comments: DataFrame,
    training_buckets: int = TRAINING_BUCKETS,
    seed: int = SEED,
    by: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Split comments into training and test sets by the hash of ``by``."""
    train_predicate = is_training(training_buckets, seed, by)
    return comments.where(train_predicate), comments.where(f"NOT {train_predicate}")


def draw(salt: str, key: str, seed: int = SEED) -> str:
    """Return SQL for a uniform 64-bit hash of ``key``. Different salts give independent hashes."""
    return f"xxhash64('{salt}:{seed:d}', {key})"


def is_sampled(key: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> str:
    """Return a SQL predicate selecting each ``key`` independently with probability ``fraction``."""
    _validate_fraction(fraction)
    return f"(shiftrightunsigned({draw('sample', key, seed)}, 11) < {int(fraction * 2**53)})"


def bernoulli_sample(
    rows: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample rows without replacement, keeping all columns."""
    return rows.where(is_sampled(key, fraction, seed))


def stratified_split(
    rows: DataFrame,
    key: str,
    test_fraction: float = STRATIFIED_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` so that each class has exactly its proportional share of the test rows.

    The rows with the lowest hashes in each class form the test set. ``key`` must be unique.
    """
    _validate_fraction(test_fraction)
    hash_expr = draw("stratify", key, seed)
    with cached(rows.selectExpr("target", f"{hash_expr} AS draw")) as hashes:
        cutoffs = _find_stratum_cutoffs(
            hashes, allocate_test_counts(ClassCounts.of(hashes), test_fraction)
        )
    return with_split(
        rows, f"coalesce({hash_expr} > {_value_by_target_sql(cutoffs)}, true)"
    )


def allocate_test_counts(counts: ClassCounts, test_fraction: float) -> ClassCounts:
    """Allocate ``ceil(test_fraction * n)`` test rows by largest remainder; ties go to target 0."""
    if not counts.total:
        return counts
    n_test = math.ceil(Fraction(str(test_fraction)) * counts.total)
    n_popular, remainder = divmod(n_test * counts.popular, counts.total)
    n_popular += 2 * remainder > counts.total
    return ClassCounts(n_test - n_popular, n_popular)


def with_balanced_weights(train: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return train.selectExpr("*", f"{ClassCounts.of(train).balanced_weight()} AS weight")


def _find_stratum_cutoffs(
    hashes: DataFrame, test_counts: ClassCounts
) -> dict[int, int]:
    """Return the k-th smallest hash of each class, where k is its entry in ``test_counts``.

    Uses radix selection to avoid sorting a class: each pass builds a histogram of the leading hash
    bits, then narrows to the bin containing the k-th value. Only the histograms are collected.
    """
    pending_ranks = {target: rank for target, rank in enumerate(test_counts) if rank}
    lower_bounds, upper_bounds = {}, {}
    candidates, shift = hashes, 64
    while pending_ranks and shift:
        shift = max(shift - CUTOFF_STEP_BITS, 0)
        histogram = (
            candidates.groupBy("target", shiftright("draw", shift))
            .agg(*to_aliased_columns(low="min(draw)", high="max(draw)", n="count(*)"))
            .toArrow()
            .sort_by("low")
            .to_pandas()
        )
        for target in list(pending_ranks):
            rank = pending_ranks.pop(target)
            bins = histogram[histogram["target"] == target].assign(
                through=lambda r: r["n"].cumsum()
            )
            cutoff_bin = next(bins[bins["through"] >= rank].itertuples())
            lower_bounds[target], upper_bounds[target] = cutoff_bin.low, cutoff_bin.high
            if cutoff_bin.through > rank:
                pending_ranks[target] = rank - cutoff_bin.through + cutoff_bin.n
        lower_bound_sql = _value_by_target_sql(
            {target: lower_bounds[target] for target in pending_ranks}
        )
        candidates = hashes.where(
            f"draw BETWEEN {lower_bound_sql} AND {_value_by_target_sql(upper_bounds)}"
        )
    return upper_bounds


def _value_by_target_sql(values: Mapping[int, object]) -> str:
    return f"if(target = 1, {values.get(1, 'NULL')}, {values.get(0, 'NULL')})"


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies from 0 to 1, not at {fraction}")
