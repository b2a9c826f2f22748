"""Named features: unigrams, bigrams, scaled metadata and subreddits, each with its own name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.comments import SUBREDDIT_NAME
from plaudit.functions.sql import double
from plaudit.operators.lookup import Lookup
from plaudit.operators.sampling import CLASS_COUNT_EXPRS, ClassCounts
from plaudit.operators.vocabulary import (
    MAX_DF_SHARE,
    MIN_DF,
    fit_vocabulary,
    explode_tfidf,
    normalized_tfidf,
)
from plaudit.runtime.parallel import map_concurrently, run_concurrently
from plaudit.runtime.settings import MAX_MLLIB_FEATURES
from plaudit.sources.tables import create_local_table

# The unscaled numeric features, in index order. Here weekday 0 is Monday.
NUMERIC_EXPRESSIONS = {
    "stickied": "double(stickied)",
    "controversiality": "double(controversiality)",
    "gilded_flag": "double(gilded_flag)",
    "edit_delay": "edit_delay",
    "hour": "double(hour)",
    "weekday": "greatest(weekday - 1D, 0D)",
}

# Feature names, prefixed by feature group.
NUMERIC_FEATURES = tuple(f"num__{name}" for name in NUMERIC_EXPRESSIONS)
CATEGORY_FEATURE = f"concat('cat__subreddit_', {SUBREDDIT_NAME})"
TEXT_FEATURE = "concat('txt__', term)"


def categories(train: DataFrame) -> DataFrame:
    """Return the ``feature`` name of each training subreddit, including the missing category."""
    return train.selectExpr(f"{CATEGORY_FEATURE} AS feature").distinct()


def with_category(comments: DataFrame, category_lookup: Lookup) -> DataFrame:
    """Add the ``feature`` name of each comment's subreddit and its ``index`` (null if unseen)."""
    with_feature = comments.selectExpr("*", f"{CATEGORY_FEATURE} AS feature")
    return category_lookup.attach(with_feature, ["feature"], keep_unknown=True)


@dataclass(frozen=True)
class NumericScales:
    """The training set's class counts and the standard deviation of each numeric feature."""

    classes: ClassCounts
    divisors: Mapping[str, float]

    @classmethod
    def fit(cls, train: DataFrame) -> NumericScales:
        # Detect constant columns with min and max, since their stddev may not be exactly 0.
        stddevs = [
            f"if(min({x}) < max({x}), stddev_pop({x}), 1D)"
            for x in NUMERIC_EXPRESSIONS.values()
        ]
        return cls.from_table(train.selectExpr(*CLASS_COUNT_EXPRS, *stddevs))

    @classmethod
    def from_table(cls, table: DataFrame) -> NumericScales:
        n_other, n_popular, *divisors = table.first()
        return cls(
            ClassCounts(n_other, n_popular), dict(zip(NUMERIC_EXPRESSIONS, divisors))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = "n_other bigint, n_popular bigint" + "".join(
            f", {n} double" for n in NUMERIC_EXPRESSIONS
        )
        return create_local_table(
            spark, [(*self.classes, *self.divisors.values())], schema
        )

    def scaled(self) -> dict[str, str]:
        """Return SQL for each scaled feature, by name. Values are not centred, so 0 stays 0."""
        return {
            name: f"{x} / {double(self.divisors[name])}"
            for name, x in NUMERIC_EXPRESSIONS.items()
        }


@dataclass(frozen=True)
class NamedFeatures:
    """The fitted features, indexed in order: terms, numeric features, then categories."""

    scales: NumericScales
    terms: Lookup
    categories: Lookup

    @classmethod
    def fit(
        cls, train: DataFrame, min_df: int = MIN_DF, max_df_share: float = MAX_DF_SHARE
    ) -> NamedFeatures:
        def fit_scales_and_terms() -> tuple[NumericScales, Lookup]:
            scales = NumericScales.fit(train)
            terms = fit_vocabulary(train, scales.classes.total, min_df, max_df_share)
            term_lookup = Lookup.numbered(terms.drop("df"), "index")
            if term_lookup.n_rows > MAX_MLLIB_FEATURES.of(train.sparkSession):
                # Keep the weights of frequent terms adjacent for CPU cache locality.
                term_lookup = Lookup.numbered(
                    term_lookup.rows.sortWithinPartitions("idf"), "index"
                )
            return scales, term_lookup

        def fit_categories() -> Lookup:
            return Lookup.numbered(categories(train), "index")

        scales_and_terms, subreddits = run_concurrently(
            train.sparkSession, fit_scales_and_terms, fit_categories
        )
        return cls(*scales_and_terms, subreddits)

    @property
    def spark(self) -> SparkSession:
        return self.terms.rows.sparkSession

    @property
    def text_indices(self) -> range:
        return range(self.terms.n_rows)

    @property
    def numeric_indices(self) -> range:
        return range(
            self.text_indices.stop, self.text_indices.stop + len(NUMERIC_EXPRESSIONS)
        )

    @property
    def category_indices(self) -> range:
        return range(
            self.numeric_indices.stop,
            self.numeric_indices.stop + self.categories.n_rows,
        )

    @property
    def n_features(self) -> int:
        return self.category_indices.stop

    def names(self) -> DataFrame:
        """Return an ``(index, feature)`` row for every feature."""
        numeric_rows = list(zip(self.numeric_indices, NUMERIC_FEATURES))
        category_offset = self.category_indices.start
        return (
            self.terms.rows.selectExpr("index", f"{TEXT_FEATURE} AS feature")
            .union(
                create_local_table(
                    self.spark, numeric_rows, "index bigint, feature string"
                )
            )
            .union(
                self.categories.rows.selectExpr(f"{category_offset} + index", "feature")
            )
        )

    def vectors(
        self, comments: DataFrame, key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the unique ``key`` and ``keep`` columns with feature ``indices`` and ``values``.

        Numeric features are included even when they are 0, so no vector is empty.
        """
        numeric_indices = self.numeric_indices
        known_flag = "int(index IS NOT NULL)"
        encoded = with_category(comments, self.categories).selectExpr(
            "*",
            f"""concat(sequence({numeric_indices[0]}L, {numeric_indices[-1]}L),
                       array_repeat({numeric_indices.stop} + index, {known_flag})) AS _indices""",
            f"""concat(array({", ".join(self.scales.scaled().values())}),
                       array_repeat(1D, {known_flag})) AS _values""",
        )
        tfidf = normalized_tfidf(
            encoded, self.terms, "index", key, [*keep, "_indices", "_values"]
        )
        return tfidf.selectExpr(
            key,
            *keep,
            "concat(labels, _indices) AS indices",
            "concat(values, _values) AS values",
        )

    def rows(self, comments: DataFrame, key: str) -> DataFrame:
        """Return one ``(key, feature, value)`` row per comment and non-zero feature."""
        text = explode_tfidf(comments, self.terms, key).selectExpr(
            key, TEXT_FEATURE, "value"
        )
        entries = [
            f"'{n}', {x}"
            for n, x in zip(NUMERIC_FEATURES, self.scales.scaled().values())
        ]
        entries.append("feature, double(index IS NOT NULL)")
        metadata = with_category(comments, self.categories).selectExpr(
            key, f"stack({len(entries)}, {', '.join(entries)}) AS (feature, value)"
        )
        return metadata.filter("value <> 0").union(text)

    def save(self, path: str) -> None:
        """Write the fitted features as Parquet tables under ``path``."""
        tables = {
            "scales": self.scales.to_table(self.spark),
            "terms": self.terms.rows,
            "categories": self.categories.rows,
        }
        map_concurrently(
            self.spark, lambda key: tables[key].write.parquet(f"{path}/{key}"), tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NamedFeatures:
        """Load features written by :meth:`save`."""
        readers = {
            "scales": NumericScales.from_table,
            "terms": Lookup.of_stored,
            "categories": Lookup.of_stored,
        }

        def read(name: str) -> NumericScales | Lookup:
            return readers[name](spark.read.parquet(f"{path}/{name}"))

        return cls(*map_concurrently(spark, read, readers))
