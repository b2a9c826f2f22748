"""Explainable classifiers on named features: balanced logistic regression and Naive Bayes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plaudit.functions.probability import predicted_class, round_for_ties, sigmoid
from plaudit.functions.sql import to_aliased_columns, double
from plaudit.models.logistic import LogisticProblem
from plaudit.models.weights import Weights, weights_from_table
from plaudit.operators.lookup import Lookup
from plaudit.operators.named_features import NamedFeatures
from plaudit.operators.sampling import ClassCounts
from plaudit.runtime.parallel import (
    coalesce_for_cores,
    map_concurrently,
    run_concurrently,
)
from plaudit.runtime.workspace import checkpoint
from plaudit.sources.tables import create_local_table

# Inverse regularisation strength: larger values mean a weaker penalty.
DEFAULT_C = 1.0
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class NamedModel:
    """A linear model together with the features that it was fitted on."""

    features: NamedFeatures
    weights: Weights
    intercept: float
    nonnegative: bool = False

    def score(
        self, comments: DataFrame, key_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``key_col`` and ``keep_cols`` with ``log_odds``, ``prob`` and ``pred``.

        ``key_col`` must be unique. ``log_odds`` is null if the model was trained on a single class.
        """
        return self.score_vectors(self.features.vectors(comments, key_col, keep_cols))

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Score comments already encoded with this model's features. See :meth:`score`."""
        keep_cols = vectors.drop("indices", "values").columns
        if self.nonnegative:
            clipped = "if(array_min(values) < 0, transform(values, x -> greatest(x, 0D)), values)"
            vectors = vectors.withColumn("values", expr(clipped))
        log_odds = "total" if math.isfinite(self.intercept) else "double(NULL)"
        return (
            self.weights.dot(
                vectors, keep_cols, {"dot": range(self.features.n_features)}
            )
            .selectExpr(
                "*", f"{round_for_ties(f'{double(self.intercept)} + dot')} AS total"
            )
            .selectExpr(
                *keep_cols, f"{log_odds} AS log_odds", f"{sigmoid('total')} AS prob"
            )
            .selectExpr("*", f"{predicted_class()} AS pred")
        )

    def coefficients(self) -> DataFrame:
        """Return ``(index, feature, weight)`` for every feature."""
        return (
            self.features.names().join(self.weights.table(), "index", "left").fillna(0)
        )

    def save(self, path: str) -> None:
        """Save the model as Parquet tables under ``path``, which must not already contain one."""
        spark = self.features.spark
        run_concurrently(
            spark,
            lambda: self.features.save(path),
            lambda: self.weights.table().write.parquet(f"{path}/weights"),
        )
        parameters = [(self.intercept, self.nonnegative)]
        schema = "intercept double, nonnegative boolean"
        create_local_table(spark, parameters, schema).write.parquet(
            f"{path}/parameters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NamedModel:
        """Load a model written by :meth:`save`."""
        features, weights, parameters = run_concurrently(
            spark,
            lambda: NamedFeatures.load(spark, path),
            lambda: weights_from_table(
                Lookup.of_stored(spark.read.parquet(f"{path}/weights"))
            ),
            lambda: spark.read.parquet(f"{path}/parameters").first(),
        )
        return cls(features, weights, *parameters)


@dataclass(frozen=True)
class TrainingSet:
    """Fitted features and the feature vectors of the training comments."""

    features: NamedFeatures
    vectors: DataFrame

    @classmethod
    def encode(
        cls, train: DataFrame, key_col: str, **vocabulary_limits: float
    ) -> TrainingSet:
        """Fit the features on prepared comments and encode them. ``key_col`` must be unique."""
        features = NamedFeatures.fit(train, **vocabulary_limits)
        return cls(features, features.vectors(train, key_col, ["ups", "target"]))

    @property
    def classes(self) -> ClassCounts:
        return self.features.scales.classes

    def stored(self) -> TrainingSet:
        """Return a copy with the vectors checkpointed so that multiple fits can reuse them."""
        return replace(self, vectors=checkpoint(self.vectors))


def fit_balanced_logistic(
    training: TrainingSet, c: float = DEFAULT_C, indices: range | None = None
) -> NamedModel:
    """Fit an L2-regularised logistic regression with balanced class weights.

    If ``indices`` is given, only those features are used and all others have weight 0.
    """
    return fit_balanced_logistic_path(training, [c], indices)[0]


def fit_balanced_logistic_path(
    training: TrainingSet, cs: Sequence[float], indices: range | None = None
) -> list[NamedModel]:
    """Fit one :func:`fit_balanced_logistic` model per value in ``cs`` from one copy of the data."""
    features = training.features
    indices = range(features.n_features) if indices is None else indices
    problem = LogisticProblem(
        training.vectors,
        indices,
        training.classes,
        balanced=True,
        one_hot=features.category_indices,
    )
    return [
        NamedModel(features, *solution)
        for solution in problem.solve_each(cs, MAX_ITERATIONS)
    ]


def fit_named_naive_bayes(training: TrainingSet) -> NamedModel:
    """Fit multinomial Naive Bayes with Laplace smoothing and an unsmoothed class prior.

    Negative feature values are clipped to 0.
    """
    [(model, _)] = fit_naive_bayes_per_label(training, ["target"])
    return model


def fit_naive_bayes_per_label(
    training: TrainingSet, label_exprs: Sequence[str]
) -> list[tuple[NamedModel, ClassCounts]]:
    """Return a Naive Bayes model and class counts per 0/1 label expression, fitted in one pass."""
    sum_exprs, total_exprs = {}, {}
    for i, label_expr in enumerate(label_exprs):
        sum_exprs[f"other_{i}"] = f"1 + sum(greatest(value, 0D) * (1 - {label_expr}))"
        sum_exprs[f"popular_{i}"] = f"1 + sum(greatest(value, 0D) * {label_expr})"
        sum_exprs[f"n_popular_{i}"] = f"sum({label_expr})"
        total_exprs[f"offset_{i}"] = (
            f"coalesce(ln(sum(other_{i}) / sum(popular_{i})), 0D)"
        )
        # Numeric features appear in every vector, so the max is the number of popular comments.
        total_exprs[f"n_popular_{i}"] = f"coalesce(max(n_popular_{i}), 0)"
    # Coalesce to reduce the shuffle: each task writes one row per distinct feature.
    vectors = coalesce_for_cores(training.vectors, training.classes.total)
    entries = vectors.selectExpr(
        "*", "inline(arrays_zip(indices, values)) (index, value)"
    )
    counts = Lookup.of(
        entries.groupBy("index").agg(*to_aliased_columns(**sum_exprs)), **total_exprs
    )

    def build_model(i: int) -> tuple[NamedModel, ClassCounts]:
        weight = f"ln(popular_{i} / other_{i}) + {double(counts.totals[f'offset_{i}'])} AS weight"
        n_popular = counts.totals[f"n_popular_{i}"]
        classes = ClassCounts(training.classes.total - n_popular, n_popular)
        weights = weights_from_table(counts.select("index", weight))
        return (
            NamedModel(training.features, weights, classes.log_odds, nonnegative=True),
            classes,
        )

    return map_concurrently(
        training.features.spark, build_model, range(len(label_exprs))
    )
