"""Holdout evaluation: fit a model family on the training set and score the test set.

Each family encodes the comments once and reuses the features across its models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plaudit.models.gradient_descent import fit_gradient_descent
from plaudit.models.hashed import HashedModel, fit_logistic_regression, fit_naive_bayes
from plaudit.models.named import (
    NamedModel,
    TrainingSet,
    fit_balanced_logistic,
    fit_named_naive_bayes,
)
from plaudit.operators.diagnostics import CONTEXT_COLUMNS, with_context, with_errors
from plaudit.operators.hashed_features import (
    METADATA_COLUMNS,
    HashedFeatures,
    TextStatistics,
    fit_subreddit_slots,
    with_word_counts,
)
from plaudit.operators.sampling import ClassCounts
from plaudit.runtime.parallel import map_concurrently, run_concurrently
from plaudit.runtime.workspace import cached, checkpoint

LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
GRADIENT_DESCENT = "gradient_descent_lr"
BALANCED_LOGISTIC = "balanced_logistic_regression"
NAMED_NAIVE_BAYES = "named_naive_bayes"

# Unique key column of the prepared comments table.
KEY = "record_id"


class HoldoutResult(NamedTuple):
    """Fitted models with their checkpointed evaluation rows, which have a ``model`` column."""

    models: Mapping[str, HashedModel | NamedModel]
    train_classes: ClassCounts
    test: DataFrame
    evaluation: DataFrame


def evaluate_hashed_models(
    train: DataFrame, test: DataFrame, model_names: Sequence[str]
) -> HoldoutResult:
    """Fit and evaluate the hashed-feature models listed in ``model_names``."""
    spark = train.sparkSession
    with cached(_select_hashed_inputs(train)) as train_inputs:
        text_stats, test_inputs = run_concurrently(
            spark,
            lambda: TextStatistics.fit(train_inputs),
            lambda: checkpoint(_select_hashed_inputs(test)),
        )
        trainers = {
            LOGISTIC_REGRESSION: lambda: fit_logistic_regression(
                train_inputs,
                HashedFeatures(text_stats, fit_subreddit_slots(train_inputs)),
            ),
            NAIVE_BAYES: lambda: fit_naive_bayes(train_inputs, text_stats),
            GRADIENT_DESCENT: lambda: fit_gradient_descent(train_inputs, text_stats),
        }
        models = dict(
            zip(
                model_names,
                run_concurrently(spark, *(trainers[name] for name in model_names)),
            )
        )
    scores = {
        name: model.score(test_inputs, ["target"]) for name, model in models.items()
    }
    return HoldoutResult(
        models, text_stats.classes, test_inputs, _build_evaluation_table(scores)
    )


def evaluate_named_models(train: DataFrame, test: DataFrame) -> HoldoutResult:
    """Fit and evaluate both models on named features."""
    spark = train.sparkSession
    training_set, test_vectors = encode_split(
        train, with_context(test), ["target", *CONTEXT_COLUMNS]
    )
    trainers = {
        BALANCED_LOGISTIC: fit_balanced_logistic,
        NAMED_NAIVE_BAYES: fit_named_naive_bayes,
    }
    models = dict(
        zip(
            trainers,
            map_concurrently(spark, lambda fit: fit(training_set), trainers.values()),
        )
    )
    scores = {name: model.score_vectors(test_vectors) for name, model in models.items()}
    return HoldoutResult(
        models, training_set.classes, test_vectors, _build_evaluation_table(scores)
    )


def encode_split(
    train: DataFrame, test: DataFrame, keep_cols: Sequence[str] = ("target",)
) -> tuple[TrainingSet, DataFrame]:
    """Fit named features on ``train`` and materialize both splits as vectors for models to reuse."""
    training_set = TrainingSet.encode(train, KEY)
    materialized_train, test_vectors = run_concurrently(
        train.sparkSession,
        training_set.stored,
        lambda: checkpoint(training_set.features.vectors(test, KEY, keep_cols)),
    )
    return materialized_train, test_vectors


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union tables that share a schema, adding each one's mapping key as ``label_col``."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _select_hashed_inputs(comments: DataFrame) -> DataFrame:
    return with_word_counts(comments).selectExpr(
        "target", "word_counts", "subreddit", *METADATA_COLUMNS
    )


def _build_evaluation_table(scores: Mapping[str, DataFrame]) -> DataFrame:
    return checkpoint(with_errors(union_with_label(scores, "model")))
