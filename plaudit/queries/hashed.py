"""Queries on hashed features and the models that use them. All fitting uses training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.text import ascii_words
from plaudit.models import explain
from plaudit.models.gradient_descent import (
    STEPS,
    TrainingRun,
    fit_gradient_descent,
    weight_table,
)
from plaudit.models.hashed import HashedModel, fit_logistic_regression, fit_naive_bayes
from plaudit.models.per_subreddit import SubredditModels
from plaudit.models.stochastic import fit_stochastic_gradient
from plaudit.operators import profile
from plaudit.operators.hashed_features import (
    HashedFeatures,
    TextStatistics,
    explode_buckets,
    fit_subreddit_slots,
    with_word_counts,
)
from plaudit.operators.sampling import train_test_split, with_split
from plaudit.queries.inputs import comments, read_corpus, read_new_messages
from plaudit.runtime.workspace import cached, checkpoint, unique_folder_path
from plaudit.sources.tables import write_table

# The step after which the training run is stopped and resumed from its saved state.
PAUSE_STEP = 3


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment into lowercase words of two or more ASCII letters."""
    tokens_df = read_corpus(spark, data_dir).select(
        "record_id", ascii_words("body").alias("tokens")
    )
    return tokens_df.selectExpr("*", "size(tokens) AS n_tokens")


def term_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote statistics and popularity lift per token, without fitting a model."""
    return profile.term_popularity(read_corpus(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's term frequencies by hash bucket."""
    counts_df = explode_buckets(read_corpus(spark, data_dir), ["record_id"])
    return counts_df.selectExpr("record_id", "bucket", "int(tf) AS tf")


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash buckets that contain more than one distinct token."""
    return profile.hash_collisions(read_corpus(spark, data_dir))


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's TF-IDF values by hash bucket."""
    corpus_df = read_corpus(spark, data_dir)
    return TextStatistics.fit(train_test_split(corpus_df)[0]).tfidf(
        corpus_df, ["record_id"]
    )


def one_hot_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's one-hot subreddit index, or null for a missing or unseen subreddit."""
    comments_df = comments(spark, data_dir)
    subreddit_index = fit_subreddit_slots(train_test_split(comments_df)[0])
    return subreddit_index.attach(
        comments_df, ["subreddit"], keep_unknown=True
    ).selectExpr(
        "record_id",
        "subreddit",
        "int(slot) AS slot",
        f"{subreddit_index.n_rows} AS n_slots",
    )


def assemble_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each comment's text, subreddit and metadata feature vector."""
    corpus_df = read_corpus(spark, data_dir)
    vectors_df = HashedFeatures.fit(train_test_split(corpus_df)[0]).vectors(
        corpus_df, ["record_id"]
    )
    entries_df = vectors_df.selectExpr(
        "record_id", "inline(arrays_zip(indices, values)) AS (slot, value)"
    )
    return entries_df.filter("value <> 0").selectExpr(
        "record_id", "int(slot) AS slot", "value"
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every comment with an unregularised logistic regression on the hashed features."""
    word_counts_df = checkpoint(_read_corpus_word_counts(spark, data_dir))
    train = word_counts_df.filter("split = 'train'")
    model = fit_logistic_regression(train, HashedFeatures.fit(train))
    return model.score(word_counts_df, ["record_id", "split", "target"]).drop(
        "log_odds"
    )


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with multinomial Naive Bayes on the hashed features."""
    train, test = train_test_split(read_corpus(spark, data_dir))
    return fit_naive_bayes(train).score(test, ["record_id", "target"])


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the Naive Bayes model, then reload it to score the feed messages."""
    output_dir = unique_folder_path(spark, "prediction")
    train, _ = train_test_split(read_corpus(spark, data_dir))
    fit_naive_bayes(train).save(spark, f"{output_dir}/model")
    model = HashedModel.load(spark, f"{output_dir}/model")
    scores_df = model.score(read_new_messages(spark, data_dir), ["message_id", "id"])
    return write_table(scores_df, output_dir, "scores")


def per_subreddit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with per-subreddit word-count models, falling back to a shared model."""
    train, test = train_test_split(read_corpus(spark, data_dir))
    return SubredditModels.fit(train).score(test, "record_id", ["subreddit", "target"])


def gradient_descent_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text-only logistic regression weights after five full-batch gradient steps."""
    train, _ = train_test_split(read_corpus(spark, data_dir))
    return weight_table(spark, *_train_gradient_descent(train))


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the model trained by gradient descent."""
    train, test = train_test_split(read_corpus(spark, data_dir))
    model, _ = _train_gradient_descent(train)
    return model.score(test, ["record_id", "target"]).withColumnRenamed(
        "log_odds", "margin"
    )


def top_hashed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the gradient descent model's lowest and highest weights back to their tokens."""
    train, _ = train_test_split(read_corpus(spark, data_dir))
    return explain.top_hashed_weights(
        weight_table(spark, *_train_gradient_descent(train)), train
    )


def gradient_descent_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the losses and weight norm per step of a run that is stopped midway and resumed."""
    run_dir = unique_folder_path(spark, "descent")
    with cached(_read_corpus_word_counts(spark, data_dir)) as word_counts_df:
        TrainingRun(word_counts_df, run_dir).advance_to(PAUSE_STEP)
        resumed_run = TrainingRun(word_counts_df, run_dir)
        resumed_run.advance_to(STEPS)
    return resumed_run.loss_curve()


def stochastic_gradient_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text-only logistic regression weights after three epochs of mini-batch SGD."""
    train, _ = train_test_split(read_corpus(spark, data_dir))
    with cached(
        with_word_counts(train).selectExpr("record_id", "target", "word_counts")
    ) as word_counts_df:
        text_stats = TextStatistics.fit(word_counts_df)
        return weight_table(
            spark,
            fit_stochastic_gradient(word_counts_df, text_stats, "record_id"),
            text_stats,
        )


def _read_corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all comments with their train/test split, replacing the text with word counts."""
    return with_word_counts(with_split(read_corpus(spark, data_dir))).drop("id", "body")


def _train_gradient_descent(train: DataFrame) -> tuple[HashedModel, TextStatistics]:
    with cached(
        with_word_counts(train).selectExpr("target", "word_counts")
    ) as word_counts_df:
        text_stats = TextStatistics.fit(word_counts_df)
        return fit_gradient_descent(word_counts_df, text_stats), text_stats
