"""Queries for named features and explainable models. All fitting uses only the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.sql import to_aliased_columns
from plaudit.functions.text import normalized_words
from plaudit.functions.times import utc_date
from plaudit.models import explain
from plaudit.models.named import (
    NamedModel,
    TrainingSet,
    fit_balanced_logistic,
    fit_named_naive_bayes,
)
from plaudit.operators import profile, vocabulary
from plaudit.operators.lookup import Lookup
from plaudit.operators.named_features import (
    NamedFeatures,
    NumericScales,
    categories,
    with_category,
)
from plaudit.operators.sampling import train_test_split
from plaudit.queries.inputs import comments, read_corpus, read_new_messages
from plaudit.runtime.workspace import checkpoint


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment into lowercase words with accents stripped, in any Unicode script."""
    tokens_df = read_corpus(spark, data_dir).select(
        "record_id", normalized_words("body").alias("tokens")
    )
    return tokens_df.selectExpr("*", "size(tokens) AS n_tokens")


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per comment."""
    return vocabulary.explode_terms(read_corpus(spark, data_dir), ["record_id"])


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts, overall and per subreddit."""
    return profile.estimate_vocabulary_size(read_corpus(spark, data_dir))


def pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms within the document frequency bounds, indexed in code point order."""
    train_df, _ = train_test_split(read_corpus(spark, data_dir))
    terms_df = checkpoint(vocabulary.fit_vocabulary(train_df, train_df.count()))
    term_lookup = Lookup.numbered(terms_df.orderBy("term"), "term_index")
    return term_lookup.rows.selectExpr("term", "term_index", "df", "idf")


def sublinear_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's L2-normalized TF-IDF weights with sublinear term frequency."""
    corpus_df = read_corpus(spark, data_dir)
    train_df, _ = train_test_split(corpus_df)
    term_lookup = Lookup.of(vocabulary.fit_vocabulary(train_df, train_df.count()))
    return vocabulary.explode_tfidf(corpus_df, term_lookup, "record_id")


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each comment's six metadata features by their training set standard deviations."""
    comments_df = comments(spark, data_dir)
    scales = NumericScales.fit(train_test_split(comments_df)[0])
    return comments_df.select("record_id", *to_aliased_columns(**scales.scaled()))


def one_hot_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's one-hot subreddit feature, or null for an unseen subreddit."""
    comments_df = comments(spark, data_dir)
    train_df, _ = train_test_split(comments_df)
    category_lookup = Lookup.numbered(categories(train_df).orderBy("feature"), "index")
    return with_category(comments_df, category_lookup).selectExpr(
        "record_id",
        "if(index IS NULL, NULL, feature) AS feature",
        "int(index) AS category_index",
        f"{category_lookup.n_rows} AS n_categories",
    )


def assemble_named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's non-zero text, numeric and subreddit features by name."""
    corpus_df = read_corpus(spark, data_dir)
    return NamedFeatures.fit(train_test_split(corpus_df)[0]).rows(
        corpus_df, "record_id"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage of the feed by the archive's vocabulary and subreddits."""
    features = NamedFeatures.fit(train_test_split(read_corpus(spark, data_dir))[0])
    date_expr = f"{utc_date('unix_seconds(sent_at)')} AS date"
    messages_df = read_new_messages(spark, data_dir).selectExpr("*", date_expr)
    return profile.compute_vocabulary_coverage(messages_df, features, "date")


def named_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with multinomial Naive Bayes on the named features."""
    train_df, test_df = train_test_split(read_corpus(spark, data_dir))
    model = fit_named_naive_bayes(TrainingSet.encode(train_df, "record_id"))
    return model.score(test_df, "record_id", ["target"])


def balanced_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with class-balanced, L2-regularized logistic regression."""
    model, test_df = _fit_balanced_model(spark, data_dir)
    return model.score_vectors(test_df).drop("log_odds")


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with the lowest and highest coefficients in the balanced model."""
    train_df, _ = train_test_split(read_corpus(spark, data_dir))
    return explain.top_coefficients(
        fit_balanced_logistic(TrainingSet.encode(train_df, "record_id"))
    )


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean absolute Shapley value over the test set."""
    return explain.feature_attribution(*_fit_balanced_model(spark, data_dir))


def attribution_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how attributions vary with feature value for the 20 most important features."""
    return explain.attribution_beeswarm(*_fit_balanced_model(spark, data_dir))


def comment_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test comment's score into text, subreddit and metadata contributions."""
    return explain.comment_attributions(*_fit_balanced_model(spark, data_dir))


def _fit_balanced_model(
    spark: SparkSession, data_dir: str
) -> tuple[NamedModel, DataFrame]:
    """Fit the balanced model and return it with the test set's feature vectors."""
    train_df, test_df = train_test_split(read_corpus(spark, data_dir))
    model = fit_balanced_logistic(TrainingSet.encode(train_df, "record_id"))
    return model, model.features.vectors(test_df, "record_id", ["target"])
