"""Data profiling: model-independent corpus statistics and coverage of fitted features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, try_divide

from plaudit.functions import comments as comment
from plaudit.functions.sql import to_aliased_columns
from plaudit.functions.text import ascii_words, normalized_words
from plaudit.operators.hashed_features import token_counts
from plaudit.operators.named_features import NamedFeatures, with_category
from plaudit.operators.prepare import conform_schema
from plaudit.operators.sampling import is_training
from plaudit.operators.vocabulary import count_known_terms
from plaudit.runtime.workspace import checkpoint

# Words in fewer comments are omitted because their popularity statistics are unreliable.
MIN_ROWS_PER_WORD = 5

# Distinct terms are counted with HyperLogLog sketches of 2**13 registers (about 1.2% error).
SKETCH_BITS = 13

# The metadata dimensions used to profile popularity.
PROFILE_DIMENSIONS = {
    "subreddit": comment.SUBREDDIT_NAME,
    "hour": "hour",
    "weekday": "weekday",
    "stickied": "stickied",
    "controversiality": "controversiality",
    "gilded_flag": "gilded_flag",
    "has_edit_delay": "int(edit_delay > 0)",
}


def row_counts(raw: DataFrame) -> DataFrame:
    """Return one row of comment counts for each stage, from loading to the train/test split."""
    is_clean = comment.IS_CLEAN
    is_popular = f"{comment.popularity_label()} = 1"
    conditions = {
        "n_raw": "true",
        "n_null_body": "body IS NULL",
        "n_tombstone": comment.IS_TOMBSTONE,
        "n_missing_ups": f"{comment.HAS_TEXT} AND NOT {comment.HAS_VOTES}",
        "n_clean": is_clean,
    }
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    sums = {
        **{name: name for name in counts},
        "n_clean_ids": "int(n_clean > 0 AND id IS NOT NULL)",
        "n_train": "if(training, n_clean, 0)",
        "n_test": "if(training, 0, n_clean)",
        "n_popular_train": "if(training, n_popular, 0)",
        "n_popular_test": "if(training, 0, n_popular)",
    }
    return (
        conform_schema(raw)
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                **counts, n_popular=f"count_if({is_clean} AND {is_popular})"
            )
        )
        .selectExpr("*", f"{is_training()} AS training")
        .selectExpr(
            *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in sums.items())
        )
    )


def popularity_by_metadata(comments: DataFrame) -> DataFrame:
    """Compute the popular share and mean votes per value of each of the ``PROFILE_DIMENSIONS``."""
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in PROFILE_DIMENSIONS.items()
    )
    aggregations = to_aliased_columns(
        n_rows="count(*)",
        n_popular="sum(target)",
        popular_share="avg(target)",
        mean_ups="avg(ups)",
    )
    return (
        comments.selectExpr(
            "target",
            "ups",
            f"stack({len(PROFILE_DIMENSIONS)}, {stack_args}) AS (feature, value)",
        )
        .groupBy("feature", "value")
        .agg(*aggregations)
    )


def term_popularity(
    comments: DataFrame, min_rows: int = MIN_ROWS_PER_WORD
) -> DataFrame:
    """Compute popularity per word. ``lift`` is its popular share divided by the overall share."""
    tokens = explode(array_distinct(ascii_words("body"))).alias("token")
    aggregations = to_aliased_columns(
        n_rows="count(*)",
        n_popular="sum(target)",
        n_negative="count_if(ups < 0)",
        mean_ups="avg(ups)",
    )
    overall_share = comments.selectExpr("avg(target)").scalar()
    return (
        comments.select("target", "ups", tokens)
        .groupBy("token")
        .agg(*aggregations)
        .filter(f"n_rows >= {min_rows:d}")
        .withColumn("lift", try_divide(F.expr("n_popular / n_rows"), overall_share))
    )


def bucket_word_statistics(comments: DataFrame) -> DataFrame:
    """Compute each hash bucket's distinct word count, total occurrences and most frequent word."""
    aggregations = to_aliased_columns(
        n_tokens="count(*)",
        n_occurrences="sum(n_occurrences)",
        top_token="min_by(token, (-n_occurrences, token))",
        top_share="max(n_occurrences) / sum(n_occurrences)",
    )
    return token_counts(comments).groupBy("bucket").agg(*aggregations)


def hash_collisions(comments: DataFrame) -> DataFrame:
    """Return :func:`bucket_word_statistics` for buckets with more than one distinct word."""
    return bucket_word_statistics(comments).filter("n_tokens > 1")


def estimate_vocabulary_size(comments: DataFrame) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, per subreddit and overall.

    Only sketches are shuffled. The overall estimates merge the per-subreddit sketches.
    """
    # With many sketches Spark uses sort-based aggregation; sorting before the explode is cheaper.
    texts = comments.selectExpr("subreddit", "body").sortWithinPartitions("subreddit")
    # The null sentinel after each comment's last word forms no bigram and counts the comment.
    entries = (
        "inline(arrays_zip(array_append(words, NULL), slice(words, 2, size(words))))"
    )
    sketches = checkpoint(
        texts.withColumn("words", normalized_words("body"))
        .selectExpr("subreddit", f"{entries} AS (word, next)")
        .selectExpr(
            "subreddit",
            "if(word IS NULL, NULL, xxhash64(word)) AS word",
            "if(next IS NULL, NULL, xxhash64(word, next)) AS pair",
        )
        .groupBy("subreddit")
        .agg(
            *to_aliased_columns(
                n_rows="count_if(word IS NULL)",
                words=f"hll_sketch_agg(word, {SKETCH_BITS})",
                pairs=f"hll_sketch_agg(pair, {SKETCH_BITS})",
            )
        )
    )
    overall = sketches.selectExpr(
        "'all' AS scope",
        "'' AS subreddit",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "hll_sketch_estimate(hll_union_agg(words)) AS est_words",
        "hll_sketch_estimate(hll_union_agg(pairs)) AS est_pairs",
    )
    estimates = ("hll_sketch_estimate(words)", "hll_sketch_estimate(pairs)")
    per_subreddit = sketches.selectExpr(
        "'subreddit' AS scope", "subreddit", "n_rows", *estimates
    )
    return overall.union(per_subreddit.filter("subreddit IS NOT NULL"))


def compute_vocabulary_coverage(
    comments: DataFrame, features: NamedFeatures, by: str
) -> DataFrame:
    """Measure how well the fitted terms and subreddits cover new comments, per value of ``by``."""
    keep = [by, "index IS NULL AS unseen_subreddit"]
    counts = count_known_terms(
        with_category(comments, features.categories), features.terms, keep
    )
    aggregations = to_aliased_columns(
        n_messages="count(*)",
        n_terms="sum(n_terms)",
        n_known="sum(n_known)",
        coverage="try_divide(sum(n_known), sum(n_terms))",
        n_featureless="count_if(n_known = 0)",
        n_unseen_subreddit="count_if(unseen_subreddit)",
    )
    return counts.groupBy(by).agg(*aggregations)
