"""One word-count Naive Bayes model per subreddit, with a global fallback model.

All models are stored in the same two tables and fitted by the same aggregation, so training scales
to many subreddits and to skewed subreddit sizes. The global model has a null ``scope``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, explode_outer

from plaudit.functions.probability import sigmoid
from plaudit.functions.sql import to_aliased_columns, double
from plaudit.functions.text import ascii_words
from plaudit.operators.lookup import Lookup
from plaudit.runtime.parallel import run_concurrently
from plaudit.runtime.workspace import checkpoint


@dataclass(frozen=True)
class SubredditModels:
    """Per-subreddit Naive Bayes models stored as lookup tables.

    A comment's log-odds are ``prior`` plus ``evidence + per_token`` for each in-vocabulary token.
    """

    scopes: Lookup
    tokens: Lookup

    @classmethod
    def fit(cls, train: DataFrame) -> SubredditModels:
        """Fit the global model and one model per subreddit whose training data has both classes."""
        # Append one empty sentinel token per comment, so its count equals the number of comments.
        tokens = explode(array_append(ascii_words("body"), "")).alias("token")
        counts = checkpoint(
            train.select(col("subreddit").alias("scope"), "target", tokens)
            .groupBy("scope", "token")
            .agg(*to_aliased_columns(popular="sum(target)", other="sum(1 - target)"))
        )
        token_totals = counts.groupBy("token").agg(
            *to_aliased_columns(popular="sum(popular)", other="sum(other)")
        )
        global_counts = checkpoint(token_totals).selectExpr(
            "*", "string(NULL) AS scope"
        )
        all_counts = counts.filter("scope IS NOT NULL").unionByName(global_counts)

        log_ratio = "ln((popular + 1) / (other + 1))"
        word_filter = "FILTER (WHERE token <> '')"
        scopes = all_counts.groupBy("scope").agg(
            *to_aliased_columns(
                own_model="any(token = '' AND popular > 0 AND other > 0 AND scope IS NOT NULL)",
                prior=f"max(if(token = '', {log_ratio}, NULL))",
                per_token=f"ln(sum(other + 1) {word_filter} / sum(popular + 1) {word_filter})",
            )
        )
        fallback_exprs = {
            name: f"coalesce(max(if(scope IS NULL, {name}, NULL)), 0D)"
            for name in ("prior", "per_token")
        }
        token_weights = all_counts.filter("token <> ''").selectExpr(
            "scope", "token", f"{log_ratio} AS evidence"
        )
        jobs = (
            lambda: Lookup.of(scopes, **fallback_exprs),
            lambda: Lookup.of_stored(token_weights),
        )
        return cls(*run_concurrently(train.sparkSession, *jobs))

    def score(
        self, comments: DataFrame, key_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``key_col`` and ``keep_cols`` with ``own_model`` and ``prob``."""
        with_scope = comments.selectExpr("*", "subreddit AS scope")
        with_params = self.scopes.attach(
            with_scope, ["scope"], keep_unknown=True
        ).selectExpr(
            key_col,
            *keep_cols,
            "body AS _text",
            "coalesce(own_model, false) AS own_model",
            "if(own_model, scope, NULL) AS scope",
            *(
                f"if(own_model, {name}, {double(fallback)}) AS {name}"
                for name, fallback in self.scopes.totals.items()
            ),
        )
        tokenised = self.tokens.settle(
            with_params.withColumn("token", ascii_words("_text")).drop("_text")
        )
        exploded_tokens = tokenised.withColumn("token", explode_outer("token"))
        return (
            self.tokens.attach(exploded_tokens, ["scope", "token"], keep_unknown=True)
            .groupBy(key_col, *keep_cols, "own_model")
            .agg(
                *to_aliased_columns(
                    log_odds="min(prior) + coalesce(sum(evidence + per_token), 0D)"
                )
            )
            .selectExpr(
                key_col, *keep_cols, "own_model", f"{sigmoid('log_odds')} AS prob"
            )
        )
