"""DuckDB SQL for the queries in :mod:`plaudit.queries.hashed`."""

from plaudit.queries.inputs_sql import (
    ARCHIVE,
    HAS_TEXT,
    MESSAGES,
    WORDS,
    hashed_tokens_cte,
)

STEPS = 5


def sigmoid_sql(log_odds: str) -> str:
    """Return SQL for the logistic function, rounding results below 1e-300 to 0."""
    prob = f"1 / (1 + exp(least(-({log_odds}), 700)))"
    return f"if({prob} < 1e-300, 0, {prob})"


def _margins_cte(step: int) -> str:
    return f"""
        margins_{step} AS MATERIALIZED (
            SELECT record_id, training, target, coalesce(sum(value * weight ORDER BY bucket), 0) z
            FROM comments LEFT JOIN tfidf USING (record_id) LEFT JOIN weights_{step} USING (bucket)
            GROUP BY ALL)"""


def _gradient_step_cte(step: int) -> str:
    gradient = f"sum(({sigmoid_sql('z')} - target) * value)"
    return f"""
        weights_{step} AS MATERIALIZED (
            SELECT bucket, weight - 0.25 * {gradient} / (SELECT count(*) FROM train) AS weight
            FROM margins_{step - 1} JOIN tfidf USING (record_id)
                 JOIN weights_{step - 1} old USING (bucket)
            WHERE training GROUP BY bucket, old.weight),
        {_margins_cte(step)}"""


def _tfidf_cte(source: str) -> str:
    return f"""{hashed_tokens_cte(source, "record_id")},
        frequencies AS (
            SELECT bucket, count(*) AS df FROM counts JOIN train USING (record_id) GROUP BY ALL),
        tfidf AS MATERIALIZED (
            SELECT record_id, bucket,
                   tf * ln(((SELECT count(*) FROM train) + 1) / (coalesce(df, 0) + 1)) AS value
            FROM counts LEFT JOIN frequencies USING (bucket))"""


SUBREDDIT_SLOTS = """
    slots AS (
        SELECT subreddit, (row_number() OVER (ORDER BY count(*) DESC, subreddit) - 1)::INT AS slot
        FROM train WHERE subreddit IS NOT NULL GROUP BY subreddit)"""


def _vectors_cte(source: str) -> str:
    return f"""{_tfidf_cte(source)}, {SUBREDDIT_SLOTS},
        vectors AS MATERIALIZED (
            SELECT record_id, bucket AS slot, value FROM tfidf
            UNION ALL SELECT record_id, 262144 + slot, 1 FROM {source} JOIN slots USING (subreddit)
            UNION ALL
            SELECT record_id, (262144 + (SELECT count(*) FROM slots) + unnest(range(6)))::INT,
                   unnest([stickied, controversiality, gilded_flag, hour, weekday, edit_delay])
            FROM {source})"""


def naive_bayes_predictions_cte(source: str) -> str:
    """Build the ``predictions`` CTE: the Naive Bayes log-odds of each row of ``source``."""

    def log_likelihood(class_sum_column: str) -> str:
        n_features = "262144 + (SELECT count(*) FROM slots) + 6"
        smoothed_total = (
            f"(SELECT coalesce(sum({class_sum_column}), 0) FROM sums) + {n_features}"
        )
        return f"ln((coalesce({class_sum_column}, 0) + 1) / ({smoothed_total}))"

    return f"""{_vectors_cte(source)},
        sums AS (
            SELECT slot, sum(greatest(value, 0) * target) AS popular,
                   sum(greatest(value, 0) * (1 - target)) AS other
            FROM vectors JOIN train USING (record_id) GROUP BY slot),
        predictions AS (
            SELECT record_id,
                   (SELECT ln((count(*) FILTER (target = 1) + 1)
                              / (count(*) FILTER (target = 0) + 1)) FROM train)
                   + sum(greatest(value, 0) * ({log_likelihood("popular")} - {log_likelihood("other")})) AS log_odds
            FROM vectors LEFT JOIN sums USING (slot) GROUP BY record_id)"""


GRADIENT_DESCENT_CTE = f"""{_tfidf_cte("comments")},
    weights_0 AS (SELECT bucket, 0::DOUBLE AS weight FROM frequencies),
    {_margins_cte(0)},
    {", ".join(map(_gradient_step_cte, range(1, STEPS + 1)))}"""

REGEX_TOKENIZE = f"""
    WITH {ARCHIVE}
    SELECT record_id, {WORDS} AS tokens, len(tokens)::INT AS n_tokens FROM comments"""

TERM_POPULARITY = f"""
    WITH {ARCHIVE}
    SELECT token, count(*) AS n_rows, count(*) FILTER (ups >= 5) AS n_popular,
           count(*) FILTER (ups < 0) AS n_negative, avg(ups) AS mean_ups,
           avg(target) / (SELECT nullif(avg(target), 0) FROM comments) AS lift
    FROM (SELECT DISTINCT record_id, ups, target, unnest({WORDS}) AS token FROM comments)
    GROUP BY token HAVING count(*) >= 5"""

HASHING_TF = (
    f"WITH {ARCHIVE}, {hashed_tokens_cte('comments', 'record_id')} SELECT * FROM counts"
)

HASH_COLLISIONS = f"""
    WITH {ARCHIVE}, {hashed_tokens_cte("comments", "record_id")}
    SELECT bucket, count(*) AS n_tokens, sum(n)::BIGINT AS n_occurrences,
           first(token ORDER BY n DESC, token) AS top_token, max(n) / sum(n) AS top_share
    FROM (SELECT bucket, token, count(*) AS n FROM tokens GROUP BY ALL)
    GROUP BY bucket HAVING count(*) > 1"""

HASHED_TFIDF = f"WITH {ARCHIVE}, {_tfidf_cte('comments')} SELECT * FROM tfidf"

ONE_HOT_INDEXED = f"""
    WITH {ARCHIVE}, {SUBREDDIT_SLOTS}
    SELECT record_id, subreddit, slot, (SELECT count(*) FROM slots)::INT AS n_slots
    FROM comments LEFT JOIN slots USING (subreddit)"""

ASSEMBLE_HASHED_FEATURES = f"""
    WITH {ARCHIVE}, {_vectors_cte("comments")} SELECT * FROM vectors WHERE value <> 0"""

NAIVE_BAYES = f"""
    WITH {ARCHIVE}, {naive_bayes_predictions_cte("comments")}
    SELECT record_id, target, log_odds, {sigmoid_sql("log_odds")} AS prob,
           (log_odds > 0)::INT AS pred
    FROM comments JOIN predictions USING (record_id) WHERE NOT training"""

PREDICT_PROBABILITY = f"""
    WITH {ARCHIVE}, {MESSAGES},
    everything AS (
        SELECT * FROM train UNION ALL BY NAME
        SELECT *, (SELECT coalesce(max(record_id), 0) FROM train)
                  + row_number() OVER (ORDER BY message_id) AS record_id
        FROM messages WHERE {HAS_TEXT}),
    {naive_bayes_predictions_cte("everything")}
    SELECT message_id, id, log_odds, {sigmoid_sql("log_odds")} AS prob, (log_odds > 0)::INT AS pred
    FROM everything JOIN predictions USING (record_id) WHERE message_id IS NOT NULL"""

PER_SUBREDDIT_NAIVE_BAYES = f"""
    WITH {ARCHIVE},
    owners AS (SELECT subreddit FROM train GROUP BY ALL HAVING count(DISTINCT target) = 2),
    members AS (
        SELECT 'shared' AS model, target, body FROM train UNION ALL
        SELECT 'own ' || subreddit, target, body FROM train JOIN owners USING (subreddit)),
    priors AS (
        SELECT model, ln((sum(target) + 1) / (sum(1 - target) + 1)) AS start
        FROM members GROUP BY ALL),
    uses AS (
        SELECT model, token, sum(target) AS popular, sum(1 - target) AS other
        FROM (SELECT model, target, unnest({WORDS}) AS token FROM members) GROUP BY ALL),
    ratios AS (
        SELECT model, token,
               ln((popular + 1) / (sum(popular) OVER m + count(*) OVER m))
               - ln((other + 1) / (sum(other) OVER m + count(*) OVER m)) AS ratio
        FROM uses WINDOW m AS (PARTITION BY model)),
    test AS (
        SELECT comments.*, coalesce('own ' || owners.subreddit, 'shared') AS model
        FROM comments LEFT JOIN owners USING (subreddit) WHERE NOT training),
    evidence AS (
        SELECT record_id, sum(ratio) AS total
        FROM (SELECT record_id, model, unnest({WORDS}) AS token FROM test)
             JOIN ratios USING (model, token)
        GROUP BY ALL)
    SELECT record_id, subreddit, target, model <> 'shared' AS own_model,
           {sigmoid_sql("coalesce(start, 0) + coalesce(total, 0)")} AS prob
    FROM test LEFT JOIN priors USING (model) LEFT JOIN evidence USING (record_id)"""

GRADIENT_DESCENT_LR = (
    f"WITH {ARCHIVE}, {GRADIENT_DESCENT_CTE} SELECT * FROM weights_{STEPS}"
)

SCORE_LINEAR = f"""
    WITH {ARCHIVE}, {GRADIENT_DESCENT_CTE}
    SELECT record_id, target, z AS margin, {sigmoid_sql("z")} AS prob, (prob >= 0.5)::INT AS pred
    FROM margins_{STEPS} WHERE NOT training"""

TOP_HASHED_WEIGHTS = f"""
    WITH {ARCHIVE}, {GRADIENT_DESCENT_CTE},
    sides AS (SELECT *, unnest(['low', 'high']) AS side FROM weights_{STEPS}),
    behind AS (
        SELECT bucket, first(token ORDER BY n DESC, token) AS top_token, count(*) AS n_tokens
        FROM (SELECT bucket, token, count(*) AS n
              FROM tokens JOIN train USING (record_id) GROUP BY ALL)
        GROUP BY bucket)
    SELECT side,
           row_number() OVER (PARTITION BY side
                              ORDER BY round(weight, 9) * if(side = 'low', 1, -1), bucket)::INT
               AS rank,
           bucket, weight, top_token, n_tokens
    FROM sides JOIN behind USING (bucket) QUALIFY rank <= 15"""

_LOSSES = " UNION ALL ".join(
    f"""SELECT {step} AS step, avg(loss) FILTER (training) AS train_loss,
               avg(loss) FILTER (NOT training) AS test_loss,
               (SELECT sqrt(coalesce(sum(weight * weight), 0)) FROM weights_{step}) AS weight_norm
        FROM (SELECT *, if(z > 40, z, ln(1 + exp(z))) - target * z AS loss FROM margins_{step})"""
    for step in range(STEPS + 1)
)

GRADIENT_DESCENT_LOSS_CURVE = f"WITH {ARCHIVE}, {GRADIENT_DESCENT_CTE} {_LOSSES}"
