"""DuckDB SQL for the final tables of the queries in :mod:`plaudit.queries.live`."""

from plaudit.queries.inputs_sql import (
    IS_CLEAN,
    MESSAGES,
    PREPARED_COLUMNS,
    LABELLED_SCORES,
    hashed_tokens_cte,
)

STREAM_PREPARE_COMMENTS = f"""
    WITH {MESSAGES} SELECT message_id, sent_at, {PREPARED_COLUMNS} FROM messages WHERE {IS_CLEAN}"""

STREAM_SUBREDDIT_POPULARITY = f"""
    SELECT coalesce(subreddit, 'None') AS subreddit, count(*) AS n_comments,
           count(*) FILTER ({IS_CLEAN}) AS n_labelled,
           count(*) FILTER ({IS_CLEAN} AND ups >= 5) AS n_popular,
           n_popular / nullif(n_labelled, 0) AS popular_share
    FROM (SELECT * FROM comment_feed
          QUALIFY row_number() OVER (PARTITION BY id
                                     ORDER BY retrieved_on DESC NULLS LAST, message_id DESC) = 1)
    GROUP BY 1"""

STREAM_TOKEN_STATISTICS = f"""
    WITH {MESSAGES}, labelled AS (SELECT * FROM messages WHERE {IS_CLEAN}),
         {hashed_tokens_cte("labelled", "message_id")}
    SELECT bucket, count(*) AS df, sum(tf * target)::BIGINT AS tf_popular,
           sum(tf * (1 - target))::BIGINT AS tf_other,
           ln(((SELECT count(*) FROM labelled) + 1) / (count(*) + 1)) AS idf
    FROM counts JOIN labelled USING (message_id) GROUP BY bucket"""

STREAM_DAILY_MAE = f"""
    WITH {LABELLED_SCORES}
    SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS date, count(*) AS n_rows,
           count(*) FILTER (pred <> actual) AS n_wrong, avg(absolute_error) AS mae,
           avg(prob) AS mean_prob
    FROM scored GROUP BY 1, 2"""
