"""DuckDB SQL for the queries in :mod:`plaudit.queries.loading`."""

from plaudit.queries.inputs_sql import (
    ARCHIVE,
    HAS_TEXT,
    IS_CLEAN,
    PREPARED_COLUMNS,
    derived_columns_sql,
    epoch_seconds_sql,
)


def _text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '{key}') = 'VARCHAR' THEN doc ->> '{key}' END AS {key}"


def _json_integer_sql(key: str) -> str:
    is_integer = f"json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(doc ->> '{key}' AS BIGINT) END AS {key}"
    )


DUMP = f"""
    fields AS (
        SELECT line_id AS record_id, file_name, line,
               coalesce(json_type(doc) = 'OBJECT', false) AS complete,
               {", ".join(map(_text, ("id", "link_id", "parent_id", "subreddit", "body")))},
               {", ".join(map(_json_integer_sql, ("ups", "score", "gilded", "controversiality")))},
               {_json_integer_sql("retrieved_on")},
               doc ->> 'created_utc' AS created_utc, doc ->> 'edited' AS edited,
               doc ->> 'stickied' AS stickied
        FROM (SELECT *, try_cast(line AS JSON) AS doc FROM dump_lines)),
    comments AS MATERIALIZED ({derived_columns_sql(f"(SELECT * FROM fields WHERE {IS_CLEAN})")}),
    train AS (SELECT * FROM comments WHERE training)"""

READ_JSONL = f"""
    WITH {DUMP}
    SELECT file_name, id, link_id, parent_id, subreddit, body, ups, score,
           {epoch_seconds_sql("created_utc")} AS created_utc, {epoch_seconds_sql("edited")} AS edited_at, gilded,
           CASE WHEN stickied IN ('true', 'false', '1', '0') THEN stickied::BOOLEAN END AS stickied,
           controversiality, retrieved_on
    FROM fields WHERE complete"""

VALIDATE_DUMP = f"""
    WITH {DUMP}
    SELECT file_name,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN NOT complete THEN 'malformed'
                WHEN body IS NULL THEN 'null_body'
                WHEN NOT {HAS_TEXT} THEN 'tombstone'
                WHEN ups IS NULL THEN 'missing_ups'
                ELSE 'kept' END AS verdict,
           count(*) AS n_lines,
           count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share,
           count(*) FILTER (complete AND {epoch_seconds_sql("created_utc")} IS NULL) AS n_unknown_time
    FROM fields GROUP BY file_name, verdict"""

INGEST_COMMENT_DUMP = f"WITH {DUMP} SELECT {PREPARED_COLUMNS} FROM comments"

RESUME_DUMP_LOAD = f"""
    WITH {DUMP}
    SELECT file_name, count(ups) AS n_rows, count(*) FILTER (ups >= 5) AS n_popular,
           coalesce(sum(ups), 0)::BIGINT AS sum_ups,
           min(created_utc) AS first_created, max(created_utc) AS last_created
    FROM (SELECT DISTINCT file_name FROM dump_lines) LEFT JOIN comments USING (file_name)
    GROUP BY file_name"""

EXTRACT_STUDY_PERIOD = f"""
    WITH {ARCHIVE}
    SELECT strftime(date, '%Y-%m') AS month, count(*) AS n_rows, count(DISTINCT id) AS n_comments,
           count(DISTINCT subreddit) AS n_subreddits,
           coalesce(sum(length), 0)::BIGINT AS body_chars
    FROM archive WHERE year(date) BETWEEN 2009 AND 2011 GROUP BY ALL"""

MERGE_REFETCHED_COMMENTS = f"""
    SELECT id, origin, subreddit, body, ups, retrieved_on,
           CASE WHEN {IS_CLEAN} THEN (ups >= 5)::INT END AS target
    FROM (SELECT *, 'archive' AS origin FROM forum_comments
          UNION ALL BY NAME SELECT *, 'feed' AS origin FROM comment_feed)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY retrieved_on DESC NULLS LAST, message_id DESC NULLS LAST, record_id DESC) = 1"""
