"""DuckDB SQL for the queries in :mod:`plaudit.queries.preparation`."""

from plaudit.queries.inputs_sql import ARCHIVE, HAS_TEXT, IS_CLEAN, PREPARED_COLUMNS

PREPARE_COMMENTS = f"WITH {ARCHIVE} SELECT record_id, {PREPARED_COLUMNS} FROM comments"

DROP_TOMBSTONES = f"SELECT * FROM forum_comments WHERE {HAS_TEXT}"

DROP_MISSING_UPS = "SELECT * FROM forum_comments WHERE ups IS NOT NULL"

DROP_NON_FEATURES = """
    SELECT record_id, subreddit, body, ups, created_utc, stickied, controversiality
    FROM forum_comments"""

FILL_FLAGS = f"WITH {ARCHIVE} SELECT record_id, stickied, controversiality FROM archive"

GILDED_FLAG = f"WITH {ARCHIVE} SELECT record_id, gilded, gilded_flag FROM archive"

POPULARITY_LABEL = f"WITH {ARCHIVE} SELECT record_id, ups, target FROM archive"

EDIT_DELAY = (
    f"WITH {ARCHIVE} SELECT record_id, created_utc, edited_at, edit_delay FROM archive"
)

POST_HOUR = f"WITH {ARCHIVE} SELECT record_id, created_utc, hour FROM archive"

POST_WEEKDAY = f"WITH {ARCHIVE} SELECT record_id, created_utc, weekday FROM archive"

POST_DATE = f"WITH {ARCHIVE} SELECT record_id, created_utc, date FROM archive"

COMMENT_LENGTH = f"WITH {ARCHIVE} SELECT record_id, length FROM archive"

ROW_COUNTS = f"""
    WITH {ARCHIVE}
    SELECT count(*) AS n_raw,
           count(*) FILTER (body IS NULL) AS n_null_body,
           count(*) FILTER (NOT {HAS_TEXT}) AS n_tombstone,
           count(*) FILTER ({HAS_TEXT} AND ups IS NULL) AS n_missing_ups,
           count(*) FILTER (clean) AS n_clean,
           count(DISTINCT id) FILTER (clean) AS n_clean_ids,
           count(*) FILTER (clean AND training) AS n_train,
           count(*) FILTER (clean AND NOT training) AS n_test,
           count(*) FILTER (clean AND training AND ups >= 5) AS n_popular_train,
           count(*) FILTER (clean AND NOT training AND ups >= 5) AS n_popular_test
    FROM (SELECT *, {IS_CLEAN} AS clean FROM archive)"""

POPULARITY_BY_METADATA = f"""
    WITH {ARCHIVE},
    profiled AS (
        SELECT ups, coalesce(subreddit, 'None') AS subreddit, hour::TEXT AS hour,
               weekday::TEXT AS weekday, stickied::TEXT AS stickied,
               controversiality::TEXT AS controversiality, gilded_flag::TEXT AS gilded_flag,
               (edit_delay > 0)::INT::TEXT AS has_edit_delay
        FROM comments)
    SELECT feature, value, count(*) AS n_rows, count(*) FILTER (ups >= 5) AS n_popular,
           n_popular / n_rows AS popular_share, avg(ups) AS mean_ups
    FROM (UNPIVOT profiled ON COLUMNS(* EXCLUDE ups) INTO NAME feature VALUE value)
    GROUP BY feature, value"""

TRAIN_TEST_SPLIT = f"""
    WITH {ARCHIVE}
    SELECT record_id, id, target, if(training, 'train', 'test') AS split FROM comments"""

BALANCED_CLASS_WEIGHTS = f"""
    WITH {ARCHIVE}
    SELECT record_id, target,
           count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
               AS weight
    FROM train"""
