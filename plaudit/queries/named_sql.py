"""DuckDB SQL for the queries in :mod:`plaudit.queries.named` that need no text processing.

DuckDB lacks Unicode compatibility decomposition (NFKD), so the other queries are tested against
plain Python.
"""

from plaudit.queries.inputs_sql import ARCHIVE

_SCALED_COLUMNS = ", ".join(
    f"""{expr} / (SELECT if(count(DISTINCT {expr}) > 1, stddev_pop({expr}), 1) FROM train)
        AS {name}"""
    for name, expr in {
        "stickied": "stickied",
        "controversiality": "controversiality",
        "gilded_flag": "gilded_flag",
        "edit_delay": "edit_delay",
        "hour": "hour",
        "weekday": "coalesce(isodow(date) - 1, 0)",
    }.items()
)

SCALE_NUMERIC = f"WITH {ARCHIVE} SELECT record_id, {_SCALED_COLUMNS} FROM comments"

ONE_HOT_NAMED = f"""
    WITH {ARCHIVE},
    categories AS (
        SELECT name, (row_number() OVER (ORDER BY name) - 1)::INT AS category_index
        FROM (SELECT DISTINCT coalesce(subreddit, 'None') AS name FROM train))
    SELECT record_id, 'cat__subreddit_' || name AS feature, category_index,
           (SELECT count(*) FROM categories)::INT AS n_categories
    FROM comments LEFT JOIN categories ON name = coalesce(subreddit, 'None')"""
