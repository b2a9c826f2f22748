"""DuckDB SQL for the parts of :mod:`plaudit.queries.studies` that can be expressed in SQL."""

from plaudit.queries.hashed_sql import (
    GRADIENT_DESCENT_CTE,
    STEPS,
    naive_bayes_predictions_cte,
    sigmoid_sql,
)
from plaudit.queries.loading_sql import DUMP

GRADIENT_DESCENT_REPORT = f"""
    WITH {DUMP}, {GRADIENT_DESCENT_CTE},
    test AS (SELECT target, {sigmoid_sql("z")} AS prob FROM margins_{STEPS} WHERE NOT training)
    SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
           count(*) FILTER (target = 1) AS n_popular,
           avg(((prob >= 0.5)::INT = target)::INT) AS accuracy,
           (sum(place * target) - n_popular * (n_popular + 1) / 2)
               / nullif(n_popular * (n_test - n_popular), 0) AS auc,
           avg(prob) AS mean_prob, median(prob) AS median_prob
    FROM (SELECT *, rank() OVER (ORDER BY prob) + (count(*) OVER (PARTITION BY prob) - 1) / 2 place
          FROM test)"""

HELD_OUT_DUMP_SCORES = {
    "gradient_descent_lr": f"""
        WITH {DUMP}, {GRADIENT_DESCENT_CTE}
        SELECT target, {sigmoid_sql("z")} AS prob FROM margins_{STEPS} WHERE NOT training""",
    "naive_bayes": f"""
        WITH {DUMP}, {naive_bayes_predictions_cte("comments")}
        SELECT target, {sigmoid_sql("log_odds")} AS prob
        FROM comments JOIN predictions USING (record_id) WHERE NOT training""",
}
