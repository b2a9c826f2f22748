"""DuckDB SQL for the queries in :mod:`plaudit.queries.evaluation`."""

from plaudit.queries.inputs_sql import LABELLED_SCORES, SCORES


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _auc_cte(group_by: str) -> str:
    """Build the ``areas`` CTE: AUC per group, from the rank sum of the positive class."""
    return f"""
        areas AS (
            SELECT {group_by}, count(*) FILTER (actual = 1) AS n_positive,
                   count(*) FILTER (actual = 0) AS n_negative,
                   (sum(place * actual) - n_positive * (n_positive + 1) / 2)
                       / nullif(n_positive * n_negative, 0) AS auc
            FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY prob)
                            + (count(*) OVER (PARTITION BY {group_by}, prob) - 1) / 2 AS place
                  FROM scored)
            GROUP BY {group_by})"""


def _placement(prob_column: str) -> str:
    """Return SQL for DeLong placement: the opposite-class fraction ranked correctly against a row."""

    def mid_rank(partition_by: str) -> str:
        n_ties = f"count(*) OVER (PARTITION BY {partition_by}, {prob_column})"
        return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {prob_column}) + {n_ties} / 2)"

    pair_keys = "model_a, model_b"
    class_keys = "model_a, model_b, actual"
    n_opposite_class = f"count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"abs(1 - actual - ({mid_rank(pair_keys)} - {mid_rank(class_keys)}) / nullif({n_opposite_class}, 0))"


def _histogram_cte(source: str, column: str, n_bins_expr: str) -> str:
    """Build the ``bins`` CTE: histogram counts per model, including empty bins."""
    return f"""
        spans AS (
            SELECT model, count(*) AS n, min({column}) AS lo, max({column}) AS hi,
                   quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25) AS iqr,
                   if(lo = hi, 1, {n_bins_expr})::INT AS n_bins, (hi - lo) / n_bins AS width
            FROM {source} GROUP BY model),
        placed AS (
            SELECT model, count(*) AS n_in_bin,
                   if(lo = hi, 0, least(floor(n_bins * ({column} - lo) / (hi - lo)), n_bins - 1)) bin
            FROM {source} JOIN spans USING (model) GROUP BY ALL),
        bins AS (
            SELECT model, bin::INT AS bin, lo + bin * width AS bin_low,
                   lo + (bin + 1) * width AS bin_high, coalesce(n_in_bin, 0) AS n_rows,
                   n_rows / nullif(n * width, 0) AS density
            FROM (SELECT *, unnest(range(n_bins)) AS bin FROM spans)
                 LEFT JOIN placed USING (model, bin))"""


def _kde_sql(
    source: str, column: str, n_points: int, grid_min: str, grid_max: str
) -> str:
    return f"""
        spans AS (
            SELECT model, min({column}) AS lo, max({column}) AS hi,
                   if(lo < hi, stddev_samp({column}) * pow(count(*), -0.2), NULL) AS bandwidth
            FROM {source} GROUP BY model),
        grid AS (
            SELECT *, {grid_min} + point * ({grid_max} - {grid_min}) / {n_points - 1} AS x
            FROM (SELECT *, unnest(range({n_points}))::INT AS point FROM spans)),
        curves AS (
            SELECT model, point, x, bandwidth,
                   avg(exp(-pow((x - {column}) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) y
            FROM grid JOIN {source} USING (model) GROUP BY ALL)
        SELECT model, point, x, bandwidth, if(y < 1e-12, 0, y) AS density FROM curves"""


CONFUSION = f"""
    confusion AS (
        SELECT model, count(*) FILTER (pred = 1 AND actual = 1) AS tp,
               count(*) FILTER (pred > actual) AS fp, count(*) FILTER (pred < actual) AS fn,
               count(*) FILTER (pred = 0 AND actual = 0) AS tn,
               avg((pred = actual)::INT) AS accuracy,
               {_safe_divide("tp", "tp + fp")} AS precision, {_safe_divide("tp", "tp + fn")} AS recall,
               {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
        FROM scored GROUP BY model)"""

TOP_SUBREDDITS_CTE = """
    busiest AS (
        SELECT model, row_number() OVER (PARTITION BY model ORDER BY n_rows DESC, subreddit)::INT
                   AS rank,
               subreddit, n_rows, share
        FROM (SELECT model, subreddit, count(*) AS n_rows,
                     count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
              FROM scored GROUP BY model, subreddit)
        WHERE subreddit IS NOT NULL QUALIFY rank <= 10)"""

THRESHOLD_PREDICTIONS = (
    f"WITH {SCORES} SELECT score_id, record_id, model, prob, pred FROM scores"
)

EVALUATION_TABLE = f"""
    WITH {LABELLED_SCORES}
    SELECT score_id, record_id, model, subreddit, actual, prob, pred, length, date, absolute_error,
           residual
    FROM scored"""

ACCURACY = f"""
    WITH {LABELLED_SCORES}
    SELECT model, count(*) AS n_rows, avg((pred = actual)::INT) AS accuracy
    FROM scored GROUP BY model"""

PRECISION_RECALL_F1 = f"WITH {LABELLED_SCORES}, {CONFUSION} SELECT * FROM confusion"

CLASSIFICATION_REPORT = f"""
    WITH {LABELLED_SCORES},
    classes AS (
        SELECT model, class, count(*) FILTER (pred = class AND actual = class) AS hits,
               count(*) FILTER (actual = class) AS support,
               {_safe_divide("hits", "count(*) FILTER (pred = class)")} AS p,
               {_safe_divide("hits", "support")} AS r, {_safe_divide("2 * p * r", "p + r")} AS f
        FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY model, class)
    SELECT model, class::TEXT AS label, p AS precision, r AS recall, f AS f1, support FROM classes
    UNION ALL
    SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model"""

ROC_AUC = f"WITH {LABELLED_SCORES}, {_auc_cte('model')} SELECT * FROM areas"

RMSE_R2 = f"""
    WITH {LABELLED_SCORES}
    SELECT model, count(*) AS n_rows, sqrt(avg(residual * residual)) AS rmse,
           1 - avg(residual * residual) / nullif(var_pop(actual), 0) AS r2
    FROM scored GROUP BY model"""

MODEL_COMPARISON = f"""
    WITH {LABELLED_SCORES}, {CONFUSION}, {_auc_cte("model")}
    SELECT model, tp + fp + fn + tn AS n_rows, accuracy, precision, recall, f1, auc,
           row_number() OVER (ORDER BY auc DESC NULLS LAST, model)::INT AS rank
    FROM confusion JOIN areas USING (model)"""

THRESHOLD_SWEEP = f"""
    WITH {LABELLED_SCORES},
    sweep AS (
        SELECT model, cutoff_percent,
               count(*) FILTER (prob >= cutoff_percent / 100 AND actual = 1) AS tp,
               count(*) FILTER (prob >= cutoff_percent / 100 AND actual = 0) AS fp,
               {_safe_divide("tp", "tp + fp")} AS precision, {_safe_divide("tp", "sum(actual)")} AS recall,
               {_safe_divide("fp", "sum(1 - actual)")} AS false_positive_rate,
               {_safe_divide("2 * tp", "tp + fp + sum(actual)")} AS f1
        FROM (SELECT *, unnest(range(101))::INT AS cutoff_percent FROM scored)
        GROUP BY model, cutoff_percent)
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, cutoff_percent) = 1 AS best
    FROM sweep"""

SUBREDDIT_PREDICTABILITY = f"""
    WITH {LABELLED_SCORES}, {_auc_cte("model, subreddit")}
    SELECT model, subreddit, count(*) AS n_rows, n_positive AS n_popular,
           avg((pred = actual)::INT) AS accuracy,
           greatest(avg(actual), avg(1 - actual)) AS majority_accuracy, auc
    FROM scored JOIN areas USING (model, subreddit) GROUP BY ALL"""

_LATEST_SCORES = f"""{LABELLED_SCORES},
    latest AS (
        SELECT * FROM scored
        QUALIFY row_number() OVER (PARTITION BY model, record_id
                                   ORDER BY scored_at DESC, score_id DESC) = 1)"""

AUC_SIGNIFICANCE = f"""
    WITH {_LATEST_SCORES},
    common AS (
        SELECT a.model AS model_a, b.model AS model_b, a.actual, a.prob AS prob_a, b.prob AS prob_b
        FROM latest a JOIN latest b ON a.record_id = b.record_id AND a.model < b.model),
    placed AS (SELECT *, {_placement("prob_a")} AS a, {_placement("prob_b")} AS b FROM common),
    sums AS (
        SELECT model_a, model_b, count(*) FILTER (actual = 1) AS n_positive,
               count(*) FILTER (actual = 0) AS n_negative,
               avg(a) FILTER (actual = 1) AS auc_a, avg(b) FILTER (actual = 1) AS auc_b,
               sqrt(var_samp(a - b) FILTER (actual = 1) / n_positive
                    + var_samp(a - b) FILTER (actual = 0) / n_negative) AS error
        FROM placed GROUP BY model_a, model_b)
    SELECT * EXCLUDE (error), if(error < 1e-12, 0, error) AS std_error,
           abs(auc_a - auc_b) > 1.96 * std_error + 1e-12 AS significant
    FROM sums"""

MODEL_AGREEMENT = f"""
    WITH {_LATEST_SCORES}
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_common,
           count(*) FILTER (a.pred = b.pred) AS n_agree,
           count(*) FILTER (a.absolute_error < b.absolute_error) AS n_only_a,
           count(*) FILTER (a.absolute_error > b.absolute_error) AS n_only_b,
           avg(abs(a.prob - b.prob)) AS mean_gap
    FROM latest a JOIN latest b ON a.record_id = b.record_id AND a.model < b.model GROUP BY ALL"""

PROBABILITY_HISTOGRAM = f"""
    WITH {SCORES}, {_histogram_cte("scores", "prob", "35")}
    SELECT model, bin, bin_low, bin_high, n_rows AS n_scores, density FROM bins"""

PROBABILITY_KDE = f"WITH {SCORES}, {_kde_sql('scores', 'prob', 400, '0', '1')}"

PROBABILITY_SUMMARY = f"""
    WITH {SCORES}
    SELECT model, count(*) AS n_scores, avg(prob) AS mean_prob,
           quantile_cont(prob, 0.025) AS low_prob, quantile_cont(prob, 0.5) AS median_prob,
           quantile_cont(prob, 0.975) AS high_prob
    FROM scores GROUP BY model"""

ACTUAL_VS_PREDICTED = f"""
    WITH {LABELLED_SCORES}
    SELECT model, least(floor(20 * prob), 19)::INT AS bucket,
           count(*) FILTER (actual = 1) AS n_popular, count(*) FILTER (actual = 0) AS n_other,
           avg(prob) AS mean_prob, avg(actual) AS popular_share
    FROM scored GROUP BY ALL"""

_AUTOMATIC_BINS = """ceil(greatest(
    log2(n) + 1, if(iqr = 0, 2 * sqrt(n), least((hi - lo) * cbrt(n) / (2 * iqr), 2 * sqrt(n)))))"""

RESIDUAL_DISTRIBUTION = f"""
    WITH {LABELLED_SCORES}, {_histogram_cte("scored", "residual", _AUTOMATIC_BINS)}
    SELECT * EXCLUDE (density) FROM bins"""

RESIDUAL_KDE = (
    f"WITH {LABELLED_SCORES}, {_kde_sql('scored', 'residual', 200, 'lo', 'hi')}"
)

TOP_SUBREDDITS = f"WITH {LABELLED_SCORES}, {TOP_SUBREDDITS_CTE} SELECT * FROM busiest"

ERROR_BY_SUBREDDIT = f"""
    WITH {LABELLED_SCORES}, {TOP_SUBREDDITS_CTE},
    errors AS (
        SELECT model, subreddit, unnest(['class', 'prob']) AS error_kind,
               unnest([absolute_error, abs(residual)]) AS e
        FROM scored SEMI JOIN busiest USING (model, subreddit)),
    boxes AS (
        SELECT model, subreddit, error_kind, quantile_cont(e, 0.25) AS q1,
               quantile_cont(e, 0.5) AS median, quantile_cont(e, 0.75) AS q3
        FROM errors GROUP BY ALL)
    SELECT model, subreddit, error_kind, count(*) AS n_rows, avg(e) AS mean_error, q1, median, q3,
           min(e) FILTER (inside) AS whisker_low, max(e) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, e BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM errors JOIN boxes USING (model, subreddit, error_kind))
    GROUP BY ALL"""

ERROR_BY_LENGTH = f"""
    WITH {LABELLED_SCORES}
    SELECT model, length, count(*) AS n_rows, count(*) FILTER (pred <> actual) AS n_wrong,
           avg(absolute_error) AS mae, avg(abs(residual)) AS prob_mae
    FROM scored GROUP BY ALL"""

DAILY_MAE = f"""
    WITH {LABELLED_SCORES}
    SELECT model, date, count(*) AS n_rows, avg(absolute_error) AS mae,
           avg(abs(residual)) AS prob_mae
    FROM scored WHERE date IS NOT NULL GROUP BY ALL"""
