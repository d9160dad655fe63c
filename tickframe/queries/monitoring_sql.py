"""The monitoring queries in DuckDB SQL."""

from tickframe.queries.quotes_sql import decimal_sql

CONFUSION = """
count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn, count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp
"""
ACCURACY = "avg((y_true = y_pred)::INT) AS accuracy"

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Expects rows from ``ranked_sql``.
ROC_AUC = """
(sum(mid_rank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)
AS roc_auc
"""


def ranked_sql(scored_query: str, group_by: str) -> str:
    """Build SQL that ranks rows by score within each group, assigning ties their average rank."""
    return f"""
SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
FROM ({scored_query}) WINDOW w AS (PARTITION BY {group_by} ORDER BY y_proba_up)
"""


def class_report_sql(scored_query: str, group_by: str) -> str:
    """Build SQL that computes a classification report for each group of scored rows."""
    return f"""
WITH scored AS MATERIALIZED ({scored_query}), classes AS (
    SELECT {group_by}, class_no::VARCHAR AS report_label,
           coalesce(avg((y_true = class_no)::INT) FILTER (y_pred = class_no), 0) AS p,
           coalesce(avg((y_pred = class_no)::INT) FILTER (y_true = class_no), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (y_true = class_no) AS n
    FROM (SELECT *, unnest([0, 1]) AS class_no FROM scored)
    WHERE class_no IN (y_true, y_pred) GROUP BY {group_by}, class_no
)
SELECT {group_by}, report_label, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL SELECT {group_by}, 'accuracy', NULL, NULL, {ACCURACY}, count(*) FROM scored GROUP BY {group_by}
UNION ALL SELECT {group_by}, 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY {group_by}
UNION ALL SELECT {group_by}, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
FROM classes GROUP BY {group_by}
"""


def _with_outcomes_sql(log_query: str) -> str:
    return f"""
SELECT *, ts::DATE AS utc_date, hour(ts) AS utc_hour,
       (price_d1 > price_d)::INT AS y_true, (y_proba_up >= 0.5)::INT AS y_pred
FROM (
    SELECT * FROM ({log_query})
    QUALIFY row_number() OVER (PARTITION BY model_version, asset, ts ORDER BY prediction_id DESC) = 1
)
WHERE isfinite(price_d) AND isfinite(price_d1) AND isfinite(y_proba_up) AND y_proba_up BETWEEN 0 AND 1
"""


PREDICTIONS = _with_outcomes_sql("FROM prediction_log")
_DAY_KEY = "model_version, asset, utc_date"
_LATEST_RUNS = """
FROM prediction_log QUALIFY scored_at = max(scored_at) OVER (PARTITION BY model_version, asset, ts::DATE)
"""

POOLED_MODEL_METRICS_SQL = f"""
SELECT model_version, count(*) AS n_rows, {CONFUSION}, {ACCURACY}, {ROC_AUC}
FROM ({ranked_sql(PREDICTIONS, "model_version")}) GROUP BY ALL
"""

ROC_THRESHOLD_SWEEP_SQL = f"""
SELECT model_version, threshold, tp, fp, tp / nullif(n_up, 0) AS tpr, fp / nullif(n_down, 0) AS fpr,
       (tp + n_down - fp) / (n_up + n_down) AS accuracy,
       row_number() OVER (PARTITION BY model_version ORDER BY accuracy DESC, threshold) = 1 AS is_best
FROM (
    SELECT DISTINCT model_version, y_proba_up AS threshold,
           sum(y_true) OVER downward AS tp, sum(1 - y_true) OVER downward AS fp,
           sum(y_true) OVER whole AS n_up, sum(1 - y_true) OVER whole AS n_down
    FROM ({PREDICTIONS})
    WINDOW whole AS (PARTITION BY model_version),
           downward AS (PARTITION BY model_version ORDER BY y_proba_up DESC)
)
"""

CLASSIFICATION_REPORT_SQL = class_report_sql(PREDICTIONS, _DAY_KEY)

CONFUSION_BY_HOUR_SQL = f"""
SELECT model_version, utc_hour, cell // 2 AS y_true, cell % 2 AS y_pred,
       count(*) FILTER (2 * p.y_true + p.y_pred = cell) AS n_rows,
       n_rows / nullif(count(*) FILTER (p.y_true = cell // 2), 0) AS share_of_truth
FROM (SELECT *, unnest(range(4)) AS cell FROM ({PREDICTIONS})) p
GROUP BY model_version, utc_hour, cell
"""

ROLLING_ACCURACY_SQL = f"""
SELECT DISTINCT {_DAY_KEY}, count(*) OVER one_day AS n_rows, avg((y_true = y_pred)::INT) OVER one_day AS accuracy,
       count(*) OVER one_week AS n_rows_7d, avg((y_true = y_pred)::INT) OVER one_week AS accuracy_7d
FROM ({PREDICTIONS})
WINDOW one_day AS (PARTITION BY {_DAY_KEY}),
       one_week AS (PARTITION BY model_version, asset ORDER BY utc_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

ACCURACY_AGAINST_BASELINE_SQL = f"""
SELECT model_version, asset, count(*) AS n_rows, {ACCURACY}, avg(1 - y_true) AS always_down_accuracy,
       avg(y_pred) AS predicted_up_share,
       count(*) FILTER (y_true = y_pred) - count(*) FILTER (y_true = 0) AS n_gained,
       n_gained > 0 AS beats_baseline
FROM ({PREDICTIONS}) GROUP BY model_version, asset
"""

CALIBRATION_BINS_SQL = f"""
SELECT model_version, least(floor(10 * y_proba_up), 9)::INT AS band, count(*) AS n_rows, sum(y_true) AS n_up,
       avg(y_proba_up) AS mean_proba, avg(y_true) AS up_share, avg((y_proba_up - y_true) ** 2) AS brier
FROM ({PREDICTIONS}) GROUP BY ALL
"""

VERSION_DISAGREEMENT_SQL = f"""
WITH verdicts AS (SELECT *, y_true = y_pred AS is_right FROM ({PREDICTIONS}))
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_shared,
       count(*) FILTER (a.y_pred != b.y_pred) AS n_differ,
       count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_neither_right
FROM verdicts a JOIN verdicts b ON a.asset = b.asset AND a.ts = b.ts AND a.model_version < b.model_version
GROUP BY ALL
"""

HOURLY_LABEL_GRID_SQL = f"""
SELECT {_DAY_KEY}, kind,
       {", ".join(f"arg_max(flag, ts) FILTER (utc_hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM (SELECT *, unnest(['True', 'Predicted']) AS kind, unnest([y_true, y_pred]) AS flag FROM ({PREDICTIONS}))
GROUP BY ALL
"""

PREDICTION_SERIES_SQL = f"""
SELECT model_version, row_number() OVER (PARTITION BY model_version ORDER BY ts, asset) - 1 AS sample_index,
       asset, ts, utc_hour, y_true, y_proba_up
FROM ({PREDICTIONS})
"""

LATEST_DAY_RESULTS_SQL = f"""
WITH latest AS (
    SELECT asset, ts, utc_date, utc_hour, model_version, y_true, y_pred, y_proba_up FROM ({PREDICTIONS})
    QUALIFY rank() OVER (PARTITION BY asset ORDER BY utc_date DESC, model_version DESC) = 1
)
SELECT * FROM latest JOIN (SELECT asset, {CONFUSION} FROM latest GROUP BY asset) USING (asset)
"""

WRITE_DAILY_PREDICTIONS_SQL = f"""
SELECT model_version, asset, ts, utc_date, utc_hour, y_true, y_pred, y_proba_up, price_d, price_d1
FROM ({_with_outcomes_sql(_LATEST_RUNS)})
"""

BACKTEST_LOGGED_SIGNALS_SQL = f"""
WITH days AS (
    SELECT model_version, utc_date, count(*) AS n_rows, count(*) FILTER (y_pred = 1) AS n_bought,
           coalesce(sum(price_d1 / price_d - 1) FILTER (y_pred = 1), 0) / n_rows AS strategy_return,
           avg(price_d1 / price_d - 1) AS baseline_return
    FROM ({PREDICTIONS}) WHERE price_d > 0 AND price_d1 > 0 GROUP BY model_version, utc_date
), grown AS (
    SELECT *, product(1 + strategy_return) OVER w AS strategy_equity,
           product(1 + baseline_return) OVER w AS baseline_equity
    FROM days WINDOW w AS (PARTITION BY model_version ORDER BY utc_date)
)
SELECT *, 1 - strategy_equity / greatest(1, max(strategy_equity) OVER w) AS drawdown
FROM grown WINDOW w AS (PARTITION BY model_version ORDER BY utc_date)
"""

WRITE_DAILY_METRICS_SQL = f"""
SELECT {_DAY_KEY}, count(*) AS n_rows, {CONFUSION}, {ACCURACY}, {ROC_AUC}
FROM ({ranked_sql(PREDICTIONS, _DAY_KEY)}) GROUP BY ALL
"""

LOAD_PREDICTION_ARCHIVE_SQL = rf"""
WITH lines AS (
    SELECT file_path, asset, folder_date, string_split(texts[1], ',') AS names,
           string_split(unnest(texts), ',') AS fields, unnest(range(1, len(texts) + 1)) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS texts FROM report_files)
    WHERE file_name = 'predictions.csv'
), named AS (
    SELECT *, fields[list_position(names, 'timestamp')] AS time_text,
           fields[list_position(names, 'y_true')] AS true_text,
           fields[list_position(names, 'y_pred')] AS pred_text
    FROM lines WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT file_path, line_no, asset, folder_date, TRY_CAST(time_text AS TIMESTAMPTZ) AS ts, hour(ts) AS utc_hour,
       TRY_CAST(true_text AS INT) AS y_true, TRY_CAST(pred_text AS INT) AS y_pred,
       {decimal_sql("fields[list_position(names, 'y_proba_up')]")} AS y_proba_up,
       {decimal_sql("fields[list_position(names, 'price_d')]")} AS price_d,
       {decimal_sql("fields[list_position(names, 'price_d1')]")} AS price_d1,
       ts::DATE != folder_date AS is_misdated
FROM named
WHERE regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
  AND ts IS NOT NULL AND true_text IN ('0', '1') AND pred_text IN ('0', '1') AND y_proba_up BETWEEN 0 AND 1
"""


def _json_value(key: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(body -> '{key}') IN ({json_types}) THEN TRY_CAST(body ->> '{key}' AS {sql_type}) END"


def _hour_list(key: str) -> str:
    return f"trim({_json_value(key, _ARRAY, 'VARCHAR')}, '[]')"


_TEXT = "'VARCHAR'"
_ARRAY = "'ARRAY'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

LOAD_METRICS_ARCHIVE_SQL = rf"""
SELECT file_path, asset, body IS NOT NULL AS is_readable,
       {_json_value("model_name", _TEXT, "VARCHAR")} AS model_name,
       {_json_value("model_version", _INTEGER, "BIGINT")} AS model_version,
       coalesce({_json_value("target_utc_date", _TEXT, "DATE")}, {_json_value("utc_date", _TEXT, "DATE")})
       AS target_utc_date,
       {_json_value("rows", _INTEGER, "BIGINT")} AS n_rows,
       {_json_value("accuracy", _NUMBER, "DOUBLE")} AS accuracy,
       {_json_value("roc_auc", _NUMBER, "DOUBLE")} AS roc_auc,
       cells[1][1] AS tn, cells[1][2] AS fp, cells[2][1] AS fn, cells[2][2] AS tp,
       {_hour_list("missing_hours_day_D")} AS missing_hours_d,
       {_hour_list("missing_hours_day_D_plus_1")} AS missing_hours_d1,
       {_json_value("generated_at_utc", _TEXT, "TIMESTAMPTZ")} AS generated_at_utc
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(file_text AS JSON)) = 'OBJECT' THEN file_text::JSON END AS body,
           CASE WHEN regexp_full_match(body -> 'confusion_matrix', '\[\[\d+,\d+\],\[\d+,\d+\]\]')
                THEN (body -> 'confusion_matrix')::BIGINT[][] END AS cells
    FROM report_files WHERE file_name = 'metrics.json'
)
"""

_DEDUPLICATED_LINES = f"""
FROM ({LOAD_PREDICTION_ARCHIVE_SQL}) QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, ts)
"""

ARCHIVED_DAILY_HISTORY_SQL = f"""
SELECT * EXCLUDE (file_path) FROM (
    SELECT file_path, asset, folder_date, true AS is_recorded, n_rows, tn, fp, fn, tp, accuracy, roc_auc
    FROM ({LOAD_METRICS_ARCHIVE_SQL}) JOIN report_files USING (file_path, asset) WHERE accuracy IS NOT NULL
    UNION ALL
    SELECT file_path, asset, folder_date, false, count(*), {CONFUSION}, {ACCURACY}, {ROC_AUC}
    FROM ({ranked_sql(_DEDUPLICATED_LINES, "file_path")}) GROUP BY file_path, asset, folder_date
)
QUALIFY row_number() OVER (PARTITION BY asset, folder_date ORDER BY is_recorded DESC, file_path DESC) = 1
"""
