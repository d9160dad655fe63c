"""The saved-model queries in DuckDB SQL, using a recursive CTE to traverse the trees."""

from tickframe.queries.datasets_sql import SPLIT
from tickframe.queries.feature_table_sql import missing_hours_sql
from tickframe.queries.features_sql import BUILD_FEATURES_SQL, storable_sql
from tickframe.queries.monitoring_sql import (
    ACCURACY,
    CONFUSION,
    ROC_AUC,
    class_report_sql,
    ranked_sql,
)
from tickframe.queries.quotes_sql import HOURLY_QUOTES, finite_sql
from tickframe.schemas import MODEL_INPUTS

_INPUT_NAMES = str(list(MODEL_INPUTS))
_ACTIVE_MODEL = "SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1"
_COMPATIBLE_MODELS = f"SELECT * FROM model_versions WHERE len(feature_names) > 0 AND list_has_all({_INPUT_NAMES}, feature_names)"


def _with_model_inputs_sql(features_query: str, models_query: str) -> str:
    """Build SQL that pairs each row with each model, adding its ordered ``inputs`` and the names of invalid ones."""
    return f"""
SELECT *, list_transform(feature_names, lambda name: row_values[list_position({_INPUT_NAMES}, name)]) AS inputs,
       list_filter(feature_names, lambda name: isfinite(row_values[list_position({_INPUT_NAMES}, name)]) IS NOT TRUE)
       AS bad_names
FROM (
    SELECT *, [{", ".join(MODEL_INPUTS)}]::DOUBLE[] AS row_values,
           unnest((SELECT list(model_version) FROM ({models_query}))) AS model_version
    FROM ({features_query})
) JOIN ({models_query}) USING (model_version)
"""


def _leaves(features_query: str, models_query: str) -> str:
    """Build CTEs for the scorable rows (``fed``) and the leaf each reaches in every tree (``leaves``)."""
    return f"""
WITH RECURSIVE fed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM ({_with_model_inputs_sql(features_query, models_query)}) WHERE len(bad_names) = 0
), walk AS (
    SELECT row_no, node_id FROM fed JOIN model_nodes USING (model_version) WHERE node_depth = 0
    UNION ALL
    SELECT row_no, CASE WHEN inputs[feature_index + 1] < threshold THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN fed USING (row_no) WHERE leaf_value IS NULL
), leaves AS (
    SELECT row_no, tree_index, coalesce(max(leaf_value), 0) AS leaf_value
    FROM walk JOIN model_nodes USING (node_id) GROUP BY ALL
)
"""


def scored_sql(features_query: str, models_query: str = _ACTIVE_MODEL) -> str:
    """Build SQL that returns the scorable rows with each model's ``y_proba_up`` and ``y_pred``."""
    return f"""
{_leaves(features_query, models_query)}
SELECT *, 1 / (1 + exp(-(base_margin + total))) AS y_proba_up, (y_proba_up >= 0.5)::INT AS y_pred
FROM fed JOIN (SELECT row_no, sum(leaf_value ORDER BY tree_index) AS total FROM leaves GROUP BY ALL)
USING (row_no)
"""


_HOURLY = f"""
SELECT *, date_trunc('hour', ts) AS hour_ts, {finite_sql("price")} AS known_price FROM feature_rows
QUALIFY row_number() OVER (PARTITION BY asset, hour_ts ORDER BY ts DESC) = 1
"""
_NEXT_DAY_PAIRS = f"""
WITH hours AS MATERIALIZED ({_HOURLY})
SELECT d.* REPLACE (d.hour_ts AS ts), d.ts::DATE AS utc_date, hour(d.ts) AS utc_hour,
       d.known_price AS price_d, d1.known_price AS price_d1, (price_d1 > price_d)::INT AS y_true
FROM hours d JOIN hours d1 ON d1.asset = d.asset AND d1.hour_ts = d.hour_ts + INTERVAL 24 HOURS
"""
_LABELLED_PAIRS = f"SELECT * FROM ({_NEXT_DAY_PAIRS}) WHERE y_true IS NOT NULL"
_GAPS = f"""
SELECT asset, utc_date, {missing_hours_sql("present")} AS missing
FROM (SELECT asset, ts::DATE AS utc_date, list(hour(ts)) AS present FROM feature_rows GROUP BY ALL)
"""
_LATEST_FEATURE_ROWS = (
    f"FROM ({BUILD_FEATURES_SQL}) QUALIFY ts = max(ts) OVER (PARTITION BY asset)"
)
_TEST_ROWS = (
    f"SELECT *, label_up_24h AS y_true FROM ({SPLIT}) WHERE split_name = 'test'"
)

SCORE_FEATURE_ROWS_SQL = f"""
SELECT asset, ts, model_version, y_proba_up, y_pred FROM ({scored_sql("FROM feature_rows")})
"""

SCORE_WITHOUT_PYTHON_SQL = SCORE_FEATURE_ROWS_SQL

FORECAST_LATEST_QUOTES_SQL = f"""
SELECT asset, ts, price, model_version, y_proba_up, y_pred, ts = latest_ts AS is_current
FROM ({scored_sql(_LATEST_FEATURE_ROWS)})
JOIN (SELECT asset, max(ts) AS latest_ts FROM quote_ticks GROUP BY asset) USING (asset)
"""

# The ticks available to each of three runs. Prefixing the asset with the run number keeps their series separate.
_TICKS_PER_RUN = """
SELECT DISTINCT t.* REPLACE (run_no || asset AS asset)
FROM quote_ticks t JOIN (VALUES (1, 48), (2, 24), (3, NULL)) runs(run_no, n_hours)
  ON n_hours IS NULL OR landed_at <= (SELECT max(ts) FROM quote_ticks) - to_hours(n_hours)
WHERE ts IS NOT NULL
"""
_RUN_COLUMNS = "asset[1]::INT AS run_no, asset[2:] AS name"

TICKS_TO_DAILY_FORECASTS_SQL = f"""
WITH seen AS MATERIALIZED ({_TICKS_PER_RUN}),
storable AS MATERIALIZED (SELECT {_RUN_COLUMNS}, ts FROM ({storable_sql(HOURLY_QUOTES).replace("quote_ticks", "seen")})),
runs AS (
    SELECT *, n_ticks - lag(n_ticks, 1, 0) OVER w AS n_new_ticks, max(offered_ts) OVER w AS mark_ts,
           max(offered_ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM (SELECT {_RUN_COLUMNS}, count(*) AS n_ticks FROM seen GROUP BY ALL)
    LEFT JOIN (SELECT run_no, name, max(ts) AS offered_ts, list(ts) AS times FROM storable GROUP BY ALL)
    USING (run_no, name)
    WINDOW w AS (PARTITION BY name ORDER BY run_no)
)
SELECT run_no, name AS asset, n_new_ticks,
       coalesce(len(list_filter(times, lambda time: mark_before IS NULL OR time > mark_before)), 0) AS n_inserted,
       mark_ts, ts AS forecast_ts, y_proba_up
FROM runs LEFT JOIN (SELECT {_RUN_COLUMNS}, ts, y_proba_up FROM ({FORECAST_LATEST_QUOTES_SQL.replace("quote_ticks", "seen")}))
USING (run_no, name)
"""

NEXT_DAY_TRUTH_SQL = f"SELECT asset, ts, utc_date, utc_hour, price_d, price_d1, y_true FROM ({_NEXT_DAY_PAIRS})"

DAILY_INFERENCE_REPORT_SQL = f"""
SELECT asset, ts, utc_hour, y_true, y_pred, y_proba_up, price_d, price_d1
FROM ({scored_sql(f"{_LABELLED_PAIRS} AND utc_date = (SELECT max(ts)::DATE - 2 FROM feature_rows)")})
"""

UNREPORTED_DAYS_SQL = f"""
WITH sizes AS (SELECT asset, ts::DATE AS utc_date, count(DISTINCT hour(ts)) AS n FROM feature_rows GROUP BY ALL)
SELECT asset, utc_date AS target_utc_date,
       CASE WHEN d.n IS NULL THEN 'no_data_d' WHEN d1.n IS NULL THEN 'no_data_d1'
            WHEN pairs.n IS NULL THEN 'no_paired_hour' ELSE 'all_masked' END AS reason,
       coalesce(d.n, 0) AS n_hours_d, coalesce(d1.n, 0) AS n_hours_d1, coalesce(pairs.n, 0) AS n_paired
FROM (
    SELECT asset,
           unnest(generate_series(min(utc_date), (SELECT max(utc_date) FROM sizes), INTERVAL 1 DAY))::DATE AS utc_date
    FROM sizes GROUP BY asset
)
LEFT JOIN sizes d USING (asset, utc_date)
LEFT JOIN (SELECT asset, utc_date - 1 AS utc_date, n FROM sizes) d1 USING (asset, utc_date)
LEFT JOIN (
    SELECT asset, utc_date, count(*) AS n, bool_or(y_true IS NOT NULL AND len(bad_names) = 0) AS is_reported
    FROM ({_with_model_inputs_sql(_NEXT_DAY_PAIRS, _ACTIVE_MODEL)}) GROUP BY ALL
) pairs USING (asset, utc_date)
WHERE is_reported IS NOT TRUE
"""

EVALUATE_ALL_DAYS_SQL = f"""
SELECT p.asset, p.utc_date AS target_utc_date, model_name, model_version, count(*) AS n_rows,
       {ACCURACY}, {ROC_AUC}, {CONFUSION}, d.missing AS missing_hours_d, d1.missing AS missing_hours_d1
FROM ({ranked_sql(scored_sql(_LABELLED_PAIRS), "asset, utc_date")}) p
JOIN ({_GAPS}) d ON d.asset = p.asset AND d.utc_date = p.utc_date
JOIN ({_GAPS}) d1 ON d1.asset = p.asset AND d1.utc_date = p.utc_date + 1
GROUP BY ALL
"""

CHECK_MODEL_INPUTS_SQL = f"""
SELECT model_version, len(feature_names) AS n_inputs,
       coalesce(array_to_string(list_filter(feature_names, lambda name: name NOT IN {_INPUT_NAMES}), ','), '')
       AS missing_names,
       {len(MODEL_INPUTS)} - len(list_intersect(feature_names, {_INPUT_NAMES})) AS n_unused,
       CASE WHEN n_inputs = 0 THEN 'no_names' WHEN missing_names != '' THEN 'missing_inputs' ELSE 'ok' END
       AS status,
       CASE WHEN status = 'ok' THEN coalesce(n_good, 0) END AS n_scorable,
       CASE WHEN status = 'ok' THEN coalesce(n_bad, 0) END AS n_masked
FROM model_versions LEFT JOIN (
    SELECT model_version, count(*) FILTER (len(bad_names) = 0) AS n_good, count(*) - n_good AS n_bad
    FROM ({_with_model_inputs_sql("FROM feature_rows", _COMPATIBLE_MODELS)}) GROUP BY model_version
) USING (model_version)
"""

UNSCORABLE_ROW_COUNTS_SQL = f"""
SELECT asset, utc_date, n_rows, n_masked, n_rows - n_masked AS n_scorable,
       coalesce(array_to_string(list_filter(feature_names, lambda name: name IN at_fault), ','), '') AS bad_inputs
FROM (
    SELECT asset, ts::DATE AS utc_date, feature_names, count(*) AS n_rows,
           count(*) FILTER (len(bad_names) > 0) AS n_masked, flatten(list(bad_names)) AS at_fault
    FROM ({_with_model_inputs_sql("FROM feature_rows", _ACTIVE_MODEL)}) GROUP BY ALL
)
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
SELECT model_version, count(*) AS n_rows, {ACCURACY}, {ROC_AUC},
       avg(-ln(CASE WHEN y_true = 1 THEN y_proba_up ELSE 1 - y_proba_up END)) AS log_loss,
       avg((y_pred = newest_pred)::INT) AS agreement
FROM (
    SELECT *, arg_max(y_pred, model_version) OVER (PARTITION BY asset, ts) AS newest_pred
    FROM ({ranked_sql(scored_sql(_TEST_ROWS, _COMPATIBLE_MODELS), "model_version")})
)
GROUP BY ALL
"""

HOLDOUT_CLASS_REPORT_SQL = class_report_sql(scored_sql(_TEST_ROWS), "model_version")

SAVED_MODEL_LOSS_CURVE_SQL = f"""
{_leaves(SPLIT, _ACTIVE_MODEL)}
SELECT split_name, tree_index + 1 AS n_trees, count(*) AS n_rows,
       avg(-ln(abs(1 - label_up_24h - 1 / (1 + exp(-(base_margin + total)))))) AS log_loss
FROM fed
JOIN (SELECT *, sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_index) AS total FROM leaves)
USING (row_no)
GROUP BY ALL
"""

TOP_FEATURE_IMPORTANCE_SQL = """
SELECT model_version,
       row_number() OVER (PARTITION BY model_version ORDER BY round(mean_gain, 9) DESC, feature_index) AS place,
       feature_index, feature_names[feature_index + 1] AS input_name, n_splits, mean_gain,
       mean_gain / sum(mean_gain) OVER (PARTITION BY model_version) AS gain_share,
       gain_share > 0.5 AS leak_suspected
FROM (
    SELECT model_version, feature_index, count(*) AS n_splits, avg(gain) AS mean_gain
    FROM model_nodes WHERE feature_index IS NOT NULL GROUP BY ALL
) JOIN model_versions USING (model_version)
QUALIFY place <= 20
"""
