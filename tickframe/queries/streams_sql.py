"""DuckDB SQL batch queries that reproduce the final output tables of the streaming queries."""

from tickframe.queries.feature_table_sql import missing_hours_sql
from tickframe.queries.features_sql import storable_sql
from tickframe.queries.monitoring_sql import ACCURACY, CONFUSION, PREDICTIONS
from tickframe.queries.payloads_sql import ALIGN_PAYLOAD_QUOTES_SQL
from tickframe.queries.quotes_sql import HOURLY_QUOTES
from tickframe.queries.scoring_sql import scored_sql

_LATEST_BATCH_ROWS = """
FROM feature_batches WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY batch_id DESC, row_id DESC) = 1
"""

STREAM_FEATURE_TABLE_SQL = storable_sql(HOURLY_QUOTES)

STREAM_PAYLOAD_QUOTES_SQL = ALIGN_PAYLOAD_QUOTES_SQL

STREAM_HOURLY_LAST_SQL = f"""
SELECT asset, hour_ts, ts AS last_ts, seq, price, market_cap, total_volume FROM ({HOURLY_QUOTES})
"""

STREAM_MISSING_HOURS_SQL = f"""
SELECT asset, utc_date, len(present) AS n_present, {missing_hours_sql("present")} AS missing_hours
FROM (SELECT asset, ts::DATE AS utc_date, list(hour(ts)) AS present FROM ({HOURLY_QUOTES}) GROUP BY ALL)
"""

STREAM_NEXT_DAY_TRUTH_SQL = f"""
WITH hours AS MATERIALIZED ({HOURLY_QUOTES})
SELECT d.asset, d.hour_ts, d.price AS price_d, d1.price AS price_d1, (price_d1 > price_d)::INT AS y_true
FROM hours d JOIN hours d1 ON d1.asset = d.asset AND d1.hour_ts = d.hour_ts + INTERVAL 24 HOURS
WHERE y_true IS NOT NULL
"""

STREAM_SCORE_BATCHES_SQL = f"""
SELECT asset, ts, batch_id, model_version, y_proba_up, y_pred FROM ({scored_sql(_LATEST_BATCH_ROWS)})
"""

STREAM_DAILY_METRICS_SQL = f"""
SELECT model_version, utc_date, count(*) AS n_rows, {CONFUSION}, {ACCURACY} FROM ({PREDICTIONS}) GROUP BY ALL
"""
