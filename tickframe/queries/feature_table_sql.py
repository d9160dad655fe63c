"""DuckDB SQL reference implementations of the feature table queries."""

from tickframe.queries.features_sql import (
    COLUMNS,
    HAS_ALL_INPUTS,
    features_sql,
    matured_sql,
    storable_sql,
)
from tickframe.queries.payloads_sql import POINTS, aligned_sql
from tickframe.queries.quotes_sql import HOURLY_QUOTES, finite_sql
from tickframe.schemas import MODEL_INPUTS

_OUTPUT_COLUMNS = f"asset, ts, {', '.join(f'{finite_sql(name)} AS {name}' for name in MODEL_INPUTS)}, label_up_24h"
_WATERMARKS = "SELECT asset, max(ts) AS mark_ts, count(*) AS n_stored FROM feature_rows GROUP BY asset"
_VALID_BATCH_ROWS = """
SELECT * FROM feature_batches WHERE ts IS NOT NULL AND is_weekend IN (0, 1) AND label_up_24h IN (0, 1)
"""
_LATEST_REFRESH_POINTS = f"""
SELECT * FROM ({POINTS}) WHERE days_window = 5
QUALIFY rank() OVER (PARTITION BY asset ORDER BY fetched_at DESC, payload_id DESC) = 1
"""


def missing_hours_sql(hours: str) -> str:
    """Build a SQL expression for the hours of the day not in the list ``hours``, as a comma-separated string."""
    missing = f"list_filter(range(24), lambda h: NOT coalesce(list_contains({hours}, h), false))"
    return f"coalesce(array_to_string({missing}, ','), '')"


def _after_watermarks_sql(query: str) -> str:
    return f"SELECT {COLUMNS} FROM ({query}) LEFT JOIN ({_WATERMARKS}) USING (asset) WHERE coalesce(ts > mark_ts, true)"


BACKFILL_FEATURE_TABLE_SQL = storable_sql(
    aligned_sql(f"SELECT * FROM ({POINTS}) WHERE days_window = 90")
)

REFRESH_FEATURE_TABLE_SQL = _after_watermarks_sql(
    storable_sql(aligned_sql(_LATEST_REFRESH_POINTS))
)

REFRESH_ASSET_LOG_SQL = f"""
WITH points AS MATERIALIZED ({_LATEST_REFRESH_POINTS}), quotes AS MATERIALIZED ({aligned_sql("FROM points")})
SELECT asset, payload_id,
       CASE WHEN payload_id IS NULL THEN 'no_payload' WHEN engineered IS NULL THEN 'nothing_engineered'
            WHEN matured IS NULL THEN 'nothing_matured' WHEN inserted IS NULL THEN 'nothing_new'
            ELSE 'inserted' END AS status,
       coalesce(quoted, 0) AS n_quotes, coalesce(engineered, 0) AS n_engineered, coalesce(matured, 0) AS n_matured,
       coalesce(inserted, 0) AS n_inserted, matured_first_ts, matured_last_ts, mark_ts AS mark_before,
       coalesce(last_new, mark_ts) AS mark_after,
       len(range(date_trunc('hour', mark_ts) + INTERVAL 1 HOUR, date_trunc('hour', first_new), INTERVAL 1 HOUR))
       AS gap_hours
FROM (SELECT asset FROM feature_rows UNION SELECT asset FROM market_payloads WHERE days_window = 5)
LEFT JOIN ({_WATERMARKS}) USING (asset)
LEFT JOIN (SELECT asset, payload_id, count(DISTINCT ts) AS quoted FROM points GROUP BY ALL) USING (asset)
LEFT JOIN (
    SELECT asset, count(*) AS engineered FROM ({features_sql("FROM quotes")}) WHERE {HAS_ALL_INPUTS} GROUP BY ALL
) USING (asset)
LEFT JOIN (
    SELECT asset, count(*) AS matured, min(ts) AS matured_first_ts, max(ts) AS matured_last_ts
    FROM ({storable_sql("FROM quotes")}) GROUP BY ALL
) USING (asset)
LEFT JOIN (
    SELECT asset, count(*) AS inserted, min(ts) AS first_new, max(ts) AS last_new
    FROM ({_after_watermarks_sql(storable_sql("FROM quotes"))}) GROUP BY ALL
) USING (asset)
"""

REPLAY_SCHEDULED_RUNS_SQL = f"""
WITH quotes AS ({aligned_sql(POINTS, "payload_id")}),
engineered AS (SELECT * FROM ({features_sql("FROM quotes", "payload_id")}) WHERE {HAS_ALL_INPUTS}),
matured AS (SELECT * FROM ({matured_sql("FROM quotes", "payload_id")}) WHERE label_up_24h IS NOT NULL),
runs AS (
    SELECT *, max(offered) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before,
           max(offered) OVER w AS mark_after
    FROM (SELECT DISTINCT payload_id, asset, fetched_at FROM market_payloads)
    LEFT JOIN (SELECT payload_id, max(ts) AS offered FROM matured GROUP BY ALL) USING (payload_id)
    WINDOW w AS (PARTITION BY asset ORDER BY fetched_at, payload_id)
)
SELECT payload_id, asset, fetched_at,
       (SELECT count(*) FROM quotes q WHERE q.payload_id = runs.payload_id) AS n_quotes,
       (SELECT count(*) FROM engineered e WHERE e.payload_id = runs.payload_id) AS n_engineered,
       (SELECT count(*) FROM matured m WHERE m.payload_id = runs.payload_id) AS n_matured,
       (SELECT count(*) FROM matured m
        WHERE m.payload_id = runs.payload_id AND coalesce(m.ts > mark_before, true)) AS n_inserted,
       mark_before, mark_after
FROM runs
"""

UPSERT_FEATURE_BATCHES_SQL = f"""
SELECT {_OUTPUT_COLUMNS}, batch_id FROM (FROM feature_rows UNION ALL BY NAME {_VALID_BATCH_ROWS})
QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY batch_id DESC NULLS LAST, row_id DESC) = 1
"""

APPEND_NEW_FEATURE_ROWS_SQL = f"""
WITH valid AS ({_VALID_BATCH_ROWS})
SELECT {_OUTPUT_COLUMNS}, batch_id FROM valid sent
WHERE NOT EXISTS (FROM feature_rows s WHERE s.asset = sent.asset AND s.ts >= sent.ts)
  AND NOT EXISTS (FROM valid v WHERE v.asset = sent.asset AND v.batch_id < sent.batch_id AND v.ts >= sent.ts)
QUALIFY row_number() OVER (PARTITION BY batch_id, asset, ts ORDER BY row_id DESC) = 1
"""

HIGH_WATER_MARKS_SQL = f"""
SELECT asset, mark_ts, coalesce(n_stored, 0) AS n_stored, max(ts) AS latest_quote_ts,
       count(DISTINCT ts) FILTER (mark_ts IS NULL OR ts > mark_ts) AS n_pending
FROM ({_WATERMARKS}) FULL JOIN (FROM quote_ticks WHERE ts IS NOT NULL) USING (asset)
GROUP BY ALL
"""

CATCH_UP_FEATURES_SQL = _after_watermarks_sql(storable_sql(HOURLY_QUOTES))

FILL_FEATURE_HOLES_SQL = f"""
WITH stored AS (SELECT DISTINCT asset, date_trunc('hour', ts) AS hour_ts FROM feature_rows)
SELECT {COLUMNS} FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({storable_sql(aligned_sql(POINTS))})) c
WHERE NOT EXISTS (FROM stored s WHERE s.asset = c.asset AND s.hour_ts = c.hour_ts)
  AND hour_ts > (SELECT min(hour_ts) FROM stored s WHERE s.asset = c.asset)
  AND hour_ts < (SELECT max(hour_ts) FROM stored s WHERE s.asset = c.asset)
QUALIFY row_number() OVER (PARTITION BY asset, hour_ts ORDER BY ts DESC) = 1
"""

REPAIR_STORED_LABELS_SQL = """
SELECT asset, ts, label_ts, label_up_24h AS old_label, (later > price)::INT AS new_label
FROM (
    SELECT *, lead(ts, 24) OVER w AS label_ts, lead(price, 24) OVER w AS later
    FROM feature_rows WINDOW w AS (PARTITION BY asset ORDER BY ts)
)
WHERE label_ts - ts BETWEEN INTERVAL 1410 MINUTES AND INTERVAL 1470 MINUTES
  AND isfinite(price) AND isfinite(later) AND old_label IS DISTINCT FROM new_label
"""

READ_FEATURE_DAY_SQL = f"""
SELECT {_OUTPUT_COLUMNS} FROM feature_rows WHERE ts::DATE = (SELECT max(ts)::DATE - 2 FROM feature_rows)
"""

TRAINING_VIEW_SQL = f"SELECT {COLUMNS} FROM feature_rows WHERE {HAS_ALL_INPUTS} AND label_up_24h IN (0, 1)"

MISSING_HOURS_SQL = f"""
SELECT asset, utc_date, n_rows, n_present, {missing_hours_sql("present")} AS missing_hours
FROM (
    SELECT asset, utc_date, count(ts) AS n_rows, count(DISTINCT hour(ts)) AS n_present, list(hour(ts)) AS present
    FROM (
        SELECT asset, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
        FROM feature_rows GROUP BY asset
    ) LEFT JOIN (SELECT asset, ts, ts::DATE AS utc_date FROM feature_rows) USING (asset, utc_date)
    GROUP BY ALL
)
"""
