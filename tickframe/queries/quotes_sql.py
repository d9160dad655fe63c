"""The quote queries in DuckDB SQL. The session time zone must be UTC."""


def finite_sql(value: str) -> str:
    """Build a SQL expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def decimal_sql(text: str) -> str:
    """Build a SQL expression that parses an ASCII decimal string as a double, or null if invalid or non-finite."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_sql(f'TRY_CAST({text} AS DOUBLE)')} END"


TICKS = f"""
SELECT asset, ts, seq, {finite_sql("price")} AS price, {finite_sql("market_cap")} AS market_cap,
       {finite_sql("total_volume")} AS total_volume
FROM quote_ticks WHERE ts IS NOT NULL
"""

QUOTES = f"SELECT * FROM ({TICKS}) QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY seq DESC) = 1"

HOURLY_QUOTES = f"""
SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({QUOTES})
QUALIFY row_number() OVER (PARTITION BY asset, hour_ts ORDER BY ts DESC) = 1
"""

NORMALIZE_QUOTE_EXPORTS_SQL = rf"""
SELECT DISTINCT line_id, asset,
       CASE WHEN regexp_full_match(trim(ts_text, ' '), '\d{{13}}')
            THEN epoch_ms(trim(ts_text, ' ')::BIGINT)::TIMESTAMPTZ
            WHEN regexp_full_match(
                trim(ts_text, ' '),
                '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
            THEN TRY_CAST(trim(ts_text, ' ') AS TIMESTAMPTZ) END AS ts,
       {decimal_sql("trim(price_text, ' ')")} AS price,
       {decimal_sql("trim(market_cap_text, ' ')")} AS market_cap,
       {decimal_sql("trim(total_volume_text, ' ')")} AS total_volume,
       asset IS NOT NULL AND ts IS NOT NULL AS has_key
FROM quote_exports
"""

DEDUP_QUOTE_TICKS_SQL = f"""
SELECT * FROM ({QUOTES})
JOIN (SELECT asset, ts, count(DISTINCT seq) AS n_versions FROM quote_ticks GROUP BY ALL) USING (asset, ts)
"""

HOURLY_LAST_QUOTES_SQL = f"""
SELECT asset, hour_ts, ts AS last_ts, price, market_cap, total_volume, n_quotes
FROM ({HOURLY_QUOTES})
JOIN (SELECT asset, date_trunc('hour', ts) AS hour_ts, count(*) AS n_quotes FROM ({QUOTES}) GROUP BY ALL)
USING (asset, hour_ts)
"""

QUOTE_OUTAGES_SQL = f"""
SELECT asset, date_trunc('hour', ts_before) + INTERVAL 1 HOUR AS gap_start,
       date_trunc('hour', ts_after) AS gap_end, date_diff('hour', gap_start, gap_end) AS n_hours,
       ts_before, ts_after
FROM (SELECT asset, ts AS ts_before, lead(ts) OVER (PARTITION BY asset ORDER BY ts) AS ts_after FROM ({QUOTES}))
WHERE n_hours > 0
"""

LATE_QUOTE_REPORT_SQL = f"""
SELECT asset, count(*) AS n_ticks, count(*) FILTER (is_correction) AS n_corrections,
       count(*) FILTER (lag_micros > 0) AS n_late, count(*) FILTER (lag_micros >= 86400000000) AS n_too_late,
       max(lag_micros) // 1000000 AS max_lag_seconds
FROM (
    SELECT asset, seq > min(seq) OVER (PARTITION BY asset, ts) AS is_correction,
           epoch_us(max(ts) OVER (PARTITION BY asset ORDER BY seq)) - epoch_us(ts) AS lag_micros
    FROM (SELECT DISTINCT asset, seq, ts FROM ({TICKS}))
)
GROUP BY asset
"""
