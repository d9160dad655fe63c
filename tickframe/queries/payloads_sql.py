"""The payload queries in DuckDB SQL."""

from tickframe.queries.quotes_sql import decimal_sql

_SERIES = """
SELECT payload_id, asset, fetched_at, days_window, body IS NOT NULL AS is_object,
       unnest(['price', 'market_cap', 'total_volume']) AS metric,
       unnest([body -> 'prices', body -> 'market_caps', body -> 'total_volumes']) AS series
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM market_payloads)
)
"""

_READABLE_SERIES = f"""
SELECT * FROM (
    SELECT *, CASE WHEN json_type(series) = 'ARRAY' THEN json_extract(series, '$[*]')
                   WHEN coalesce(json_type(series), 'NULL') = 'NULL' THEN [] END AS pairs
    FROM ({_SERIES})
)
QUALIFY bool_and(
    is_object AND pairs IS NOT NULL
    AND len(list_filter(pairs, lambda pair: json_type(pair) = 'ARRAY')) = len(pairs)
) OVER (PARTITION BY payload_id)
"""

_PAIRS = f"""
SELECT * EXCLUDE (pair),
       CASE WHEN json_type(pair -> 0) IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(pair ->> 0 AS BIGINT) BETWEEN 0 AND 253402300799999
            THEN epoch_ms((pair ->> 0)::BIGINT)::TIMESTAMPTZ END AS ts,
       {decimal_sql("(pair ->> 1)")} AS amount
FROM (
    SELECT payload_id, asset, fetched_at, days_window, metric,
           unnest(pairs) AS pair, unnest(range(len(pairs))) AS point_index
    FROM ({_READABLE_SERIES})
)
"""

POINTS = f"SELECT * FROM ({_PAIRS}) WHERE ts IS NOT NULL"


def aligned_sql(points_query: str, keys: str = "asset") -> str:
    """Build SQL that pivots points into quotes, keeping the latest fetched point per key, timestamp and metric."""
    return f"""
SELECT {keys}, ts,
       max(amount) FILTER (metric = 'price') AS price,
       max(amount) FILTER (metric = 'market_cap') AS market_cap,
       max(amount) FILTER (metric = 'total_volume') AS total_volume
FROM (
    SELECT * FROM ({points_query})
    QUALIFY row_number() OVER (
        PARTITION BY {keys}, ts, metric ORDER BY fetched_at DESC, payload_id DESC, point_index DESC) = 1
)
GROUP BY ALL
"""


PARSE_PAYLOAD_POINTS_SQL = (
    f"SELECT payload_id, metric, point_index, asset, ts, amount FROM ({POINTS})"
)

VALIDATE_PAYLOADS_SQL = rf"""
SELECT payload_id, fetch_row.asset,
       CASE WHEN regexp_full_match(coalesce(any_value(payload), ''), '[ \t\r\n]*') THEN 'no_body'
            WHEN payload_id NOT IN (SELECT payload_id FROM ({_READABLE_SERIES})) THEN 'unreadable'
            WHEN count(ts) = 0 THEN 'no_points' ELSE 'ok' END AS status,
       count(ts) FILTER (metric = 'price') AS n_prices,
       count(ts) FILTER (metric = 'market_cap') AS n_market_caps,
       count(ts) FILTER (metric = 'total_volume') AS n_total_volumes,
       count(ts) FILTER (amount IS NULL) AS n_null_amounts,
       count(point_index) FILTER (ts IS NULL) AS n_skipped,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM market_payloads) fetch_row LEFT JOIN ({_PAIRS}) USING (payload_id)
GROUP BY payload_id, fetch_row.asset
"""

ALIGN_PAYLOAD_QUOTES_SQL = aligned_sql(POINTS)

PAYLOAD_REVISIONS_SQL = f"""
SELECT asset, ts, metric, count(*) AS n_reports, count(DISTINCT amount) AS n_amounts,
       first(amount ORDER BY fetched_at, payload_id, point_index) AS first_amount,
       last(amount ORDER BY fetched_at, payload_id, point_index) AS last_amount,
       max(fetched_at) AS last_fetched_at,
       last_amount / nullif(first_amount, 0) - 1 AS relative_change
FROM ({POINTS}) WHERE amount IS NOT NULL
GROUP BY asset, ts, metric HAVING n_amounts > 1
"""
