"""DuckDB SQL reference implementations of the feature queries."""

from tickframe.queries.quotes_sql import HOURLY_QUOTES, QUOTES
from tickframe.schemas import FEATURE_COLUMNS, MODEL_INPUTS

COLUMNS = ", ".join(FEATURE_COLUMNS)
HAS_ALL_INPUTS = " AND ".join(f"isfinite({name})" for name in MODEL_INPUTS)


def features_sql(quotes: str, key: str = "asset") -> str:
    """Build SQL that computes all model inputs and the label for each quote without dropping any rows."""
    window = f"WINDOW w AS (PARTITION BY {key} ORDER BY ts)"

    def pct_change(column: str, periods: int) -> str:
        return f"{column} / nullif(lag({column}, {periods}) OVER w, 0) - 1"

    def rolling_agg(aggregate: str, column: str, window_size: int) -> str:
        frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
        return f"CASE WHEN count({column}) {frame} = {window_size} THEN {aggregate}({column}) {frame} END"

    lag_specs = (name.partition("_lag") for name in MODEL_INPUTS if "_lag" in name)
    return f"""
WITH filled AS (
    SELECT *, last_value(price IGNORE NULLS) OVER w AS known_price,
           last_value(market_cap IGNORE NULLS) OVER w AS known_cap,
           last_value(total_volume IGNORE NULLS) OVER w AS known_volume
    FROM ({quotes}) {window}
), changed AS (
    SELECT *, hour(ts) AS hour_of_day, isodow(ts) - 1 AS day_of_week, (isodow(ts) > 5)::INT AS is_weekend,
           {", ".join(f"{pct_change('known_price', k)} AS ret_{k}h" for k in (1, 6, 12, 24))},
           {", ".join(f"{pct_change('known_volume', k)} AS volume_change_{k}h" for k in (1, 6, 24))},
           {pct_change("known_cap", 24)} AS mcap_change_24h,
           {", ".join(f"{rolling_agg('avg', 'price', k)} AS ma_{k}h" for k in (6, 12, 24))},
           lead(ts, 24) OVER w AS label_ts, (lead(price, 24) OVER w > price)::INT AS label_up_24h
    FROM filled {window}
), spread AS (
    SELECT *, ma_6h - ma_24h AS ma_diff_6_24,
           {", ".join(f"{rolling_agg('stddev_samp', 'ret_1h', k)} AS volatility_{k}h" for k in (6, 12, 24))}
    FROM changed {window}
)
SELECT *, {", ".join(f"lag({name}, {k}) OVER w AS {name}_lag{k}" for name, _, k in lag_specs)}
FROM spread {window}
"""


def matured_sql(quotes: str, key: str = "asset") -> str:
    """Build SQL that selects complete feature rows at least 24 hours older than the latest one per ``key``."""
    return f"""
SELECT * FROM ({features_sql(quotes, key)}) WHERE {HAS_ALL_INPUTS}
QUALIFY ts <= max(ts) OVER (PARTITION BY {key}) - INTERVAL 24 HOURS
"""


def storable_sql(quotes: str) -> str:
    """Build SQL that selects matured feature rows with a non-null label."""
    return (
        f"SELECT {COLUMNS} FROM ({matured_sql(quotes)}) WHERE label_up_24h IS NOT NULL"
    )


_QUOTE_FEATURES = features_sql(QUOTES)

BUILD_FEATURES_SQL = (
    f"SELECT {COLUMNS} FROM ({features_sql(HOURLY_QUOTES)}) WHERE {HAS_ALL_INPUTS}"
)

CALENDAR_FEATURES_SQL = f"""
SELECT asset, ts, ts::DATE AS utc_date, hour_of_day, day_of_week, is_weekend FROM ({_QUOTE_FEATURES})
"""

FORWARD_FILL_QUOTES_SQL = f"""
SELECT asset, ts, known_price AS price, known_cap AS market_cap, known_volume AS total_volume,
       list_count([known_price, known_cap, known_volume])
       - list_count([q.price, q.market_cap, q.total_volume]) AS n_filled
FROM ({_QUOTE_FEATURES}) q
"""

PRICE_RETURNS_SQL = f"SELECT asset, ts, price, ret_1h, ret_6h, ret_12h, ret_24h FROM ({_QUOTE_FEATURES})"

MARKET_CHANGES_SQL = f"""
SELECT asset, ts, volume_change_1h, volume_change_6h, volume_change_24h, mcap_change_24h FROM ({_QUOTE_FEATURES})
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT asset, ts, ret_1h, volatility_6h, volatility_12h, volatility_24h FROM ({_QUOTE_FEATURES})
"""

MOVING_AVERAGE_SPREAD_SQL = (
    f"SELECT asset, ts, ma_6h, ma_12h, ma_24h, ma_diff_6_24 FROM ({_QUOTE_FEATURES})"
)

LAGGED_FEATURES_SQL = f"SELECT asset, ts, COLUMNS('_lag') FROM ({_QUOTE_FEATURES})"

DIRECTION_LABELS_SQL = f"""
SELECT asset, ts, label_ts, label_up_24h, coalesce(label_up_24h, 0) AS label_or_zero FROM ({_QUOTE_FEATURES})
"""

FEATURE_STAGE_COUNTS_SQL = f"""
SELECT asset, stage_name, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT DISTINCT asset, unnest(['quotes', 'hourly', 'engineered', 'matured', 'labelled']) AS stage_name
    FROM ({QUOTES})
) LEFT JOIN (
    SELECT asset, 'quotes' AS stage_name, ts FROM ({QUOTES})
    UNION ALL SELECT asset, 'hourly', ts FROM ({HOURLY_QUOTES})
    UNION ALL SELECT asset, 'engineered', ts FROM ({BUILD_FEATURES_SQL})
    UNION ALL SELECT asset, 'matured', ts FROM ({matured_sql(HOURLY_QUOTES)})
    UNION ALL SELECT asset, 'labelled', ts FROM ({storable_sql(HOURLY_QUOTES)})
) USING (asset, stage_name)
GROUP BY ALL
"""

LABEL_TRUTH_AGREEMENT_SQL = f"""
WITH hours AS MATERIALIZED ({features_sql(HOURLY_QUOTES)})
SELECT asset, count(*) AS n_hours, count(by_row + by_clock) AS n_both,
       count(by_row) - n_both AS n_row_only, count(by_clock) - n_both AS n_clock_only,
       count(by_row + by_clock) FILTER (is_stretched) AS n_stretched,
       count(*) FILTER (by_row != by_clock) AS n_disagree
FROM (
    SELECT d.asset, d.label_up_24h AS by_row, (d1.price > d.price)::INT AS by_clock,
           d.label_ts != d1.ts AS is_stretched
    FROM hours d LEFT JOIN hours d1 ON d1.asset = d.asset AND d1.hour_ts = d.hour_ts + INTERVAL 24 HOURS
)
GROUP BY asset
"""

LABEL_BALANCE_BY_HORIZON_SQL = f"""
SELECT asset, horizon, count(later - price) AS n_known, count(*) FILTER (later > price) AS n_up,
       count(*) FILTER (later = price) AS n_tie, n_up / nullif(n_known, 0) AS up_share
FROM (
    SELECT *, lead(price, horizon) OVER (PARTITION BY asset, horizon ORDER BY ts) AS later
    FROM (SELECT *, unnest([1, 6, 12, 24]) AS horizon FROM ({HOURLY_QUOTES}))
)
GROUP BY asset, horizon
"""
