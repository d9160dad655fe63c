"""DuckDB SQL reference implementations of the training set queries."""

from tickframe.queries.feature_table_sql import TRAINING_VIEW_SQL
from tickframe.schemas import LABEL, MODEL_INPUTS

SPLIT = f"""
SELECT *, row_number() OVER (ORDER BY ts, asset) - 1 AS row_index,
       CASE WHEN row_index < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split_name
FROM ({TRAINING_VIEW_SQL})
"""


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return f"""
SELECT asset, row_index, split_name, {LABEL}, unnest({list(columns)}) AS input_name,
       unnest([{", ".join(columns)}]) AS x
FROM ({SPLIT})
"""


def _pearson_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


CHRONOLOGICAL_SPLIT_SQL = f"SELECT asset, ts, row_index, split_name FROM ({SPLIT})"

PURGED_SPLIT_SUMMARY_SQL = f"""
SELECT asset, part AS split_name, count(*) AS n_rows, count(*) FILTER ({LABEL} = 1) AS n_up,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, split_name ORDER BY ts DESC) AS from_end,
           CASE WHEN split_name = 'train' AND from_end <= 24 THEN 'purged' ELSE split_name END AS part
    FROM ({SPLIT})
)
GROUP BY asset, part
"""

LABEL_CORRELATION_BY_ASSET_SQL = f"""
SELECT asset, input_name, count(*) AS n_rows, {_pearson_sql("x", LABEL)} AS correlation
FROM ({_unpivot_sql(MODEL_INPUTS)}) WHERE split_name = 'train' GROUP BY ALL
"""

CORRELATION_EXTREMES_SQL = f"""
WITH known AS (
    SELECT input_name, {_pearson_sql("x", LABEL)} AS correlation
    FROM ({_unpivot_sql(MODEL_INPUTS)}) WHERE split_name = 'train' GROUP BY ALL HAVING correlation IS NOT NULL
)
SELECT * FROM (
    SELECT 'highest' AS side, row_number() OVER (ORDER BY round(correlation, 9) DESC, input_name) AS place, *
    FROM known
    UNION ALL SELECT 'lowest', row_number() OVER (ORDER BY round(correlation, 9), input_name), * FROM known
) WHERE place <= 5
"""

FEATURE_CORRELATION_MATRIX_SQL = f"""
WITH train AS (
    SELECT row_index, input_name, x FROM ({_unpivot_sql((*MODEL_INPUTS, LABEL))}) WHERE split_name = 'train'
    UNION ALL SELECT -1, unnest({[*MODEL_INPUTS, LABEL]}), NULL
)
SELECT a.input_name AS name_a, b.input_name AS name_b, count(a.x) AS n_rows,
       {_pearson_sql("a.x", "b.x")} AS correlation
FROM train a JOIN train b ON a.row_index = b.row_index AND a.input_name < b.input_name
GROUP BY ALL
"""

TRAIN_TEST_DRIFT_SQL = f"""
WITH inputs AS ({_unpivot_sql(MODEL_INPUTS)})
SELECT input_name, train_mean, train_stddev, avg(x) AS test_mean,
       CASE WHEN low < high THEN (test_mean - train_mean) / train_stddev END AS mean_shift,
       count(*) FILTER (x < low OR x > high) AS n_outside
FROM (SELECT unnest({list(MODEL_INPUTS)}) AS input_name)
LEFT JOIN (
    SELECT input_name, avg(x) AS train_mean, stddev_samp(x) AS train_stddev, min(x) AS low, max(x) AS high
    FROM inputs WHERE split_name = 'train' GROUP BY ALL
) USING (input_name)
LEFT JOIN (FROM inputs WHERE split_name = 'test') USING (input_name)
GROUP BY input_name, train_mean, train_stddev, low, high
"""
