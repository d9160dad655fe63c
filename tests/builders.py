"""Builders for small test inputs. All assets, prices and payloads are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.schemas import CALENDAR_INPUTS, LABEL, MODEL_INPUTS

# A Friday, two days before a daylight saving transition in the session time zone.
START = datetime(2024, 3, 8, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def hours_since_start(df: DataFrame, column: str = "ts") -> list[float]:
    """Return a timestamp column as hours since ``START``, in ascending order."""
    return sorted(
        (row[column] - START) / timedelta(hours=1)
        for row in collect_records(df.select(column))
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def append_parquet_file(
    directory: Path, rows: Iterable[Mapping], schema: StructType
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(directory.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), directory / file_name
    )
    return str(directory)


def data_files(table_dir: Path | str) -> set[Path]:
    """Return the Parquet files under a table's date partitions, excluding staged files."""
    files = Path(table_dir).rglob("*.parquet")
    return {
        file
        for file in files
        if "utc_date=" in str(file) and "_staged" not in file.parts
    }


def ramp(n_hours: int, asset: str = "ramp") -> list[dict]:
    """Generate hourly ticks whose price and volume increase by 1 each hour."""
    return [
        {
            "seq": i,
            "asset": asset,
            "ts": at(i),
            "price": 100.0 + i,
            "market_cap": 1e5 + i,
            "total_volume": 10.0 + i,
        }
        for i in range(n_hours)
    ]


def generate_dirty_ticks(
    n_ticks: Mapping[str, int], seed: int = 1, odd_share: float = 0.01
) -> list[dict]:
    """Generate random walks with gaps, sub-hourly ticks, null and invalid values, duplicates and corrections."""
    rng, ticks = random.Random(seed), []
    for asset, count in n_ticks.items():
        hour, price = 0.0, 50.0
        for _ in range(count):
            hour += rng.choices([1.0, 0.25, 3.0, 60.0], [90, 7, 2.5, 0.5])[0]
            price *= math.exp(rng.gauss(0, 0.01))
            values = {
                "price": price,
                "market_cap": price * 1e6,
                "total_volume": rng.uniform(1, 1e4),
            }
            for name in values:
                if rng.random() < odd_share:
                    values[name] = rng.choice(
                        [None, None, math.nan, math.inf, 0.0, -1.0]
                    )
            ticks.append({"seq": len(ticks), "asset": asset, "ts": at(hour), **values})
            if rng.random() < 0.03:
                ticks.append(ticks[-1])
            if rng.random() < 0.03:
                ticks.append({**ticks[-1], "seq": len(ticks), "price": price * 1.01})
    return [*ticks, {**ticks[0], "seq": len(ticks), "ts": None}]


def payload(payload_id: int, ticks: Sequence[Mapping], days_window: int = 5) -> dict:
    """Build a raw payload record containing the ticks, with ``fetched_at`` set to the last tick's timestamp."""
    series = {
        f"{name}s": [[int(tick["ts"].timestamp() * 1000), tick[name]] for tick in ticks]
        for name in ("price", "market_cap", "total_volume")
    }
    return {
        "payload_id": payload_id,
        "asset": ticks[0]["asset"],
        "fetched_at": ticks[-1]["ts"],
        "days_window": days_window,
        "payload": json.dumps(series),
    }


def random_features(
    n_rows: Mapping[str, int], seed: int = 1, signal: float = 2.0
) -> list[dict]:
    """Generate random hourly feature rows in which only ``ret_6h`` is predictive of the label."""
    rng, rows = random.Random(seed), []
    for asset, count in n_rows.items():
        for i in range(count):
            row = {
                name: rng.randrange(2) if name in CALENDAR_INPUTS else rng.gauss(0, 1)
                for name in MODEL_INPUTS
            }
            label = int(rng.random() < 1 / (1 + math.exp(-signal * row["ret_6h"])))
            rows.append({"asset": asset, "ts": at(i), **row, LABEL: label})
    return rows


def to_feature_matrix(
    rows: Sequence[Mapping], feature_names: Sequence[str] = MODEL_INPUTS
) -> np.ndarray:
    """Convert rows to a model input matrix of shape ``(n_features, n_rows)``."""
    return np.array([[row[name] for row in rows] for name in feature_names], float)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair. Return ``None`` if either class is missing."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )
