"""Column names and declared schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


KEY_COLUMNS = ("asset", "ts")
MODEL_KEY = ("model_name", "model_version")
LABEL = "label_up_24h"
QUOTE_VALUE_COLUMNS = ("price", "market_cap", "total_volume")
CALENDAR_INPUTS = ("hour_of_day", "day_of_week", "is_weekend")

# The model inputs, in the column order of the feature table.
MODEL_INPUTS = (
    *QUOTE_VALUE_COLUMNS,
    *CALENDAR_INPUTS,
    "ret_1h",
    "ret_6h",
    "ret_12h",
    "ret_24h",
    "volatility_6h",
    "volatility_12h",
    "volatility_24h",
    "ma_6h",
    "ma_12h",
    "ma_24h",
    "ma_diff_6_24",
    "volume_change_6h",
    "volume_change_24h",
    "mcap_change_24h",
    "ret_1h_lag1",
    "ret_1h_lag3",
    "ret_1h_lag6",
    "ret_6h_lag1",
    "ret_6h_lag3",
    "volume_change_1h",
    "volume_change_1h_lag1",
    "volume_change_1h_lag3",
    "volume_change_1h_lag6",
    "volatility_6h_lag1",
    "volatility_6h_lag3",
    "ma_diff_6_24_lag1",
    "ma_diff_6_24_lag3",
)
FEATURE_COLUMNS = (*KEY_COLUMNS, *MODEL_INPUTS, LABEL)

_VALUE_TYPES = dict.fromkeys(QUOTE_VALUE_COLUMNS, DOUBLE)
_INPUT_TYPES = {
    name: INT if name in CALENDAR_INPUTS else DOUBLE for name in MODEL_INPUTS
}

PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG, asset=STRING, fetched_at=TIMESTAMP, days_window=INT, payload=STRING
)

TICKS_SCHEMA = build_schema(seq=LONG, asset=STRING, ts=TIMESTAMP, **_VALUE_TYPES)

LANDED_TICKS_SCHEMA = StructType([*TICKS_SCHEMA, StructField("landed_at", TIMESTAMP)])

HOURLY_QUOTES_SCHEMA = build_schema(
    asset=STRING, hour_ts=TIMESTAMP, ts=TIMESTAMP, seq=LONG, **_VALUE_TYPES
)

FEATURES_SCHEMA = build_schema(
    asset=STRING, ts=TIMESTAMP, **_INPUT_TYPES, label_up_24h=INT
)

WATERMARKS_SCHEMA = build_schema(asset=STRING, mark_ts=TIMESTAMP, n_stored=LONG)

# Upstream writers of feature batches encode is_weekend and the label as 64-bit integers.
FEATURE_BATCHES_SCHEMA = build_schema(
    row_id=LONG,
    batch_id=LONG,
    asset=STRING,
    ts=TIMESTAMP,
    **(_INPUT_TYPES | {"is_weekend": LONG}),
    label_up_24h=LONG,
)

PREDICTION_LOG_SCHEMA = build_schema(
    prediction_id=LONG,
    asset=STRING,
    ts=TIMESTAMP,
    model_version=LONG,
    y_proba_up=DOUBLE,
    price_d=DOUBLE,
    price_d1=DOUBLE,
    scored_at=TIMESTAMP,
)

FORECASTS_SCHEMA = build_schema(
    asset=STRING,
    ts=TIMESTAMP,
    price=DOUBLE,
    model_name=STRING,
    model_version=LONG,
    y_proba_up=DOUBLE,
    y_pred=INT,
    is_current=BOOLEAN,
)

MODEL_VERSIONS_SCHEMA = build_schema(
    model_version=LONG,
    model_name=STRING,
    feature_names=ArrayType(STRING),
    base_margin=DOUBLE,
    registered_at=TIMESTAMP,
)

TREE_NODES_SCHEMA = build_schema(
    node_id=LONG,
    tree_index=INT,
    node_depth=INT,
    feature_index=INT,
    threshold=DOUBLE,
    left_id=LONG,
    right_id=LONG,
    gain=DOUBLE,
    leaf_value=DOUBLE,
)

MODEL_NODES_SCHEMA = StructType(
    [StructField("model_version", LONG), *TREE_NODES_SCHEMA]
)
