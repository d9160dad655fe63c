"""Parse quote exports, whose fields are all strings in mixed formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import parse_epoch_ms, parse_number, parse_timestamp
from tickframe.schemas import QUOTE_VALUE_COLUMNS


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Parse each export line into a typed quote. Malformed fields become null; only duplicate rows are dropped.

    Timestamps are 13-digit epoch milliseconds or ISO-like strings, and default to UTC if no time zone is given.
    ``has_key`` is true when both the asset and the timestamp are non-null.
    """
    ts_text = F.trim("ts_text")
    parsed = lines.select(
        "line_id",
        "asset",
        F.coalesce(
            parse_epoch_ms(ts_text, digits="[0-9]{13}"), parse_timestamp(ts_text)
        ).alias("ts"),
        *(
            parse_number(F.trim(f"{name}_text")).alias(name)
            for name in QUOTE_VALUE_COLUMNS
        ),
    )
    return parsed.distinct().withColumn(
        "has_key", F.isnotnull("asset") & F.isnotnull("ts")
    )
