"""Take WARC records (ISO 28500) apart with built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEAD_END = "\r\n\r\n"
_HEADER_LINE = r"\n([^:\s]+):[ \t]*([^\r\n]*)"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)\z"


def parse_records(rows: DataFrame, column: str = "record") -> DataFrame:
    """The fields of the one uncompressed WARC record that each row holds in a binary ``column``.

    ``status``, ``headers`` (in order, with repeats) and ``payload`` are those of the HTTP message in the record. The
    payload keeps its bytes and any transfer coding. ``is_complete`` is false if the record says that it was truncated,
    is shorter than its ``Content-Length``, or ends within the HTTP headers. Whatever is missing or can't be read is
    null, so every row gives a row.
    """
    record, block = F.col("record"), F.col("block")

    def field(name: str) -> Column:
        return header_value(F.col("fields"), name)

    def unbracketed(name: str) -> Column:
        return F.regexp_replace(field(name), r"\A<(.*)>\z", "$1")

    return (
        rows.select(F.col(column).cast("binary").alias("record"))
        .withColumn("head", _extract_head(record))
        .withColumn("fields", _parse_headers(F.col("head")))
        .withColumn("length", field("Content-Length").try_cast("int"))
        .withColumn(
            "block",
            _extract_body(
                record, F.col("head"), F.coalesce("length", F.length(record))
            ),
        )
        .withColumn("http_head", _extract_head(block))
        .select(
            unbracketed("WARC-Record-ID").alias("record_id"),
            F.lower(field("WARC-Type")).alias("record_type"),
            unbracketed("WARC-Target-URI").alias("url"),
            F.regexp_extract(field("WARC-Date"), _TIMESTAMP_PATTERN, 0)
            .try_cast("timestamp")
            .alias("fetched_at"),
            unbracketed("WARC-Profile").alias("profile"),
            unbracketed("WARC-Refers-To").alias("refers_to"),
            field("WARC-Payload-Digest").alias("payload_digest"),
            F.coalesce(
                field("WARC-Truncated").isNull()
                & (F.length(block) == F.col("length"))
                & (F.octet_length("http_head") < F.col("length")),
                F.lit(False),
            ).alias("is_complete"),
            F.regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})\b", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(F.col("http_head")).alias("headers"),
            _extract_body(block, F.col("http_head"), F.length(block)).alias("payload"),
        )
    )


def header_value(headers: Column, name: str) -> Column:
    """The first value of a header, whose name may be in any case; null if it is absent or empty."""
    value = F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name.lower()), 0
    )["value"]
    return F.nullif(value, F.lit(""))


def _extract_head(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _HEAD_END, 1)


def _extract_body(message: Column, head: Column, n_bytes: Column) -> Column:
    return F.substring(message, F.octet_length(head) + len(_HEAD_END) + 1, n_bytes)


def _parse_headers(head: Column) -> Column:
    """The ``name`` and ``value`` of each line after the first, with continuation lines joined."""
    unfolded = F.regexp_replace(head, r"\r?\n[ \t]+", " ")
    names, values = (
        F.regexp_extract_all(unfolded, F.lit(_HEADER_LINE), group) for group in (1, 2)
    )
    return F.zip_with(
        names,
        values,
        lambda name, value: F.struct(
            name.alias("name"), F.rtrim(value, F.lit(" \t")).alias("value")
        ),
    )
