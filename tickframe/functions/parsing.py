"""Strict string parsers that return null for invalid input instead of failing the job.

Spark's built-in casts also accept values such as ``1.5f``, ``Infinity`` and ``today``, so input is
validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.numbers import finite_or_null

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Timestamp patterns, from strictest to most permissive.
PLAIN_TIME = rf"{_DATE} {_TIME}(?:\.[0-9]{{1,6}})?"
ZONED_TIME = rf"{_DATE}[ T]{_TIME}(?:\.[0-9]{{1,6}})?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
ISO_TIME = (
    rf"{_DATE}[ T]{_TIME}(?:\.[0-9]{{1,9}})?(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)?"
)

_TIMEZONE_SUFFIX = r":.*(?:Z|[+-][0-9:]+)\z"
_MAX_EPOCH_MS = 253_402_300_799_999  # Last millisecond of the year 9999


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional sign, decimal point and exponent."""
    return F.when(matches(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date."""
    return F.when(matches(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column, pattern: str = ZONED_TIME) -> Column:
    """Parse a timestamp using one of the patterns above, assuming UTC if it has no time zone."""
    text_with_tz = F.when(text.rlike(_TIMEZONE_SUFFIX), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(matches(text, pattern), text_with_tz.try_cast("timestamp"))


def parse_epoch_ms(text: Column, digits: str = "[0-9]{1,15}") -> Column:
    """Parse Unix epoch milliseconds into a timestamp."""
    millis = text.try_cast("bigint")
    return F.when(
        matches(text, digits) & (millis <= _MAX_EPOCH_MS), F.timestamp_millis(millis)
    )
