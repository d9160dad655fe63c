"""UTC date and time arithmetic.

Spark's ``hour``, ``to_date``, ``date_trunc`` and interval addition all depend on the session time
zone, so these helpers use epoch time instead.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, HOUR_SECONDS))


def add_hours(ts: Column | str, hours: float) -> Column:
    """Add elapsed hours to a timestamp. ``hours`` may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + int(hours * HOUR_MICROS))


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def in_range(ts: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= ts < end``. A bound of ``None`` leaves that side unbounded."""
    after_start = F.col(ts) >= as_utc(start) if start else F.lit(True)
    return after_start & (F.col(ts) < as_utc(end)) if end else after_start


def collect_timestamp_aggregates(
    df: DataFrame, *aggregates: Column
) -> list[datetime | None]:
    """Compute timestamp aggregates and collect them as UTC datetimes."""
    timestamps = (column[0].as_py() for column in df.agg(*aggregates).toArrow().columns)
    return [dt and as_utc(dt) for dt in timestamps]
