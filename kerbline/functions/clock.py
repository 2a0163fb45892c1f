"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Spark's watermark starts at the epoch and would drop any event at or before it. Streams therefore
# set the watermark on this column, which is shifted forward far enough to cover any calendar date.
STREAM_TIME_COLUMN = "_stream_time"
STREAM_TIME_OFFSET = timedelta(days=10_000 * 366)

# 1970-01-01 was a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def to_stream_time(timestamp: Column | str) -> Column:
    return shift_timestamp(timestamp, STREAM_TIME_OFFSET)


def resolve_window_time_column(
    df: DataFrame, time_column: str
) -> tuple[str, timedelta]:
    """Return the column to build time windows on and its offset from ``time_column``."""
    return (
        (STREAM_TIME_COLUMN, STREAM_TIME_OFFSET)
        if STREAM_TIME_COLUMN in df.columns
        else (time_column, timedelta())
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned time bucket of length ``duration``."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def time_bucket_start(bucket_index: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(bucket_index * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(slot(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC, where Monday is 1 and Sunday is 7."""
    return (F.pmod(slot(timestamp, DAY) + _EPOCH_DAYS_AFTER_MONDAY, F.lit(7)) + 1).cast(
        "int"
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week in UTC."""
    return F.date_sub(utc_date(timestamp), utc_weekday(timestamp) - 1)
