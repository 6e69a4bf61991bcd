"""Timestamp expressions that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted ISO-8601 formats: date only, or date and time with an optional time zone.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the bucket of size `width` containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by `time_bucket_index`."""
    return F.timestamp_micros(bucket_index * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its bucket of size `width`."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp` as elapsed time, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO-8601 in UTC, truncated to seconds, e.g. 2025-04-20T09:30:00Z."""
    time_parts = [
        F.lpad(
            F.pmod(time_bucket_index(timestamp, unit), F.lit(modulus)).cast("string"),
            2,
            "0",
        )
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    ]
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *time_parts),
        F.lit("Z"),
    )


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 `text`, or return null if invalid. Zone defaults to UTC and time to midnight.

    A plain cast would also accept year-only and time-only strings, using today's date for the latter.
    """
    text_with_zone = (
        F.when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp_ltz")
