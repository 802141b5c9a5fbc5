"""Timestamp parsing and UTC date arithmetic. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    substring,
    timestamp_micros,
    trim,
    unix_micros,
    weekday,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# UTC offsets range from -18 to +18 hours, so local dates for the same instant can differ by up to two days.
LOCAL_DATE_OFFSETS = range(-2, 3)

# The supported subset of ISO 8601. A plain cast would also accept "2026", "12:30" or named time zones.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, like timestamp strings without an offset."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def parse_iso_timestamp(timestamp_str: Column | str) -> Column:
    """Parse an ISO 8601 string, returning null if invalid. The offset defaults to UTC and the time to midnight."""
    text = trim(timestamp_str)
    with_offset = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_local_date(timestamp_str: Column | str) -> Column:
    """Extract the local date from a valid timestamp string. It may differ from the UTC date."""
    return substring(trim(timestamp_str), 1, 10).try_cast("date")


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to the timestamp, rounded down; negative before 1970."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period numbered by `period_number`."""
    return timestamp_micros(period_index.cast("long") * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)
