"""Local time (UTC+9) helpers. Arithmetic on epoch microseconds keeps results independent of the session time zone."""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
)

from placeflow.functions.values import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

LOCAL_OFFSET = 9 * HOUR
LOCAL_ZONE = timezone(timedelta(microseconds=LOCAL_OFFSET))
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_local(dt: datetime) -> datetime:
    """Convert a datetime to local time. Naive datetimes are treated as UTC."""
    return (dt if dt.tzinfo else dt.replace(tzinfo=UTC)).astimezone(LOCAL_ZONE)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a datetime to epoch microseconds, or a timedelta to microseconds."""
    delta = to_local(value) - EPOCH if isinstance(value, datetime) else value
    return delta // timedelta(microseconds=1)


def from_micros(value: int) -> datetime:
    return EPOCH + timedelta(microseconds=value)


def timestamp_lit(dt: datetime) -> Column:
    return timestamp_micros(lit(to_micros(dt)))


def local_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp) + LOCAL_OFFSET, DAY).cast("int")
    )


def time_of_day(timestamp: Column | str) -> Column:
    """Return microseconds since local midnight."""
    return pmod(unix_micros(timestamp) + LOCAL_OFFSET, lit(DAY))


def local_hour(timestamp: Column | str) -> Column:
    return (time_of_day(timestamp) / HOUR).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(floor_div(unix_micros(timestamp), HOUR) * HOUR)


def local_monday(timestamp: Column | str) -> Column:
    day = local_day(timestamp)
    return date_sub(day, weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def format_local(timestamp: Column | str) -> Column:
    """Format a timestamp as local 'yyyy-MM-dd HH:mm:ss' for display, or '-' if it is null."""
    return coalesce(_format_to_seconds(unix_micros(timestamp) + LOCAL_OFFSET), lit("-"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as UTC 'yyyy-MM-dd HH:mm:ss.SSSSSS', the format used in keys."""
    micros = unix_micros(timestamp)
    return concat(
        _format_to_seconds(micros),
        lit("."),
        lpad(pmod(micros, lit(SECOND)).cast("string"), 6, "0"),
    )


def _format_to_seconds(micros: Column) -> Column:
    return timestamp_add(
        "SECOND", floor_div(micros, SECOND), lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
