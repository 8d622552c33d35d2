"""UTC date and time functions that are independent of the session time zone.

Spark's built-in date functions use the session time zone, so a cluster setting could move events
between days and months and even change their keys. These functions use epoch microseconds instead.
They take the name of a timestamp column, which defaults to the event start time.
"""

import calendar
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    substring_index,
    trunc,
    unix_micros,
)

EVENT_TIME = "event_start_time"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def _floor_sql(column: str, interval: timedelta) -> str:
    return (
        f"(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(interval)}))"
    )


def bucket_index(interval: timedelta, column: str = EVENT_TIME) -> Column:
    """Return the index of the ``interval``-sized bucket containing the timestamp, counted from the epoch."""
    return expr(f"{_floor_sql(column, interval)} div {to_micros(interval)}")


def bucket_start(interval: timedelta, column: str = EVENT_TIME) -> Column:
    """Round the timestamp down to a multiple of ``interval``, such as the start of the hour."""
    return expr(f"timestamp_micros({_floor_sql(column, interval)})")


def date_of(column: str = EVENT_TIME) -> Column:
    return date_from_unix_date(bucket_index(DAY, column).cast("int"))


def month_start(column: str = EVENT_TIME) -> Column:
    """Return the first day of the timestamp's month, a cheaper grouping key than the month string."""
    return trunc(date_of(column), "month")


def month_text(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def month_of(column: str = EVENT_TIME) -> Column:
    """Return the timestamp's month as ``YYYY-MM``."""
    return month_text(date_of(column))


def to_timestamp_ntz(column: str = EVENT_TIME) -> Column:
    """Convert the timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros({column})"
    )


def shift_timestamp(column: str, offset: timedelta) -> Column:
    return expr(f"timestamp_micros(unix_micros({column}) + {to_micros(offset)})")


def micros_between(start: str | Column, end: str | Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal_sql(dt: datetime) -> str:
    """Return a SQL timestamp literal that is independent of the system and session time zones."""
    return f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)})"


def instant(dt: datetime) -> Column:
    return expr(timestamp_literal_sql(dt))


def months_before(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time of day and clamping the day to the end of the month."""
    dt = as_utc(dt)
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
