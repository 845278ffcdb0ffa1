"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestampdiff` and `unix_*` functions convert through the session time zone and
shift timestamps that fall into its daylight-saving gaps. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
TICK = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
HOURS_PER_WEEK = 168


def time_literal(moment: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def second_number(timestamp: Column | str) -> Column:
    """Return whole seconds since 0001-01-01. The result is never negative, so integer division rounds down."""
    return (_column(timestamp) - time_literal(datetime.min)).cast("long")


def hour_number(timestamp: Column | str) -> Column:
    """Return whole hours since 0001-01-01. Unlike TIMESTAMP_NTZ, this supports Parquet predicate pushdown."""
    return F.call_function("div", second_number(timestamp), F.lit(HOUR // SECOND))


def second_number_to_timestamp(seconds: Column) -> Column:
    """Convert a `second_number` back to a timestamp."""
    return time_literal(datetime.min) + seconds.cast("interval second")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval`, which must divide a day evenly."""
    return second_number_to_timestamp(
        F.call_function("div", second_number(timestamp), F.lit(interval // SECOND))
        * (interval // SECOND)
    )


def start_of_millisecond(timestamp: Column | str) -> Column:
    return F.timestamp_add(
        "MILLISECOND",
        units_between(time_literal(EPOCH), timestamp, MILLISECOND),
        time_literal(EPOCH),
    )


def start_of_hour(timestamp: Column | str) -> Column:
    return floor_time(timestamp, HOUR)


def day_of(timestamp: Column | str) -> Column:
    return _column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(timestamp) * 24 + F.hour(timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, as an exact decimal."""
    return (_column(end) - _column(start)).cast("decimal(18,6)")


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return `end - start` in whole units, rounded down. `unit` must be at most one second."""
    return F.floor(seconds_between(start, end) * (SECOND // unit)).cast("long")


def _column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
