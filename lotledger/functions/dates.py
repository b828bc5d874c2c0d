"""Date predicates and wall-clock time helpers, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, hour, minute, month, second, window


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in a calendar year, using a range predicate for data skipping."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def trailing_year(as_of: datetime) -> tuple[date, date]:
    """Return the first and last dates whose midnight falls in the 12 months ending at ``as_of``.

    The date exactly one year earlier is therefore included only when ``as_of`` is at midnight.
    """
    end = as_of.date()
    is_leap_day = (end.month, end.day) == (2, 29)
    start = date(end.year - 1, end.month, 28 if is_leap_day else end.day)
    return (start if as_of.time() == time.min else start + timedelta(days=1)), end


def time_of_day(timestamp: Column | str) -> Column:
    """Format a wall-clock timestamp as ``HH:mm:ss``, avoiding ``date_format``'s DST shifts."""
    return format_string(
        "%02d:%02d:%02d", hour(timestamp), minute(timestamp), second(timestamp)
    )


def time_bucket_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window of length ``minutes`` containing the timestamp."""
    return window(timestamp, f"{minutes} minutes").start


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + month(date_col) - 1
