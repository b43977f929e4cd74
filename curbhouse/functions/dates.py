"""Date and time-of-day expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    hour,
    lit,
    lpad,
    month,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400

# HH:mm:ss from 00:00:00 to 23:59:59, with no leading or trailing characters.
TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_time_of_day(text: Column) -> Column:
    """Check whether ``text`` is a valid time of day. Return false for null."""
    return text.isNotNull() & text.rlike(TIME_OF_DAY_PATTERN)


def hour_of_day(time_col: Column) -> Column:
    """Extract the hour from a valid HH:mm:ss string."""
    return time_col.substr(1, 2).try_cast("int")


def clock_seconds(date_col: Column, time_col: Column) -> Column:
    """Convert a date and a valid time of day to wall-clock seconds since 1970-01-01."""
    minutes, seconds = (time_col.substr(start, 2).try_cast("int") for start in (4, 7))
    midnight_seconds = unix_date(date_col).cast("long") * SECONDS_PER_DAY
    return midnight_seconds + hour_of_day(time_col) * 3600 + minutes * 60 + seconds


def clock_timestamp(seconds: Column) -> Column:
    """Convert the output of :func:`clock_seconds` to a timestamp without time zone."""
    return timestamp_add("SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz"))


def time_of_day_text(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    parts = (floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1
