"""Wall-clock date and time helpers, independent of the session time zone.

Spark's `date_trunc`, `timestampdiff` and `to_timestamp` are avoided because they convert
`timestamp_ntz` values through the session time zone, shifting them around DST transitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, substring, trim, trunc, when

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MICROSECOND = timedelta(microseconds=1)

# A date and time such as 2023-10-29 02:00:00, optionally followed by an offset such as +01:00.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?\z"
_WALL_CLOCK_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_timestamp(time_text: Column) -> Column:
    """Parse a string as `timestamp_ntz`, ignoring any UTC offset. Return null if it is invalid."""
    trimmed = trim(time_text)
    return when(
        trimmed.rlike(_TIMESTAMP_PATTERN),
        substring(trimmed, 1, _WALL_CLOCK_LENGTH).try_cast("timestamp_ntz"),
    )


def parse_offset_minutes(time_text: Column) -> Column:
    """Return a valid timestamp string's signed UTC offset in minutes, or null if it has none."""
    offset = substring(trim(time_text), _WALL_CLOCK_LENGTH + 1, len("+HH:MM"))
    hours, minutes = (substring(offset, start, 2).try_cast("int") for start in (2, 5))
    return when(offset.startswith("-"), -1).otherwise(1) * (hours * 60 + minutes)


def day_of(time: Column) -> Column:
    return time.cast("date")


def week_of(time: Column) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return trunc(day_of(time), "week")


def month_of(time: Column) -> Column:
    return trunc(day_of(time), "month")


def midnight_of(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def seconds_in(interval: Column) -> Column:
    """Return an interval's exact length in seconds as a decimal."""
    return interval.cast("decimal(18, 6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_in(end - start).cast("double") / HOUR.total_seconds()


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    return (seconds_in(time - expr(_EPOCH)) * 1_000_000).cast("long")


def floor_to_hour(time: Column) -> Column:
    return midnight_of(day_of(time)) + hour(time) * lit(HOUR)
