"""Date and time functions for wall-clock values.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff``
convert such values through the session time zone, which shifts times in a daylight saving gap.
These functions avoid that conversion, so results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_date,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    make_dt_interval,
    pmod,
    rint,
    sequence,
    unix_date,
    weekday,
)

from shelfclock.functions.labels import first_matching_label
from shelfclock.functions.numeric import floor_divide

HOURS_PER_DAY = 24

# The hours that make up each part of the trading day.
DAY_PARTS = {
    "peak": (12, 13, 18, 19, 20, 21),
    "regular": (8, 9, 10, 11, 14, 15, 16, 17, 22),
    "night": (0, 1, 2, 3, 4, 5),
    "quiet": (6, 7, 23),
}


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Return a date literal that is typed even when null and bypasses Java's Julian calendar."""
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(day: Column, days: Iterable[date]) -> Column:
    """Return whether ``day`` is one of the given dates."""
    return day.isin([date_literal(value) for value in days])


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def seconds_to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes, via whole microseconds to avoid double rounding."""
    return rint(seconds.cast("double") * 1e6) / 60e6


def add_minutes(time: Column, minutes: Column) -> Column:
    """Add whole or fractional minutes to a timestamp."""
    return time + make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))


def add_days(day: Column, days: Column) -> Column:
    """Add days to a date. ``days`` may have any integer type."""
    return date_add(day, days.cast("int"))


def timestamp_at(day: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Build a timestamp from a date, an hour and a minute."""
    return add_minutes(day.cast("timestamp_ntz"), hour * 60 + minute)


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Return wall-clock hours since the Unix epoch, which stay consecutive across midnight."""
    return unix_date(day).cast("long") * HOURS_PER_DAY + hour


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    day = date_from_unix_date(floor_divide(epoch_hour, HOURS_PER_DAY).cast("int"))
    return timestamp_at(day, pmod(epoch_hour, lit(HOURS_PER_DAY)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def day_part(time: Column) -> Column:
    """Return the ``DAY_PARTS`` label for a timestamp."""
    return first_matching_label(
        {part: F.hour(time).isin(*hours) for part, hours in DAY_PARTS.items()}
    )


def date_range(end: Column | None = None, days: Column | int = 90) -> Column:
    """Return an array of dates from ``end - days`` to ``end`` (default: today), inclusive."""
    end = current_date() if end is None else end
    return sequence(date_sub(end, days), end)
