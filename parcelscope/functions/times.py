"""Expressions for timezone-naive timestamps, durations and date parts.

Nothing here depends on the session's time zone or locale.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column
from parcelscope.functions.numbers import from_hundredths

SECONDS_PER_DAY = 86_400

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss, with year 0001 or later.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse text as ``timestamp_ntz``; invalid input returns null instead of failing the job."""
    text = as_column(text).cast("string")
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def midnight(day: str) -> Column:
    """Return the start-of-day timestamp for a ``yyyy-MM-dd`` date."""
    if date.fromisoformat(day).isoformat() != day:
        raise ValueError(f"Write the day {day!r} as yyyy-MM-dd")
    return F.lit(day).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, preserving sort order."""
    return seconds_between(midnight("1970-01-01"), timestamp)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the difference in wall-clock seconds. ``timestamp_diff`` would apply session DST."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return elapsed days to two decimal places, rounded half away from zero with integer math."""
    seconds = seconds_between(start, end)
    seconds_per_hundredth = SECONDS_PER_DAY // 100
    rounding_offset = F.when(seconds < 0, -seconds_per_hundredth // 2).otherwise(
        seconds_per_hundredth // 2
    )
    return from_hundredths(
        F.call_function("div", seconds + rounding_offset, F.lit(seconds_per_hundredth))
    )


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return elapsed whole days, rounded towards negative infinity."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)


def weekday_number(day: ColumnLike) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def period_start(timestamp: ColumnLike, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``month``, ``quarter`` or ``year``."""
    return F.trunc(F.to_date(timestamp), period)


def year_label(day: ColumnLike) -> Column:
    """Format a year label such as ``2017``."""
    return F.lpad(F.year(day).cast("string"), 4, "0")


def month_label(day: ColumnLike) -> Column:
    """Format a year-month label such as ``2017-08``."""
    return F.concat(
        year_label(day), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0")
    )


def quarter_label(day: ColumnLike) -> Column:
    """Format a year-quarter label such as ``2018-T2``."""
    return F.concat(year_label(day), F.lit("-T"), F.quarter(day).cast("string"))


def month_number(day: ColumnLike) -> Column:
    """Return a year-month sort key such as 201708."""
    return F.year(day) * 100 + F.month(day)


def quarter_number(day: ColumnLike) -> Column:
    """Return a year-quarter sort key such as 20182."""
    return F.year(day) * 10 + F.quarter(day)
