"""Calendar and time-of-day column expressions.

All functions take and return Spark ``Column`` objects built from built-in
expressions, so they stay inside whole-stage code generation.  They behave
the same in any session time zone: sale dates are ``DATE`` values and times
of day are the text the tills export.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.util import as_col

# A valid time of day: H:MM:SS or HH:MM:SS, hour 0-23, minute and second 0-59,
# nothing before or after (\z is the very end of the text, so a trailing line
# break does not pass).  Character classes are spelled out so that only ASCII
# digits match.
TIME_OF_DAY_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# English weekday names, Monday first (index 0), as used for day_name columns.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Morning peak: hours 7 to 11 inclusive, i.e. 07:00:00 to 11:59:59.
PEAK_START_HOUR = 7
PEAK_END_HOUR = 11


def is_valid_time(time) -> Column:
    """True when the text is a valid H:MM:SS or HH:MM:SS time of day, false
    otherwise (including null)."""
    t = as_col(time)
    return F.coalesce(t.rlike(TIME_OF_DAY_PATTERN), F.lit(False))


def hour_of_day(time) -> Column:
    """Hour 0-23 of a till time of day; null for null or malformed text."""
    t = as_col(time)
    return F.when(is_valid_time(t), F.substring_index(t, ":", 1).cast("int"))


def sale_date(value) -> Column:
    """Converts a date, timestamp or ISO text to a ``DATE``."""
    return F.to_date(as_col(value))


def day_name(date) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(as_col(date), "EEEE")


def month_name(date) -> Column:
    """Full English month name ('January' ... 'December')."""
    return F.date_format(as_col(date), "MMMM")


def weekday_index(date) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(as_col(date))


def weekday_number(date) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(as_col(date))


def iso_week(date) -> Column:
    """ISO-8601 week number (2024-01-01 is week 1, 2023-12-31 week 52)."""
    return F.weekofyear(as_col(date))


def is_weekend(date) -> Column:
    """True on Saturday and Sunday; false otherwise, including a null date."""
    return F.coalesce(weekday_index(date).isin(5, 6), F.lit(False))


def is_peak_hour(hour, start: int = PEAK_START_HOUR, end: int = PEAK_END_HOUR) -> Column:
    """True when the hour lies in [start, end]; a null hour is off-peak."""
    return F.coalesce(as_col(hour).between(start, end), F.lit(False))


def day_number(date, origin) -> Column:
    """Calendar days since ``origin`` (0 on the origin itself); gaps count."""
    return F.datediff(as_col(date), as_col(origin))


def future_dates(last_date, horizon: int = 7) -> Column:
    """Array of the ``horizon`` dates after ``last_date``; explode it to get rows."""
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda k: F.date_add(as_col(last_date), k))
