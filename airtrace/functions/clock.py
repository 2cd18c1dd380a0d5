"""Arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
)

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
WEEK_DAYS = 7

# The last second of 2099. Timestamps after this or before 1970 are treated as clock errors.
LAST_PLAUSIBLE_SECOND = 4_102_444_799


def is_plausible_time(seconds: Column) -> Column:
    """Check whether a timestamp falls in the years 1970 to 2099; null for null input."""
    return seconds.between(0, LAST_PLAUSIBLE_SECOND)


def floor_to(seconds: Column, step_s: int) -> Column:
    """Round a timestamp down to a multiple of ``step_s``."""
    return seconds - pmod(seconds, lit(step_s))


def epoch_day(seconds: Column) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor(seconds / DAY_S)


def date_of_day(day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(day.cast("int"))


def utc_date(seconds: Column) -> Column:
    """Return the UTC date of a timestamp, or null if it is missing or implausible."""
    return when(is_plausible_time(seconds), date_of_day(epoch_day(seconds)))


def observed_date() -> Column:
    """Return the UTC date of ``observed_at``, aliased as ``utc_date``."""
    return utc_date(col("observed_at")).alias("utc_date")


def broker_second() -> Column:
    """Convert ``broker_ts`` to epoch seconds, rounded down."""
    return unix_seconds("broker_ts")
