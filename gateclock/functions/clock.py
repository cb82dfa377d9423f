"""Helpers for timestamps and local times encoded as hhmm numbers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 1440


def minute_of_day(hhmm: ColumnOrName) -> Column:
    """Return minutes since midnight (2400 maps to 1440), or null for invalid times such as 975."""
    hhmm = as_column(hhmm)
    hours, minutes = F.floor(hhmm / 100), hhmm % 100
    return F.when(hhmm.between(0, 2400) & (minutes < 60), hours * 60 + minutes)


def hour_of_day(hhmm: ColumnOrName) -> Column:
    """Return the hour from 0 to 23 (2400 maps to 0), or null for invalid times."""
    return (minute_of_day(hhmm) / 60).cast("int") % 24


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal, avoiding `F.lit`'s local time zone shift."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
