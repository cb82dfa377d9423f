"""Business rules for classifying flights and groups of flights."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, all_of, as_column, first_match
from gateclock.functions.text import trimmed

# A flight is delayed when it departs more than this many minutes late.
DELAY_THRESHOLD_MIN = 15

# Delay categories with their inclusive upper bounds in minutes, plus a category for delays above the last bound.
CATEGORY_BOUNDS = {
    "on_time": 0,
    "minor": 15,
    "moderate": 30,
    "significant": 60,
    "severe": 120,
}
UNBOUNDED_CATEGORY = "extreme"
DELAY_CATEGORIES = (*CATEGORY_BOUNDS, UNBOUNDED_CATEGORY)

# Maps reported cancellation codes to reasons.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}

# Candidates for an airport's dominant delay cause, in tie-break order, mapped to their delay minute columns.
DOMINANT_CAUSES = {
    "Late aircraft": "late_aircraft_delay_min",
    "Carrier": "carrier_delay_min",
    "Weather": "weather_delay_min",
    "NAS / ATC": "nas_delay_min",
}


def is_undiverted(flag: ColumnOrName) -> Column:
    """Return true if the diversion flag is 0 or missing; never null. Supports Parquet predicate pushdown."""
    return F.isnull(flag) | (as_column(flag) == 0)


def is_cancelled(flag: ColumnOrName) -> Column:
    """Return true only if the cancellation flag is 1; never null."""
    return as_column(flag).eqNullSafe(1)


def is_delayed(
    dep_delay: ColumnOrName, after_min: float = DELAY_THRESHOLD_MIN
) -> Column:
    """Return true if the departure delay exceeds `after_min`; never null."""
    return F.coalesce(as_column(dep_delay) > after_min, F.lit(False))


def is_on_time(
    delayed: ColumnOrName = "is_delayed", cancelled: ColumnOrName = "is_cancelled"
) -> Column:
    """Return true if the flight is neither delayed nor cancelled, regardless of its delay category."""
    return ~(as_column(delayed) | as_column(cancelled))


def delay_category(
    dep_delay: ColumnOrName, bounds: Mapping[str, float] = CATEGORY_BOUNDS
) -> Column:
    """Return the first category whose upper bound is at least the departure delay. A null delay is treated as 0."""
    minutes = F.zeroifnull(dep_delay)
    return first_match(
        {category: minutes <= bound for category, bound in bounds.items()},
        UNBOUNDED_CATEGORY,
    )


def cancellation_code(code: ColumnOrName) -> Column:
    """Return the trimmed cancellation code, or null if blank."""
    return F.nullif(trimmed(code), F.lit(""))


def cancellation_reason(code: ColumnOrName) -> Column:
    """Map a cancellation code to its reason, or to null if the code is unknown."""
    code = as_column(code)
    return first_match(
        {reason: code == letter for letter, reason in CANCELLATION_REASONS.items()}
    )


def dominant_cause() -> Column:
    """Return the label of the first cause whose aggregated delay minutes are at least those of every later cause.

    Causes are compared pairwise because a null sum must fail the comparison, whereas `greatest` would skip it.
    """
    *labels, last_label = DOMINANT_CAUSES
    minutes = [F.col(name) for name in DOMINANT_CAUSES.values()]
    conditions = {
        label: all_of(minutes[i] >= other for other in minutes[i + 1 :])
        for i, label in enumerate(labels)
    }
    return first_match(conditions, last_label)
