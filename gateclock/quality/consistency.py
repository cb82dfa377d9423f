"""Cross-field consistency rules for individual flights.

A flight whose delay contradicts its clock times still passes the key tests, and the marts count it as reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.clock import MINUTES_PER_DAY, minute_of_day
from gateclock.functions.columns import added, any_of
from gateclock.functions.flights import cancellation_reason
from gateclock.functions.numbers import percent
from gateclock.functions.periods import flight_month
from gateclock.schemas import CAUSE_COLUMNS

# Carriers must report delay causes for arrivals that are at least this many minutes late.
CAUSES_REQUIRED_FROM_MIN = 15

# Each event has a clock time column, `<event>_time`, from which `<event>_minute` is derived for the rules.
_EVENTS = ("scheduled_dep", "actual_dep", "scheduled_arr", "actual_arr")


def _has_delay_mismatch(phase: str) -> Column:
    """Check if the `dep` or `arr` delay differs from actual minus scheduled time by a minute or more, modulo a day."""
    discrepancy = (
        F.col(f"actual_{phase}_minute")
        - F.col(f"scheduled_{phase}_minute")
        - F.col(f"{phase}_delay_min")
    )
    return F.pmod(discrepancy, MINUTES_PER_DAY).between(1, MINUTES_PER_DAY - 1)


def _violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A condition that evaluates to null is not a violation."""
    is_cancelled = F.col("is_cancelled")
    arr_delay = F.col("arr_delay_min")
    causes_required = arr_delay >= CAUSES_REQUIRED_FROM_MIN
    total_cause_minutes = added(map(F.zeroifnull, CAUSE_COLUMNS))
    invalid_time_conditions = (
        F.isnotnull(f"{event}_time") & F.isnull(f"{event}_minute") for event in _EVENTS
    )
    return {
        "impossible_clock_time": any_of(invalid_time_conditions),
        "departure_delay_off_the_clock": _has_delay_mismatch("dep"),
        "arrival_delay_off_the_clock": _has_delay_mismatch("arr"),
        "causes_do_not_add_up": causes_required
        & (F.abs(total_cause_minutes - arr_delay) >= 1),
        "causes_without_late_arrival": ~causes_required & (total_cause_minutes != 0),
        "flown_without_departure_delay": ~is_cancelled & F.isnull("dep_delay_min"),
        "cancelled_but_arrived": is_cancelled & F.isnotnull("actual_arr_time"),
        "cancelled_without_reason": is_cancelled
        & cancellation_reason("cancellation_code").isNull(),
        "reason_without_cancellation": ~is_cancelled & F.isnotnull("cancellation_code"),
    }


def summarize_rule_violations(flights: DataFrame) -> DataFrame:
    """Return the count and percentage of failing flights per flight month, carrier and violated rule."""
    group_keys = ["flight_month", "carrier_code"]
    conditions = _violation_conditions()
    return (
        flights.withColumns(
            {f"{event}_minute": minute_of_day(f"{event}_time") for event in _EVENTS}
        )
        .groupBy(flight_month(), "carrier_code")
        .agg(
            F.count("*").alias("total_flights"),
            *(F.count_if(cond).alias(rule) for rule, cond in conditions.items()),
        )
        .unpivot([*group_keys, "total_flights"], list(conditions), "rule", "violations")
        .filter("violations > 0")
        .select(
            *group_keys,
            "rule",
            "violations",
            percent("violations", "total_flights").alias("share_pct"),
        )
    )
