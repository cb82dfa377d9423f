"""Attribute late-aircraft delay minutes to their root causes.

A late aircraft is not a root cause: something delayed that aircraft earlier in the day. If a leg has 30 minutes of
weather delay and 10 of carrier delay, and the next leg reports 20 late-aircraft minutes, then 15 are attributed to
weather and 5 to the carrier. A third leg inherits the second leg's cause shares, and so on along the chain.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.analytics.knock_on import (
    LEGS_PER_BLOCK,
    has_propagated_delay,
    merge_chains,
)
from gateclock.functions.columns import added
from gateclock.functions.periods import flight_month
from gateclock.schemas import CAUSES

_LATE_AIRCRAFT = "late_aircraft"


def _build_cause_struct(amount_fn: Callable[[str], Column]) -> Column:
    """Build a struct with a field for each of the five causes, holding either minutes or shares that sum to 1."""
    return F.struct(*(amount_fn(cause).alias(cause) for cause in CAUSES))


def _late_aircraft_only(amount: Column) -> Column:
    return _build_cause_struct(
        lambda cause: amount if cause == _LATE_AIRCRAFT else F.lit(0.0)
    )


def _non_negative_minutes(column: str) -> Column:
    """Return the reported minutes, replacing null and negative values with 0."""
    return F.greatest(column, F.lit(0.0))


def _cause_shares(minutes: Column) -> Column:
    """Compute each cause's share of the minutes. If the total is 0, the cause is unknown and stays as late aircraft."""
    minutes_by_cause = {cause: minutes[cause] for cause in CAUSES}
    total = added(minutes_by_cause.values())
    return F.when(
        total > 0, _build_cause_struct(lambda cause: minutes_by_cause[cause] / total)
    ).otherwise(_late_aircraft_only(F.lit(1.0)))


def _reallocate_late_aircraft(amounts: Column, shares: Column) -> Column:
    """Reallocate the late-aircraft component of `amounts` in proportion to the previous leg's cause `shares`."""
    late_amount = amounts[_LATE_AIRCRAFT]
    return _build_cause_struct(
        lambda cause: late_amount * shares[cause]
        + (0 if cause == _LATE_AIRCRAFT else amounts[cause])
    )


def _build_segment(shares: Column, inherited: Column) -> Column:
    """Summarize consecutive knock-on legs as the last leg's cause `shares` and the total `inherited` minutes.

    Both are traced back to the start of the segment, so their late-aircraft component originates before it.
    """
    return F.struct(shares.alias("mix"), inherited.alias("inherited"))


def _merge_segments(before: Column, after: Column) -> Column:
    """Merge two adjacent segments. The operation is associative, so blocks can be merged independently."""
    inherited_before = before["inherited"]
    inherited_after = _reallocate_late_aircraft(after["inherited"], before["mix"])
    return _build_segment(
        _reallocate_late_aircraft(after["mix"], before["mix"]),
        _build_cause_struct(
            lambda cause: inherited_before[cause] + inherited_after[cause]
        ),
    )


def _single_leg_segments(legs: DataFrame) -> DataFrame:
    """Return each knock-on leg's own `minutes`, its segment (`stretch`) and the previous leg's cause shares (`root`).

    Legs with no propagated delay behave as if they follow an undelayed leg, so they are aggregated to one row per day.
    """
    is_knock_on = has_propagated_delay()
    minutes = F.col("minutes")
    previous_minutes = _build_cause_struct(
        lambda cause: _non_negative_minutes(f"previous_{cause}_delay_min")
    )
    return (
        legs.groupBy(
            "flight_date",
            F.when(is_knock_on, F.col("tail_number")).alias("tail_number"),
            F.when(is_knock_on, F.col("leg_no")).otherwise(1).alias("leg_no"),
            F.when(is_knock_on, previous_minutes).alias("previous_minutes"),
        )
        .agg(
            _build_cause_struct(
                lambda cause: F.sum(_non_negative_minutes(f"{cause}_delay_min"))
            ).alias("minutes")
        )
        .withColumn("root", _cause_shares(F.col("previous_minutes")))
        .withColumn(
            "stretch",
            _build_segment(
                _cause_shares(minutes), _late_aircraft_only(minutes[_LATE_AIRCRAFT])
            ),
        )
    )


def attribute_delay_to_root_causes(
    legs: DataFrame, legs_per_block: int = LEGS_PER_BLOCK, tasks: int | None = None
) -> DataFrame:
    """Return five rows per month: each root cause's direct minutes and the late-aircraft minutes attributed to it.

    A leg's late-aircraft minutes are split in proportion to the previous leg's already reallocated minutes. Any still
    attributed to a late aircraft at the root of the chain are reported as `untraced`. `tasks` sets the partition count
    for sorting the chains; if None, Spark chooses it.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("leg_no", "stretch")))[
        "stretch"
    ]
    identity_segment = _build_segment(
        _late_aircraft_only(F.lit(1.0)), _late_aircraft_only(F.lit(0.0))
    )
    aggregations = {
        "stretch": F.reduce(sorted_segments, identity_segment, _merge_segments),
        "minutes": _build_cause_struct(lambda cause: F.sum(f"minutes.{cause}")),
    }
    cause_totals = (
        F.struct(
            F.lit("untraced" if cause == _LATE_AIRCRAFT else cause).alias("root_cause"),
            (
                F.lit(0.0) if cause == _LATE_AIRCRAFT else F.sum(f"minutes.{cause}")
            ).alias("direct_min"),
            F.sum(f"inherited.{cause}").alias("inherited_min"),
        )
        for cause in CAUSES
    )
    return (
        merge_chains(_single_leg_segments(legs), aggregations, legs_per_block, tasks)
        .withColumn(
            "inherited",
            _reallocate_late_aircraft(F.col("stretch.inherited"), F.col("root")),
        )
        .groupBy(flight_month())
        .agg(F.array(*cause_totals).alias("causes"))
        .select("flight_month", F.inline("causes"))
    )
