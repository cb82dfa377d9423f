"""Knock-on delays: chains of legs that each inherit late-aircraft minutes from the previous leg.

A chain is a sequence of consecutive *knock-on legs*. The first carries the *root* in its previous-leg columns, so all
other legs, which are the majority, are filtered out early. Chains of any length are resolved without iteration by an
associative merge, applied first within blocks of legs and then across blocks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.analytics.rotations import AIRCRAFT_DAY_KEYS, LEG_ORDER
from gateclock.operators.sizing import repartition_if_needed
from gateclock.operators.totals import count_column
from gateclock.schemas import FLIGHT_KEY

# Caps the number of legs collected into one list, regardless of rotation length.
LEGS_PER_BLOCK = 50_000


def has_propagated_delay() -> Column:
    """Return whether a connected leg inherits late-aircraft minutes from the previous leg. Never null."""
    return F.col("is_connected") & (F.zeroifnull("late_aircraft_delay_min") > 0)


def _merge_adjacent_segments(
    segments: DataFrame,
    scope: Column,
    aggregations: Mapping[str, Column],
    num_partitions: int | None,
) -> DataFrame:
    """Merge adjacent segments within each `scope`. A segment has length `legs` and ends at `leg_no`."""
    cumulative_legs = F.sum("legs").over(
        Window.partitionBy(*AIRCRAFT_DAY_KEYS, "scope").orderBy("leg_no")
    )
    aggregations = {
        "leg_no": F.max("leg_no"),
        "legs": F.sum("legs"),
        "root": F.min_by("root", "leg_no"),
        **aggregations,
    }
    return (
        repartition_if_needed(
            segments.withColumn("scope", scope),
            num_partitions,
            [*AIRCRAFT_DAY_KEYS, "scope"],
        )
        .withColumn("legs_skipped", F.col("leg_no") - cumulative_legs)
        .groupBy(*AIRCRAFT_DAY_KEYS, "scope", "legs_skipped")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )


def merge_chains(
    knock_on_legs: DataFrame,
    aggregations: Mapping[str, Column],
    legs_per_block: int | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per chain with its `root` and `legs` count. `aggregations` must work on both legs and segments.

    If `legs_per_block` is None, each rotation is merged in a single pass, in the order it was linked. `num_partitions`
    optionally sets the partition count for each merge.
    """
    single_legs = knock_on_legs.select("*", count_column("legs"))
    if legs_per_block is None:
        return _merge_adjacent_segments(
            single_legs, F.lit(0), aggregations, num_partitions
        )
    last_leg_no = F.col("leg_no")
    previous_leg_no = F.col("leg_no") - F.col("legs")
    segments = _merge_adjacent_segments(
        single_legs,
        F.floor(previous_leg_no / legs_per_block),
        aggregations,
        num_partitions,
    )
    # Only segments at block boundaries can be adjacent to others, so only those share a scope.
    is_inside_block = (last_leg_no % legs_per_block != 0) & (
        previous_leg_no % legs_per_block != 0
    )
    return _merge_adjacent_segments(
        segments, F.when(is_inside_block, last_leg_no), aggregations, num_partitions
    )


def build_delay_chains(
    legs: DataFrame, legs_per_block: int | None = LEGS_PER_BLOCK
) -> DataFrame:
    """Return one row per chain: the root flight's key and delay, the knock-on totals and the last airport reached."""
    root = F.struct(
        *(
            F.col(f"previous_{name}").alias(name)
            for name in (*LEG_ORDER, "dep_delay_min")
        )
    )
    knock_on_legs = legs.filter(has_propagated_delay()).select(
        *AIRCRAFT_DAY_KEYS,
        "leg_no",
        root.alias("root"),
        F.col("late_aircraft_delay_min").alias("knock_on_min"),
        F.col("dest_airport_code").alias("last_airport_code"),
    )
    aggregations = {
        "knock_on_min": F.sum("knock_on_min"),
        "last_airport_code": F.max_by("last_airport_code", "leg_no"),
    }
    return merge_chains(knock_on_legs, aggregations, legs_per_block).select(
        *(f"root.{name}" if name in LEG_ORDER else name for name in FLIGHT_KEY),
        "tail_number",
        F.col("root.dep_delay_min").alias("root_dep_delay_min"),
        F.col("legs").alias("knock_on_flights"),
        *aggregations,
    )
