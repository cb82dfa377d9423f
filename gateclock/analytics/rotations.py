"""Rotations: the ordered legs flown by one aircraft on one day.

A real aircraft flies only a few legs a day, so a window partitioned by aircraft and day links them in one shuffle.
However, a placeholder tail number can skew a large part of the table into a single aircraft day. In that case, legs are
range-partitioned into evenly sized slices, linked within each slice, and then linked across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.text import has_text
from gateclock.operators.sizing import repartition_if_needed, estimate_shuffle
from gateclock.operators.staging import OUTCOME_AND_CAUSE_COLUMNS, clean, stage_flights
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import CAUSE_COLUMNS, FLIGHT_KEY

AIRCRAFT_DAY_KEYS = ("tail_number", "flight_date")
LEG_ORDER = (
    "scheduled_dep_time",
    "carrier_code",
    "flight_number",
    "origin_airport_code",
    "dest_airport_code",
)
# Columns kept for each leg and, as `previous_<column>`, for the previous leg. Spark prunes those a query does not use.
LEG_COLUMNS = (*LEG_ORDER, "dep_delay_min", "arr_delay_min", *CAUSE_COLUMNS)

# A partition with fewer legs than this is fast to process, however skewed it is.
MIN_SKEWED_LEGS = 100_000


def _with_aircraft_day(raw: DataFrame) -> DataFrame:
    return clean(raw, ["tail_number"]).filter(
        has_text("tail_number") & F.isnotnull("flight_date")
    )


def estimate_link_partitions(raw: DataFrame) -> int | None:
    """Return the partition count for `link_legs`, or None to let Spark choose. See `estimate_skew_slices` for skew."""
    return estimate_shuffle(_with_aircraft_day(raw), AIRCRAFT_DAY_KEYS).tasks


def estimate_skew_slices(
    raw: DataFrame, min_crowded_legs: int = MIN_SKEWED_LEGS
) -> int | None:
    """Return the slice count for `link_legs`, or None if partitioning by aircraft and day is not skewed.

    A row count reads only two columns and usually rules out skew. Distinct flights are counted only if the row counts
    look skewed, because duplicates are removed before legs are linked.
    """
    num_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_partition = _with_aircraft_day(raw).groupBy(
        F.pmod(F.hash(*AIRCRAFT_DAY_KEYS), num_partitions)
    )

    def is_skewed(size_expr: Column) -> bool:
        max_size, total_size = (
            by_partition.agg(size_expr.alias("size"))
            .agg(F.max("size"), F.sum("size"))
            .first()
        )
        return max_size is not None and max_size > max(
            min_crowded_legs, 2 * total_size / num_partitions
        )

    return (
        num_partitions
        if is_skewed(F.count("*"))
        and is_skewed(F.approx_count_distinct(F.xxhash64(*FLIGHT_KEY)))
        else None
    )


def _link_by_keys(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    leg_window = Window.partitionBy(*keys).orderBy(*LEG_ORDER)
    lag_columns = {
        f"previous_{name}": F.lag(name).over(leg_window) for name in LEG_COLUMNS
    }
    return legs.withColumns(
        {"leg_no": F.row_number().over(leg_window).cast("bigint"), **lag_columns}
    )


def _link_in_slices(legs: DataFrame, slices: int) -> DataFrame:
    keys = [*AIRCRAFT_DAY_KEYS, "slice_no"]
    # Range bounds are sampled. Checkpoint to keep them stable for both consumers below and across task retries.
    sliced = checkpoint_rows(
        legs.repartitionByRange(slices, *AIRCRAFT_DAY_KEYS, *LEG_ORDER).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*AIRCRAFT_DAY_KEYS).orderBy("slice_no")
    boundaries = (
        sliced.groupBy(*keys)
        .agg(
            F.count("*").alias("legs"), F.max(F.struct(*LEG_COLUMNS)).alias("last_leg")
        )
        .select(
            *keys,
            (F.sum("legs").over(slice_window) - F.col("legs")).alias("legs_before"),
            F.lag("last_leg").over(slice_window).alias("leg_before"),
        )
        .filter("legs_before > 0")
    )
    is_first_in_slice = F.col("leg_no") == 1
    corrected_lag_columns = {
        f"previous_{name}": F.when(
            is_first_in_slice, F.col("leg_before")[name]
        ).otherwise(F.col(f"previous_{name}"))
        for name in LEG_COLUMNS
    }
    # Only a slice's first aircraft day can continue an earlier slice, so the broadcast has fewer rows than slices.
    return (
        _link_by_keys(sliced, keys)
        .join(F.broadcast(boundaries), keys, "left")
        .withColumns(
            {
                "leg_no": F.col("leg_no") + F.zeroifnull("legs_before"),
                **corrected_lag_columns,
            }
        )
        .drop("slice_no", "legs_before", "leg_before")
    )


def link_legs(
    flights: DataFrame, slices: int | None, num_partitions: int | None = None
) -> DataFrame:
    """Return one row per leg with its `leg_no`, its own columns and those of the previous leg.

    Legs are non-cancelled flights with a tail number and a complete flight key. A leg `is_connected` if it departs from
    the previous leg's destination. If `slices` is None, whole aircraft days are linked in `num_partitions` partitions.
    """
    legs = (
        flights.filter(~F.col("is_cancelled") & has_text("tail_number"))
        .dropna(subset=FLIGHT_KEY)
        .select(*AIRCRAFT_DAY_KEYS, *LEG_COLUMNS)
    )
    if slices is None:
        linked = _link_by_keys(
            repartition_if_needed(legs, num_partitions, AIRCRAFT_DAY_KEYS),
            AIRCRAFT_DAY_KEYS,
        )
    else:
        linked = _link_in_slices(legs, slices)
    return linked.withColumn(
        "is_connected",
        F.equal_null("previous_dest_airport_code", "origin_airport_code"),
    )


def stage_and_link_legs(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Stage the raw rows and link their legs, using slices only if an aircraft day is skewed.

    Pass a precomputed `estimate_link_partitions` result as `num_partitions` to avoid an extra scan.
    """
    return link_legs(
        stage_flights(raw, OUTCOME_AND_CAUSE_COLUMNS),
        estimate_skew_slices(raw),
        num_partitions or estimate_link_partitions(raw),
    )


def with_inbound_leg(legs: DataFrame) -> DataFrame:
    """Return each linked leg with its own delays and, if connected, the inbound leg's origin and arrival delay."""
    is_connected = F.col("is_connected")
    return legs.select(
        *FLIGHT_KEY,
        "tail_number",
        "leg_no",
        "is_connected",
        F.when(is_connected, F.col("previous_origin_airport_code")).alias(
            "inbound_origin"
        ),
        F.when(is_connected, F.col("previous_arr_delay_min")).alias(
            "inbound_arr_delay_min"
        ),
        "dep_delay_min",
        "late_aircraft_delay_min",
    )
