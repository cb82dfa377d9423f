"""Measure how airport punctuality varies with traffic volume, at minute and month granularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.clock import MINUTES_PER_DAY, minute_of_day
from gateclock.operators.facts import (
    delay_rate_pct,
    build_flight_facts,
    on_time_pct,
    roll_up,
)

# A correlation this close to zero is floating-point noise.
NEGLIGIBLE_CORRELATION = 1e-9


def _day_index(epoch_minute: Column) -> Column:
    return F.floor(epoch_minute / MINUTES_PER_DAY)


def delay_rate_by_congestion(flights: DataFrame, radius_min: int = 30) -> DataFrame:
    """Compute each origin's delay rate by the number of other departures scheduled within `radius_min` minutes.

    To avoid a self-join, flights are counted per airport and minute, then summed over a sliding window partitioned by
    airport and day. Minutes near midnight are replicated into the adjacent day. Each window partition has at most one
    row per minute, so hub airports do not cause skew.
    """
    day_start = F.unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY
    departures = (
        build_flight_facts(flights.filter("NOT is_cancelled"))
        .withColumn("moment", day_start + minute_of_day("scheduled_dep_time"))
        .dropna(subset=["origin_airport_code", "moment"])
    )
    epoch_minute = F.col("moment")
    sliding_window = (
        Window.partitionBy("origin_airport_code", "day")
        .orderBy(epoch_minute)
        .rangeBetween(-radius_min, radius_min)
    )
    minute_counts = (
        roll_up(departures, "origin_airport_code", "moment")
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    _day_index(epoch_minute - radius_min),
                    _day_index(epoch_minute + radius_min),
                )
            ),
        )
        .withColumn(
            "nearby_departures", F.sum("total_flights").over(sliding_window) - 1
        )
        .filter(F.col("day") == _day_index(epoch_minute))
    )
    keys = ("origin_airport_code", "nearby_departures")
    return roll_up(minute_counts, *keys).select(
        *keys,
        F.col("total_flights").alias("flights"),
        "delayed_flights",
        delay_rate_pct()
    )


def correlate_on_time_rate_with_volume(
    facts: DataFrame, min_months: int = 12
) -> DataFrame:
    """Compute the correlation and regression slope of monthly on-time rate against monthly departures per origin."""
    airport_month_keys = ("origin_airport_code", "flight_month")
    x, y = "total_flights", "on_time_pct"
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # The built-in `corr` raises on a constant series when ANSI mode is on.
    pearson = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )

    def zero_if_uncorrelated(value: Column) -> Column:
        return F.when(F.abs(pearson) <= NEGLIGIBLE_CORRELATION, 0.0).when(
            pearson.isNotNull(), value
        )

    return (
        roll_up(facts.dropna(subset=airport_month_keys), *airport_month_keys)
        .select("*", on_time_pct())
        .groupBy("origin_airport_code")
        .agg(
            F.count("*").alias("month_count"),
            F.avg(x).alias("avg_monthly_departures"),
            zero_if_uncorrelated(pearson).alias("correlation"),
            zero_if_uncorrelated(F.try_divide(F.covar_pop(x, y), F.var_pop(x))).alias(
                "points_per_departure"
            ),
        )
        .filter(F.col("month_count") >= min_months)
    )
