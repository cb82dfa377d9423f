"""Detect months and streaks of days with poor carrier performance. Windows run on monthly or daily aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import sums
from gateclock.operators.facts import (
    aggregate_carrier_months,
    build_flight_facts,
    roll_up,
)


def detect_monthly_anomalies(facts: DataFrame, z_threshold: float = -2.5) -> DataFrame:
    """Return months whose on-time rate has a per-carrier z-score below `z_threshold`, using the sample stddev."""
    carrier_window = Window.partitionBy("carrier_code")
    return (
        aggregate_carrier_months(facts)
        .select(
            "carrier_code",
            "flight_month",
            "total_flights",
            "on_time_pct",
            F.avg("on_time_pct").over(carrier_window).alias("mean_pct"),
            F.stddev_samp("on_time_pct").over(carrier_window).alias("stddev_pct"),
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("on_time_pct") - F.col("mean_pct"), "stddev_pct"),
        )
        .filter(F.col("z_score") < z_threshold)
    )


def find_low_on_time_streaks(flights: DataFrame) -> DataFrame:
    """Return each carrier's maximal streaks of consecutive days with an on-time rate below 50%."""
    carrier_day_keys = ("carrier_code", "flight_date")
    day_rank = F.row_number().over(
        Window.partitionBy("carrier_code").orderBy("flight_date")
    )
    return (
        roll_up(
            build_flight_facts(flights.dropna(subset=carrier_day_keys)),
            *carrier_day_keys,
        )
        .filter("2 * on_time_flights < total_flights")
        # Gaps and islands: the date and row number advance together, so their difference is constant within a streak.
        .withColumn("episode", F.unix_date("flight_date") - day_rank)
        .groupBy("carrier_code", "episode")
        .agg(
            F.min("flight_date").alias("start_date"),
            F.max("flight_date").alias("end_date"),
            F.count("*").alias("episode_days"),
            *sums("total_flights", "cancelled_flights", "delayed_flights"),
        )
        .drop("episode")
    )
