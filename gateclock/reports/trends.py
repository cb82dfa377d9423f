"""Reports on yearly, monthly and hourly trends in on-time performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.clock import hour_of_day
from gateclock.functions.columns import added
from gateclock.functions.numbers import percent
from gateclock.functions.text import has_text
from gateclock.operators.facts import (
    avg_delay_min,
    delay_rate_pct,
    build_flight_facts,
    on_time_pct,
    on_time_rank,
    roll_up,
)
from gateclock.schemas import CAUSE_COLUMNS


def _with_flight_year(facts: DataFrame) -> DataFrame:
    return facts.filter(F.isnotnull("flight_month")).withColumn(
        "flight_year", F.year("flight_month")
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each month's volume and on-time rate with the same month of the prior year, if it had flights."""
    prior_year_window = (
        Window.partitionBy(F.month("flight_month"))
        .orderBy(F.year("flight_month"))
        .rangeBetween(-1, -1)
    )
    return (
        roll_up(_with_flight_year(facts), "flight_month")
        .select(
            "flight_month",
            "total_flights",
            on_time_pct(),
            F.max("total_flights").over(prior_year_window).alias("prior_flights"),
            F.max(on_time_pct()).over(prior_year_window).alias("prior_on_time_pct"),
        )
        .withColumn(
            "volume_change_pct",
            percent(F.col("total_flights") - F.col("prior_flights"), "prior_flights"),
        )
        .withColumn(
            "on_time_change_points", F.col("on_time_pct") - F.col("prior_on_time_pct")
        )
    )


def rank_years(facts: DataFrame) -> DataFrame:
    """Rank calendar years by on-time rate."""
    yearly_totals = roll_up(_with_flight_year(facts), "flight_year")
    return yearly_totals.select(
        "flight_year", "total_flights", "on_time_flights", on_time_pct(), on_time_rank()
    )


def count_years_in_top_k(facts: DataFrame, k: int = 3) -> DataFrame:
    """Count the years each carrier ranked in the top `k` by on-time rate, and each airport by highest mean delay."""
    entity_types = {"carrier_code": "carrier", "origin_airport_code": "airport"}
    yearly_totals = roll_up(_with_flight_year(facts), "flight_year", *entity_types)
    by_entity = (
        yearly_totals.withColumnsRenamed(entity_types)
        .unpivot(
            yearly_totals.drop(*entity_types).columns,
            list(entity_types.values()),
            "entity_type",
            "entity_code",
        )
        .filter(has_text("entity_code"))
    )
    score = F.when(F.col("entity_type") == "carrier", on_time_pct()).otherwise(
        avg_delay_min()
    )
    rank_window = Window.partitionBy("entity_type", "flight_year").orderBy(
        F.desc("score")
    )
    return (
        roll_up(by_entity, "entity_type", "entity_code", "flight_year")
        .withColumn("score", score)
        .filter(F.isnotnull("score"))
        .withColumn("place", F.rank().over(rank_window).cast("bigint"))
        .groupBy("entity_type", "entity_code")
        .agg(
            F.count_if(F.col("place") <= k).alias("years_in_top"),
            F.count("*").alias("years_ranked"),
            F.min("place").alias("best_rank"),
        )
        .filter("years_in_top > 0")
    )


def hourly_delay_propagation(flights: DataFrame) -> DataFrame:
    """Compute the delay rate and the late-aircraft share of delayed flights' minutes by scheduled departure hour."""
    return (
        roll_up(
            build_flight_facts(flights),
            hour_of_day("scheduled_dep_time").alias("dep_hour"),
        )
        .select(
            "dep_hour",
            "total_flights",
            "delayed_flights",
            delay_rate_pct(),
            F.zeroifnull("delayed_late_aircraft_delay_min").alias("late_aircraft_min"),
            added(F.zeroifnull(f"delayed_{column}") for column in CAUSE_COLUMNS).alias(
                "all_cause_min"
            ),
        )
        .withColumn("late_aircraft_pct", percent("late_aircraft_min", "all_cause_min"))
    )
