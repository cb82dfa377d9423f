"""Carrier performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.flights import cancellation_reason
from gateclock.functions.numbers import percent, percent_of_group, weighted_mean
from gateclock.functions.periods import Period, flight_month
from gateclock.functions.text import has_text
from gateclock.operators.enrichment import with_carrier
from gateclock.operators.facts import (
    aggregate_carrier_months,
    build_flight_facts,
    on_time_pct,
    on_time_rank,
    pooled_on_time_pct,
    roll_up,
)
from gateclock.schemas import CAUSES


def monthly_trend(airline_mart: DataFrame, first: Period, last: Period) -> DataFrame:
    """Return each carrier's monthly on-time rate from `first` to `last`, inclusive."""
    in_range = airline_mart.filter(
        F.col("flight_month").between(first.first_day(), last.first_day())
    )
    return in_range.select(
        "carrier_code", "flight_month", "carrier_name", "total_flights", "on_time_pct"
    )


def rank_carriers(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank carriers by overall on-time rate. The ranking window processes only one row per carrier."""
    by_carrier = with_carrier(
        roll_up(facts, "carrier_code").filter(has_text("carrier_code")), carriers
    )
    return by_carrier.select(
        "carrier_code",
        "carrier_name",
        "carrier_group",
        "total_flights",
        "on_time_flights",
        on_time_pct(),
        on_time_rank(),
    )


def compare_with_competitors(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compare each carrier's on-time rate with that of its competitors at the same origins in the same months.

    The unadjusted ranking favours carriers that fly from less delay-prone airports. Flights with no competitor for
    their origin and month are excluded.
    """
    market_key = ("origin_airport_code", "flight_month")

    def sum_competitors(measure: str) -> Column:
        return F.sum(measure).over(Window.partitionBy(*market_key)) - F.col(measure)

    valid_facts = facts.filter(
        has_text("carrier_code")
        & has_text("origin_airport_code")
        & F.isnotnull("flight_month")
    )
    comparison = (
        roll_up(valid_facts, *market_key, "carrier_code")
        .withColumn(
            "rivals_pct",
            percent(
                sum_competitors("on_time_flights"), sum_competitors("total_flights")
            ),
        )
        .filter(F.isnotnull("rivals_pct"))
        .groupBy("carrier_code")
        .agg(
            F.sum("total_flights").alias("compared_flights"),
            pooled_on_time_pct().alias("on_time_pct"),
            weighted_mean("rivals_pct", "total_flights").alias("rivals_on_time_pct"),
        )
    )
    return with_carrier(comparison, carriers).select(
        "carrier_code",
        "carrier_name",
        "compared_flights",
        "on_time_pct",
        "rivals_on_time_pct",
        (F.col("on_time_pct") - F.col("rivals_on_time_pct")).alias("edge_points"),
    )


def scorecard(airline_mart: DataFrame, as_of: Period | None = None) -> DataFrame:
    """Return the latest mart row for each carrier, ignoring months after `as_of` if given."""
    carrier_months = airline_mart.dropna(subset=["carrier_code", "flight_month"])
    if as_of is not None:
        carrier_months = carrier_months.filter(
            F.col("flight_month") <= as_of.first_day()
        )
    return (
        carrier_months.withColumn(
            "latest_month",
            F.max("flight_month").over(Window.partitionBy("carrier_code")),
        )
        .filter("flight_month = latest_month")
        .select(
            "carrier_code",
            "carrier_name",
            "carrier_group",
            "flight_month",
            "total_flights",
            "on_time_pct",
            "cancellation_pct",
            "avg_delay_min_delayed",
            "on_time_pct_mom_change",
        )
    )


def minutes_by_cause(airline_mart: DataFrame) -> DataFrame:
    """Sum delay minutes by carrier and cause across all months, returning five rows per carrier."""
    return (
        airline_mart.groupBy("carrier_code", "carrier_name")
        .agg(*(F.sum(f"total_{cause}_delay_min").alias(cause) for cause in CAUSES))
        .unpivot(["carrier_code", "carrier_name"], CAUSES, "cause", "delay_min")
        .select("carrier_code", "cause", "carrier_name", "delay_min")
    )


def worst_months(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each carrier's worst on-time month and the gap to its overall rate. Ties go to the earliest month."""
    worst_by_carrier = (
        aggregate_carrier_months(facts)
        .groupBy("carrier_code")
        .agg(
            F.min(F.struct("on_time_pct", "flight_month", "total_flights")).alias(
                "worst"
            ),
            pooled_on_time_pct().alias("overall_on_time_pct"),
        )
    )
    return with_carrier(worst_by_carrier, carriers).select(
        "carrier_code",
        "carrier_name",
        F.col("worst.flight_month").alias("worst_month"),
        F.col("worst.total_flights").alias("month_flights"),
        F.col("worst.on_time_pct").alias("month_on_time_pct"),
        "overall_on_time_pct",
        (F.col("worst.on_time_pct") - F.col("overall_on_time_pct")).alias("gap_points"),
    )


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Count each carrier's monthly cancellations by decoded reason, with each reason's share."""
    return (
        flights.filter("is_cancelled")
        .groupBy(
            flight_month(),
            "carrier_code",
            cancellation_reason("cancellation_code").alias("cancellation_reason"),
        )
        .agg(F.count("*").alias("cancelled_flights"))
        .withColumn(
            "share_pct",
            percent_of_group("cancelled_flights", "flight_month", "carrier_code"),
        )
    )


def category_mix(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute the distribution of flights across delay categories per month and carrier group."""
    by_carrier = roll_up(
        build_flight_facts(flights), "flight_month", "carrier_code", "delay_category"
    )
    return (
        with_carrier(by_carrier, carriers)
        .groupBy("flight_month", "carrier_group", "delay_category")
        .agg(
            F.sum("total_flights").alias("flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
        )
        .withColumn(
            "share_pct", percent_of_group("flights", "flight_month", "carrier_group")
        )
    )
