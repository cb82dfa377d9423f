"""Airport and route performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.flights import dominant_cause
from gateclock.functions.numbers import weighted_mean
from gateclock.functions.text import has_text
from gateclock.operators.enrichment import with_airport, with_route_airports
from gateclock.operators.facts import (
    avg_delay_min,
    delay_rate_pct,
    build_flight_facts,
    pooled_on_time_pct,
    roll_up,
)
from gateclock.operators.marts import ORIGIN_COLUMNS
from gateclock.schemas import ORIGIN_LABEL_COLUMNS, ROUTE_KEY


def _departure_metrics() -> list[Column]:
    return [
        F.col("total_flights").alias("total_departures"),
        F.col("delayed_flights").alias("delayed_departures"),
        delay_rate_pct(),
    ]


def filter_geocoded_origins(
    df: DataFrame, origin: Column, airports: DataFrame
) -> DataFrame:
    """Keep rows whose `origin` has coordinates. Safe on raw rows too, as all versions of a flight share an origin."""
    geocoded = airports.dropna(subset=["latitude", "longitude"]).select(
        F.col("airport_code").alias("placed_code")
    )
    return df.join(geocoded, origin == F.col("placed_code"), "semi")


def map_points(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the delay rate of every origin airport that has coordinates."""
    origins = with_airport(roll_up(facts, "origin_airport_code"), airports)
    return origins.dropna(subset=["origin_lat", "origin_lon"]).select(
        "origin_airport_code",
        "origin_airport_name",
        "origin_lat",
        "origin_lon",
        *_departure_metrics()
    )


def most_delayed_origins(
    facts: DataFrame, airports: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` origins with the highest departure delay rate, breaking ties by airport code."""
    origins = roll_up(facts, "origin_airport_code").filter(
        has_text("origin_airport_code")
    )
    sort_order = (F.desc("delay_rate_pct"), "origin_airport_code")
    return (
        with_airport(origins, airports)
        .select("origin_airport_code", "origin_airport_name", *_departure_metrics())
        .orderBy(*sort_order)
        .limit(k)
        .withColumn(
            "worst_rank",
            F.row_number().over(Window.orderBy(*sort_order)).cast("bigint"),
        )
    )


def origin_summary(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate departures per origin label across all months.

    The dominant cause is derived from total delay minutes, not from the monthly dominant causes.
    """
    return with_airport(roll_up(facts, *ORIGIN_LABEL_COLUMNS), airports).select(
        *ORIGIN_COLUMNS,
        *_departure_metrics(),
        avg_delay_min(),
        dominant_cause().alias("dominant_delay_cause")
    )


def _arrival_histogram(flights: DataFrame) -> DataFrame:
    """Aggregate facts by route, carrier and arrival `delay`.

    `so_far` is the route's cumulative arrival count and `in_all` is its total.
    """
    delay = F.when(~F.col("is_cancelled"), F.col("arr_delay_min")).alias("delay")
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("delay", "carrier_code")

    def sum_arrivals(frame_end: int) -> Column:
        return F.sum("arrivals").over(
            route_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return (
        roll_up(build_flight_facts(flights), *ROUTE_KEY, "carrier_code", delay)
        .withColumn("arrivals", F.nvl2("delay", "total_flights", F.lit(0)))
        .withColumn("so_far", sum_arrivals(Window.currentRow))
        .withColumn("in_all", sum_arrivals(Window.unboundedFollowing))
    )


def route_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute volume, carrier count, on-time rate, and mean and exact median arrival delay per directed route.

    The median is computed from a histogram of distinct delays, so high-volume routes do not skew the window partitions.
    """
    delay = F.col("delay")
    cum_count = F.col("so_far")
    half = F.col("in_all") / 2
    median_low = F.min(F.when(cum_count >= half, delay))
    median_high = F.min(F.when(cum_count > half, delay))
    routes = (
        _arrival_histogram(flights.dropna(subset=ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("total_flights").alias("total_flights"),
            F.count_distinct("carrier_code").alias("carrier_count"),
            pooled_on_time_pct().alias("on_time_pct"),
            weighted_mean(delay, "arrivals").alias("avg_arr_delay_min"),
            ((median_low + median_high) / 2).alias("median_arr_delay_min"),
        )
    )
    coordinates = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return with_route_airports(routes, airports).select(
        *ROUTE_KEY, *coordinates, *routes.drop(*ROUTE_KEY).columns
    )
