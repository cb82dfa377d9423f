"""Estimates from compact, mergeable summaries: quantile digests, distinct-count sketches and route counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import any_null
from gateclock.functions.periods import flight_month
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import ROUTE_KEY, Table

QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Sketches have 2**14 buckets: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

FLEET_SKETCHES = Table(
    "fleet_sketches",
    "carrier_code string, flight_month date, flights bigint, aircraft binary, routes binary",
)


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of departure delay per origin and year."""
    percentiles = F.percentile_approx(
        "dep_delay_min", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flights.filter("NOT is_cancelled")
        .dropna(subset=["flight_date", "origin_airport_code", "dep_delay_min"])
        .groupBy("origin_airport_code", F.year("flight_date").alias("flight_year"))
        .agg(
            F.count("*").alias("flights"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def fleet_sketches(flights: DataFrame) -> DataFrame:
    """Count operated flights and build HyperLogLog sketches of their aircraft and routes per carrier and month."""
    route_hash = F.when(~any_null(ROUTE_KEY), F.xxhash64(*ROUTE_KEY))
    return (
        flights.filter("NOT is_cancelled")
        .dropna(subset=["flight_date", "carrier_code"])
        .groupBy("carrier_code", flight_month())
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(F.nullif("tail_number", F.lit("")), SKETCH_BITS).alias(
                "aircraft"
            ),
            F.hll_sketch_agg(route_hash, SKETCH_BITS).alias("routes"),
        )
    )


def estimate_fleet_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft and routes per carrier and year. Rows with a null year cover all years."""
    keys = ["carrier_code", "flight_year"]
    return (
        sketches.withColumn("flight_year", F.year("flight_month"))
        .groupingSets([keys, ["carrier_code"]], *keys)
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias(
                "aircraft_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
        )
    )


def find_frequent_delayed_routes(
    flights: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least `min_share` of all delayed flights.

    Counts are exact: route cardinality is low enough that partial aggregates are as small as a sketch.
    """
    delayed = flights.filter("is_delayed").dropna(subset=ROUTE_KEY)
    route_counts = checkpoint_rows(
        delayed.groupBy(*ROUTE_KEY).agg(F.count("*").alias("delayed_estimate"))
    )
    total = route_counts.agg(F.sum("delayed_estimate")).scalar()
    return route_counts.withColumn("all_delayed_flights", total).filter(
        F.col("delayed_estimate") / F.col("all_delayed_flights") >= min_share
    )
