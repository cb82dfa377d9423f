"""Naming diagnostics: codes missing from the lookup tables, and airports with inconsistent spellings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.numbers import percent_of_group
from gateclock.schemas import ORIGIN_LABEL_COLUMNS

# Maps each staged lookup join key to its role name in the findings.
_CODE_ROLES = {
    "carrier_code": "carrier",
    "origin_airport_code": "origin",
    "dest_airport_code": "dest",
}


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("flight_date").alias("first_flight_date"),
        F.max("flight_date").alias("last_flight_date"),
    ]


def find_unmatched_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the carrier, origin and destination codes missing from the lookups, with their share of all flights."""
    code_usage = (
        flights.withColumnsRenamed(_CODE_ROLES)
        .unpivot("flight_date", list(_CODE_ROLES.values()), "code_role", "code")
        .groupBy("code_role", "code")
        .agg(F.count("*").alias("flights"), *_date_range_aggregates())
        .withColumn("share_pct", percent_of_group("flights", "code_role"))
    )
    lookup_codes = (
        carriers.select(F.lit("carrier"), "carrier_code")
        .union(airports.select(F.explode(F.lit(["origin", "dest"])), "airport_code"))
        .toDF("code_role", "code")
    )
    return (
        code_usage.filter(F.isnotnull("code"))
        .join(lookup_codes, ["code_role", "code"], "anti")
        .select(
            "code_role",
            "code",
            "flights",
            "share_pct",
            "first_flight_date",
            "last_flight_date",
        )
        .withColumnRenamed("code", "missing_code")
    )


def find_conflicting_labels(flights: DataFrame) -> DataFrame:
    """Return all city and state spellings for airports that have more than one, flagging the most frequent."""
    airport_window = Window.partitionBy("origin_airport_code")
    rank_window = airport_window.orderBy(
        F.desc("departures"),
        F.asc_nulls_last("origin_city"),
        F.asc_nulls_last("origin_state"),
    )
    return (
        flights.filter(F.isnotnull("origin_airport_code"))
        .groupBy(*ORIGIN_LABEL_COLUMNS)
        .agg(F.count("*").alias("departures"), *_date_range_aggregates())
        .withColumns(
            {
                "is_usual": F.row_number().over(rank_window) == 1,
                "labels": F.count("*").over(airport_window),
            }
        )
        .filter("labels > 1")
        .drop("labels")
    )
