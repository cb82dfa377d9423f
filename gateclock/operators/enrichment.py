"""Enrich rows with names and coordinates from the carrier and airport lookup tables.

Lookups are left joins on the exact code, so unmatched rows are kept with nulls. There is no broadcast hint: Spark
broadcasts a lookup whose files are below its size threshold, and otherwise shuffles and splits skewed partitions.
Marts and reports join after aggregating, so only `enrich` joins at the flight grain.
"""

from typing import Literal

from pyspark.sql import DataFrame


def _join_lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, output_columns: list[str]
) -> DataFrame:
    """Left join on `join_key` and the lookup's first column, adding its other columns as `output_columns`."""
    lookup_df = lookup_df.toDF("_code", *output_columns)
    return df.join(lookup_df, df[join_key] == lookup_df["_code"], "left").drop("_code")


def with_carrier(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add `carrier_name` and `carrier_group`."""
    output_columns = ["carrier_name", "carrier_group"]
    return _join_lookup(
        df,
        "carrier_code",
        carriers.select("carrier_code", *output_columns),
        output_columns,
    )


def with_airport(
    df: DataFrame, airports: DataFrame, role: Literal["origin", "dest"] = "origin"
) -> DataFrame:
    """Add the name, latitude and longitude of the origin or destination airport, depending on `role`."""
    lookup_df = airports.select("airport_code", "airport_name", "latitude", "longitude")
    return _join_lookup(
        df,
        f"{role}_airport_code",
        lookup_df,
        [f"{role}_airport_name", f"{role}_lat", f"{role}_lon"],
    )


def with_route_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the names and coordinates of the origin and destination airports."""
    return with_airport(with_airport(df, airports, "origin"), airports, "dest")


def enrich(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Add carrier, origin airport and destination airport attributes to staged flights."""
    return with_route_airports(with_carrier(flights, carriers), airports)
