"""Diagnostics for delivered files: monthly completeness and header layouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.csv_text import header_names
from gateclock.functions.periods import Period, period_between, period_range
from gateclock.schemas import PERIOD_COLUMNS
from gateclock.sources.deliveries import required_headers


def count_files_per_period(files: DataFrame, first: Period, last: Period) -> DataFrame:
    """Return one row per expected month with its delivery counts. File contents are not read."""
    delivery_counts = (
        files.filter(period_between(first, last))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("file_name").alias("file_names"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return (
        period_range(files.sparkSession, first, last)
        .join(delivery_counts, list(PERIOD_COLUMNS), "left")
        .fillna(0, ["deliveries", "file_names"])
        .withColumn("is_present", F.col("deliveries") > 0)
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return one row per distinct header, showing how it differs from the required columns."""
    required = required_headers()
    matched_names = F.filter("header", lambda name: F.array_contains(required, name))
    extra_names = F.filter(
        "header", lambda name: (name != "") & ~F.array_contains(required, name)
    )
    return (
        files.withColumn("header", header_names("csv_text"))
        .groupBy(F.array_join("header", ",").alias("layout"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min("header").alias("header"),
        )
        .withColumns(
            {
                "missing_names": F.size(F.array_except(required, "header")).cast(
                    "bigint"
                ),
                "extra_names": F.size(extra_names).cast("bigint"),
                "in_required_order": matched_names == required,
            }
        )
        .drop("header")
    )
