"""Data quality monitoring of incoming raw rows for null keys, unknown carriers and late reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import sums
from gateclock.functions.periods import is_reported_late
from gateclock.functions.text import trimmed
from gateclock.operators.staging import has_null_key
from gateclock.quality.checks import REQUIRED_FLIGHT_COLUMNS
from gateclock.schemas import Table
from gateclock.sources.store import Store
from gateclock.streaming.runner import process_available

LOAD_MONITOR = Table(
    "load_monitor",
    "load_day date, raw_rows bigint, null_key_rows bigint, unknown_carrier_rows bigint, late_rows bigint, "
    "oldest_flight_date date",
)


def _count_by_day_and_carrier(raw_df: DataFrame) -> DataFrame:
    group_keys = (
        F.to_date("loaded_at").alias("load_day"),
        trimmed("reporting_airline").alias("carrier_code"),
    )
    return raw_df.groupBy(*group_keys).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(has_null_key(REQUIRED_FLIGHT_COLUMNS)).alias("null_key_rows"),
        F.count_if(is_reported_late()).alias("late_rows"),
        F.min("flightdate").alias("oldest_flight_date"),
    )


def _aggregate_daily_metrics(counts_df: DataFrame, carriers: DataFrame) -> DataFrame:
    known_carriers_df = carriers.select(
        "carrier_code", F.lit(True).alias("is_listed")
    ).distinct()
    is_unknown = F.isnotnull("carrier_code") & F.isnull("is_listed")
    return (
        counts_df.join(known_carriers_df, "carrier_code", "left")
        .groupBy("load_day")
        .agg(
            *sums("raw_rows", "null_key_rows", "late_rows"),
            F.sum(F.when(is_unknown, F.col("raw_rows")).otherwise(0)).alias(
                "unknown_carrier_rows"
            ),
            F.min("oldest_flight_date").alias("oldest_flight_date"),
        )
    )


def monitor_loads(store: Store, raw_stream: DataFrame, carriers: DataFrame) -> None:
    """Update the stored metrics for each load day from a stream of raw rows.

    The streaming state is one row of counts per day and carrier. The carrier lookup is joined after aggregation.
    """
    process_available(
        _count_by_day_and_carrier(raw_stream),
        f"{store.root}/_progress",
        lambda counts_df: store.save(
            LOAD_MONITOR, _aggregate_daily_metrics(counts_df, carriers)
        ),
        output_mode="complete",
    )
