"""Build the three monthly marts and rank their rows for display."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import added
from gateclock.functions.flights import dominant_cause
from gateclock.functions.numbers import percent, round_half_away_from_zero
from gateclock.operators.enrichment import with_airport, with_carrier
from gateclock.operators.facts import (
    COUNT_MEASURES,
    avg_delay_min,
    cancellation_pct,
    delay_rate_pct,
    on_time_pct,
    roll_up,
)
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import CAUSE_COLUMNS, ORIGIN_LABEL_COLUMNS

# Origin airport attributes included in the airport mart and the airport reports.
ORIGIN_COLUMNS = (
    "origin_airport_code",
    "origin_airport_name",
    "origin_city",
    "origin_state",
    "origin_lat",
    "origin_lon",
)
# Causes with a percentage column in the cause mart. Security delays count only towards the total.
CAUSES_WITH_SHARE = ("late_aircraft", "carrier", "weather", "nas")


def build_airline_mart(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate volume, on-time metrics and all flights' delay minutes per cause in `facts` by month and carrier."""
    cause_columns = [column for column in CAUSE_COLUMNS if column in facts.columns]
    airline_months = with_carrier(
        roll_up(facts, "flight_month", "carrier_code"), carriers
    ).select(
        "flight_month",
        "carrier_code",
        "carrier_name",
        "carrier_group",
        *COUNT_MEASURES,
        round_half_away_from_zero(on_time_pct(), 1).alias("on_time_pct"),
        round_half_away_from_zero(cancellation_pct(), 2).alias("cancellation_pct"),
        round_half_away_from_zero(avg_delay_min(), 1).alias("avg_delay_min_delayed"),
        *(F.round(column).alias(f"total_{column}") for column in cause_columns),
    )
    return with_monthly_change(airline_months)


def with_monthly_change(airline_months: DataFrame) -> DataFrame:
    """Set each carrier's month-over-month on-time change in percentage points, skipping months without flights."""
    carrier_window = Window.partitionBy("carrier_code").orderBy(
        F.asc_nulls_first("flight_month")
    )
    mom_change = F.col("on_time_pct") - F.lag("on_time_pct").over(carrier_window)
    return airline_months.withColumn(
        "on_time_pct_mom_change", round_half_away_from_zero(mom_change, 1)
    )


def build_airport_mart(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departures, delay metrics and the dominant delay cause by month and origin label."""
    return with_airport(
        roll_up(facts, "flight_month", *ORIGIN_LABEL_COLUMNS), airports
    ).select(
        "flight_month",
        *ORIGIN_COLUMNS,
        F.col("total_flights").alias("total_departures"),
        F.col("delayed_flights").alias("delayed_departures"),
        round_half_away_from_zero(delay_rate_pct(), 1).alias("delay_rate_pct"),
        round_half_away_from_zero(avg_delay_min(), 1).alias("avg_delay_min"),
        dominant_cause().alias("dominant_delay_cause"),
    )


def build_cause_mart(facts: DataFrame) -> DataFrame:
    """Aggregate delayed flights by month into rounded delay minutes per cause, their total and percentage shares."""
    shares = {
        f"{cause}_pct": percent(f"{cause}_delay_min", "total_delay_min")
        for cause in CAUSES_WITH_SHARE
    }
    return (
        roll_up(facts.filter("delayed_flights > 0"), "flight_month")
        .select(
            "flight_month",
            *(F.round(f"delayed_{column}").alias(column) for column in CAUSE_COLUMNS),
        )
        .withColumn("total_delay_min", added(CAUSE_COLUMNS))
        .withColumns(
            {
                name: round_half_away_from_zero(share, 1)
                for name, share in shares.items()
            }
        )
    )


def rank_newest_first(mart: DataFrame, rate_column: str) -> DataFrame:
    """Add `sort_rank`, ordered by month and then `rate_column`, both descending. Ties share a rank.

    Rows are ranked within each month and offset by the row count of all newer months, so only the per-month counts are
    moved to a single partition and broadcast. The mart is checkpointed because both sides of the join read it.
    """
    mart = checkpoint_rows(mart)
    offset_window = Window.orderBy(F.desc_nulls_last("_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        mart.groupBy(F.col("flight_month").alias("_month"))
        .count()
        .select(
            "_month",
            F.zeroifnull(F.sum("count").over(offset_window)).alias("_rows_before"),
        )
    )
    rank_in_month = F.rank().over(
        Window.partitionBy("flight_month").orderBy(F.desc(rate_column))
    )
    return (
        mart.join(F.broadcast(offsets), F.equal_null("flight_month", "_month"))
        .withColumn("sort_rank", F.col("_rows_before") + rank_in_month)
        .drop("_month", "_rows_before")
    )


def rank_oldest_first(monthly_df: DataFrame) -> DataFrame:
    """Add `sort_rank` in ascending month order. Expects one row per calendar month."""
    month_window = Window.orderBy(F.asc_nulls_first("flight_month"))
    return monthly_df.withColumn(
        "sort_rank", F.row_number().over(month_window).cast("bigint")
    )
