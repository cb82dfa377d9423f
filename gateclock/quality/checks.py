"""Data tests on the staged flights and the marts."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import any_of, sums
from gateclock.functions.flights import (
    CANCELLATION_REASONS,
    DELAY_CATEGORIES,
    DOMINANT_CAUSES,
)
from gateclock.operators.staging import DETAIL_COLUMNS, has_null_key, stage_flights

# Columns that must be non-null for a staged flight to be aggregated into the marts.
REQUIRED_FLIGHT_COLUMNS = (
    "flight_date",
    "carrier_code",
    "origin_airport_code",
    "dest_airport_code",
)

# Accepted values for each label column.
FLIGHT_LABELS = {
    "cancellation_code": tuple(CANCELLATION_REASONS),
    "delay_category": DELAY_CATEGORIES,
}
AIRPORT_LABELS = {"dominant_delay_cause": tuple(DOMINANT_CAUSES)}


def _unpivot_findings(
    failure_counts: DataFrame, table: str, check_name: str
) -> DataFrame:
    """Unpivot a single row of per-column failure counts into one finding per column."""
    return failure_counts.unpivot([], None, "column_name", "failures").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(check_name).alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def not_null(df: DataFrame, table: str, columns: Collection[str]) -> DataFrame:
    """Count nulls in a single pass and return one finding per column."""
    return _unpivot_findings(
        df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in columns)),
        table,
        "not_null",
    )


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return one finding with the number of non-null values that occur more than once."""
    duplicates = (
        df.filter(F.isnotnull(column)).groupBy(column).count().filter("count > 1")
    )
    return _unpivot_findings(
        duplicates.agg(F.count("*").alias(column)), table, "unique"
    )


def check_accepted_values(
    df: DataFrame,
    table: str,
    accepted_values: Mapping[str, Collection[str]],
    weight: str | None = None,
) -> DataFrame:
    """Return each distinct non-null value in the `accepted_values` columns, with its `row_count` and `accepted` flag.

    For pre-aggregated input, `weight` names the column that holds the number of source rows each row represents.
    """
    column_name = F.col("column_name")
    value = F.col("found_value")
    is_accepted = any_of(
        (column_name == column) & value.isin(*values)
        for column, values in accepted_values.items()
    )
    return (
        df.withColumn("row_count", F.lit(1) if weight is None else F.col(weight))
        .unpivot("row_count", list(accepted_values), "column_name", "found_value")
        .filter(value.isNotNull())
        .groupBy(column_name, value)
        .agg(*sums("row_count"))
        .select(F.lit(table).alias("table_name"), "*", is_accepted.alias("accepted"))
    )


def run_model_tests(
    flights: DataFrame,
    airline_df: DataFrame,
    airport_df: DataFrame,
    cause_df: DataFrame,
) -> DataFrame:
    """Run the nine tests on the key columns of the staged flights and the three marts.

    Passing the output of `find_incomplete_flights` gives the same findings as all flights, at a fraction of the cost.
    """
    findings = [
        not_null(flights, "stage_flights", REQUIRED_FLIGHT_COLUMNS),
        not_null(airline_df, "airline_performance", ["flight_month", "carrier_code"]),
        not_null(airport_df, "airport_delays", ["origin_airport_code"]),
        not_null(cause_df, "delay_causes", ["flight_month"]),
        unique(cause_df, "delay_causes", "flight_month"),
    ]
    return reduce(DataFrame.union, findings)


def run_label_tests(facts: DataFrame, airport_df: DataFrame) -> DataFrame:
    """Check the label values of the staged flights (passed as facts with those labels) and the airport mart."""
    flight_findings = check_accepted_values(
        facts, "stage_flights", FLIGHT_LABELS, weight="total_flights"
    )
    return flight_findings.union(
        check_accepted_values(airport_df, "airport_delays", AIRPORT_LABELS)
    )


def complete_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows of flights with no nulls in the required columns."""
    return raw.filter(~has_null_key(REQUIRED_FLIGHT_COLUMNS))


def find_incomplete_flights(
    raw: DataFrame, details: Collection[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Stage flights with null required columns, listed in `failed_columns`. No other rows are cleaned or shuffled."""
    null_columns = F.array(
        *(F.when(F.isnull(column), column) for column in REQUIRED_FLIGHT_COLUMNS)
    )
    flights = stage_flights(raw.filter(has_null_key(REQUIRED_FLIGHT_COLUMNS)), details)
    return flights.withColumn("failed_columns", F.array_compact(null_columns))
