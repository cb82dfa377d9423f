"""Data quality checks for the raw table: column profiling, staging reconciliation and conflict detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, all_of
from gateclock.functions.flights import is_delayed
from gateclock.functions.periods import flight_month
from gateclock.functions.text import trimmed
from gateclock.operators.staging import clean
from gateclock.schemas import FLIGHT_KEY, PERIOD_COLUMNS, RAW_COLUMNS, RAW_FIELDS

# The long format has one value column per data type, so numbers are never cast to strings.
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def _unpivot_raw(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per raw row and required column, with the period, `column_no` and typed value columns."""
    typed_nulls = {
        data_type: F.lit(None).cast(data_type) for data_type in _SLOT_TYPES.values()
    }
    stack_args = []
    for column_no, field in enumerate(RAW_FIELDS):
        if field.type == "date":
            typed_value = {"bigint": F.unix_date(field.name).cast("bigint")}
        else:
            typed_value = {field.type: field.name}
        stack_args += [F.lit(column_no), *(typed_nulls | typed_value).values()]
    return raw.select(
        *PERIOD_COLUMNS,
        F.stack(F.lit(len(RAW_FIELDS)), *stack_args).alias("column_no", *_SLOT_TYPES)
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, blank, whitespace-padded and exact distinct counts per period and raw column.

    Each task pre-aggregates its rows by value, so only distinct values and their counts are shuffled, and trimming
    runs on the aggregated rows.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = all_of(map(F.isnull, _SLOT_TYPES))
    trimmed_text = F.col("bare")
    return (
        _unpivot_raw(raw)
        .groupBy(*PERIOD_COLUMNS, "column_no", *_SLOT_TYPES)
        .count()
        .withColumn("bare", trimmed("text"))
        .groupBy(
            *PERIOD_COLUMNS,
            F.get(F.lit(list(RAW_COLUMNS)), "column_no").alias("column_name")
        )
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(is_null).alias("null_rows"),
            count_rows_where(trimmed_text == "").alias("blank_rows"),
            count_rows_where(
                (trimmed_text != "") & (trimmed_text != F.col("text"))
            ).alias("padded_rows"),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )


def reconcile_staging(raw: DataFrame) -> DataFrame:
    """Count the raw rows that staging drops as diverted, drops as duplicates or keeps, per flight month and carrier."""
    version_counts = (
        clean(raw, details=(), also=["is_diverted"])
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_diverted").alias("diverted_versions"),
        )
    )
    non_diverted_count = F.col("versions") - F.col("diverted_versions")
    return version_counts.groupBy(flight_month(), "carrier_code").agg(
        F.sum("versions").alias("raw_rows"),
        F.sum("diverted_versions").alias("diverted_rows"),
        F.sum(F.greatest(non_diverted_count - 1, F.lit(0))).alias("duplicate_rows"),
        F.count_if(non_diverted_count > 0).alias("staged_rows"),
    )


def _has_multiple_values(column: ColumnOrName) -> Column:
    """Return an aggregate expression that is true if `column` has more than one distinct non-null value."""
    return F.min(column) != F.max(column)


def find_conflicting_flights(raw: DataFrame) -> DataFrame:
    """Find flights whose raw versions disagree on departure delay, cancellation or diversion.

    Conflicts are rare, so a cheap aggregation on the flight key's hash selects candidates first. Only their versions
    go through the distinct counts, which also remove false positives caused by hash collisions.
    """
    outcome_cols = ("dep_delay_min", "is_cancelled", "is_diverted")
    versions = clean(raw, details=(), also=[*outcome_cols, "run_id"]).withColumn(
        "flight_hash", F.xxhash64(*FLIGHT_KEY)
    )
    bitmask = F.expr(
        "int(is_cancelled) + 2 * int(is_diverted) + 4 * int(dep_delay_min IS NULL)"
    )
    candidates = (
        versions.groupBy("flight_hash")
        .agg(
            (
                _has_multiple_values(bitmask) | _has_multiple_values("dep_delay_min")
            ).alias("is_suspect")
        )
        .filter("is_suspect")
    )
    return (
        versions.join(candidates, "flight_hash", "semi")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct(F.struct(*outcome_cols)).alias("outcomes"),
            F.count_distinct("run_id").alias("loads"),
            F.min("dep_delay_min").alias("min_dep_delay"),
            F.max("dep_delay_min").alias("max_dep_delay"),
            _has_multiple_values(is_delayed("dep_delay_min")).alias("delayed_disputed"),
            _has_multiple_values("is_cancelled").alias("cancelled_disputed"),
            _has_multiple_values("is_diverted").alias("diverted_disputed"),
        )
        .filter("outcomes > 1")
    )
