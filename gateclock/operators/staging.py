"""Staging: clean and deduplicate the append-only raw table into one row per flight.

A raw row that has been cast, trimmed and renamed is a *version* of its flight. Six key columns identify the flight,
and the rest are *detail* columns. Deduplication keeps the non-diverted version that sorts first by the detail columns,
so the result does not depend on row order or on repeated loads.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions import flights as rules
from gateclock.functions.columns import ColumnOrName, any_null, built_once
from gateclock.functions.text import WHITE_SPACE, trimmed
from gateclock.operators.dedup import keep_first_partitioned
from gateclock.operators.sizing import cap_scan_partitions, estimate_partition_count
from gateclock.schemas import (
    CAUSE_COLUMNS,
    FLIGHT_KEY,
    RAW_FIELDS,
    ROUTE_KEY,
    SERVICE_KEY,
    RawField,
)

STAGED_VIEW = "staged_flights"

# Types of the staged columns that map directly to a raw field, in output order.
CLEAN_TYPES = {field.staged: field.type for field in RAW_FIELDS if field.staged} | {
    "is_cancelled": "boolean"
}
# All non-key columns, in tie-breaking order for deduplication.
DETAIL_COLUMNS = tuple(name for name in CLEAN_TYPES if name not in FLIGHT_KEY)
# Cumulative sets of detail columns needed for delay status, cancelled or on-time status, and delay causes.
DEPARTURE_COLUMNS = ("dep_delay_min",)
OUTCOME_COLUMNS = (*DEPARTURE_COLUMNS, "is_cancelled")
OUTCOME_AND_CAUSE_COLUMNS = (*OUTCOME_COLUMNS, *CAUSE_COLUMNS)


def get_dedup_columns(details: Collection[str]) -> list[str]:
    """Return the key and tie-breaker columns needed to determine the deduplicated values of `details`.

    Versions that tie through the last requested column are equal in all requested columns, so later columns can be
    pruned from the scan and shuffle.
    """
    tie_breakers = DETAIL_COLUMNS[
        : max(map(DETAIL_COLUMNS.index, details), default=-1) + 1
    ]
    return [name for name in CLEAN_TYPES if name in FLIGHT_KEY or name in tie_breakers]


def clean_schema(details: Collection[str] = DETAIL_COLUMNS) -> str:
    """Return the output schema of `clean` as a DDL string."""
    return ", ".join(
        f"{name} {CLEAN_TYPES[name]}" for name in get_dedup_columns(details)
    )


STAGED_SCHEMA = f"{clean_schema()}, is_delayed boolean, delay_category string"


def _clean_field(field: RawField) -> Column:
    value = F.col(field.name).cast(field.type)
    if field.staged == "is_cancelled":
        return rules.is_cancelled(value)
    if field.staged == "cancellation_code":
        return rules.cancellation_code(value)
    if field.type == "string" and field.staged != "flight_number":
        return trimmed(value)
    return value


@built_once
def _clean_columns() -> dict[str, Column]:
    columns = {
        field.staged: _clean_field(field) for field in RAW_FIELDS if field.staged
    }
    columns["is_diverted"] = ~rules.is_undiverted("diverted")
    return {name: column.alias(name) for name, column in columns.items()}


@built_once
def _detail_sort_columns() -> dict[str, Column]:
    return {name: F.asc_nulls_last(name) for name in DETAIL_COLUMNS}


@built_once
def _delay_flags(
    delayed_after_min: float, category_bounds: tuple[tuple[str, float], ...]
) -> dict[str, Column]:
    return {
        "is_delayed": rules.is_delayed("dep_delay_min", delayed_after_min),
        "delay_category": rules.delay_category("dep_delay_min", dict(category_bounds)),
    }


def exclude_diverted(raw_df: DataFrame) -> DataFrame:
    """Filter out raw rows flagged as diverted."""
    return raw_df.filter(rules.is_undiverted("diverted"))


def has_null_key(key_columns: Collection[str]) -> Column:
    """Return a predicate matching raw rows with a null in any of `key_columns`. Supports Parquet filter pushdown."""
    return any_null(field.name for field in RAW_FIELDS if field.staged in key_columns)


def clean(
    raw_df: DataFrame,
    details: Collection[str] = DETAIL_COLUMNS,
    also: Collection[str] = (),
) -> DataFrame:
    """Cast, trim and rename the raw columns. `also` lists extra columns to keep: cleaned, raw or `is_diverted`."""
    columns = _clean_columns()
    return raw_df.select(
        *(columns.get(name, name) for name in (*get_dedup_columns(details), *also))
    )


def version_order(versions: DataFrame) -> list[Column]:
    """Return the sort order for deduplication, in which the version to keep comes first."""
    available_columns = versions.columns
    return [
        sort_expr
        for name, sort_expr in _detail_sort_columns().items()
        if name in available_columns
    ]


def deduplicate_flights(
    versions: DataFrame, prefer: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first version of each flight, ordered by `prefer` and then by the detail columns.

    Large inputs are first repartitioned by `SERVICE_KEY` into partitions of bounded size, so that no task sorts an
    entire input split. Skewed service keys are partially deduplicated beforehand, in partitions of the same size.
    """
    order_by = [*prefer, *version_order(versions)]
    if not order_by:
        return versions.dropDuplicates(list(FLIGHT_KEY))
    # Flights on a route repeat the same codes and place names, so clustering them greatly improves shuffle compression.
    return keep_first_partitioned(
        versions,
        FLIGHT_KEY,
        order_by,
        deal_by=SERVICE_KEY,
        cluster_by=(*ROUTE_KEY, "carrier_code"),
    )


def with_delay_flags(
    flights: DataFrame,
    delayed_after_min: float = rules.DELAY_THRESHOLD_MIN,
    category_bounds: Mapping[str, float] = rules.CATEGORY_BOUNDS,
) -> DataFrame:
    """Derive `is_delayed` and `delay_category` from the departure delay, overwriting any existing values."""
    return flights.withColumns(
        _delay_flags(delayed_after_min, tuple(category_bounds.items()))
    )


def stage_flights(
    raw_df: DataFrame, details: Collection[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return one cleaned row per non-diverted flight, with delay flags.

    Only skewed service keys need more than one shuffle. Requesting a subset of `details` yields the same values for
    those columns with a narrower scan and shuffle.
    """
    flights = deduplicate_flights(clean(exclude_diverted(raw_df), details))
    return (
        with_delay_flags(flights)
        if "dep_delay_min" in get_dedup_columns(details)
        else flights
    )


def stage_as_view(raw_df: DataFrame, view_name: str = STAGED_VIEW) -> DataFrame:
    """Stage the raw rows, register the result as a session-scoped temp view, and return it."""
    flights = stage_flights(raw_df)
    flights.createOrReplaceTempView(view_name)
    return flights


def estimate_staging_partitions(raw_df: DataFrame) -> int | None:
    """Estimate the partition count for the sort in `staging_sql`, or return None to let Spark decide."""
    return cap_scan_partitions(
        raw_df.sparkSession,
        estimate_partition_count(clean(exclude_diverted(raw_df)), SERVICE_KEY),
    )


def _ranked_versions_sql(num_partitions: int | None) -> str:
    """Build SQL that adds a per-flight row number, `place`, to `versions`. Row 1 has the values of the version to keep.

    When `num_partitions` is set, the detail columns after the departure delay come from a separate window. Spark prunes
    it from queries that use none of them, giving the same narrow scan and shuffle as `get_dedup_columns`.
    """

    def build_window_sql(keys: Sequence[str], details: Sequence[str]) -> str:
        order_by = ", ".join(f"versions.{name} NULLS LAST" for name in details)
        return f"(PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

    if num_partitions is None:
        return f"SELECT *, row_number() OVER {build_window_sql(FLIGHT_KEY, DETAIL_COLUMNS)} AS place FROM versions"
    base_columns = get_dedup_columns(DEPARTURE_COLUMNS)
    keys = ("prefix", *FLIGHT_KEY)
    select_list = ", ".join(
        name if name in base_columns else f"first({name}) OVER whole AS {name}"
        for name in CLEAN_TYPES
    )
    repartitioned_sql = f"SELECT /*+ REPARTITION({num_partitions}, {', '.join(SERVICE_KEY)}) */ * FROM versions"
    hashed_sql = f"SELECT *, xxhash64({', '.join(FLIGHT_KEY)}) AS prefix FROM ({repartitioned_sql})"
    windowed_sql = f"SELECT prefix, {select_list} FROM ({hashed_sql}) AS versions WINDOW whole AS {build_window_sql(keys, DETAIL_COLUMNS)}"
    row_number_sql = f"row_number() OVER {build_window_sql(keys, [name for name in DETAIL_COLUMNS if name in base_columns])}"
    return f"SELECT * EXCEPT (prefix), {row_number_sql} AS place FROM ({windowed_sql}) AS versions"


def staging_sql(raw_query: str, num_partitions: int | None = None) -> str:
    """Build the Spark SQL equivalent of `stage_flights` over `raw_query`, since a catalog can only persist SQL views.

    `num_partitions` should be the result of `estimate_staging_partitions` for the same rows.
    """
    escaped_whitespace = "".join(
        rf"\u{ord(character):04x}" for character in WHITE_SPACE
    )

    def clean_field_sql(field: RawField) -> str:
        if field.staged == "is_cancelled":
            return f"{field.name} <=> 1"
        if field.type != "string" or field.staged == "flight_number":
            return field.name
        trimmed_sql = f"btrim({field.name}, '{escaped_whitespace}')"
        return (
            f"nullif({trimmed_sql}, '')"
            if field.staged == "cancellation_code"
            else trimmed_sql
        )

    select_list = ", ".join(
        f"{clean_field_sql(field)} AS {field.staged}"
        for field in RAW_FIELDS
        if field.staged
    )
    bounds = rules.CATEGORY_BOUNDS.items()
    when_clauses = " ".join(
        f"WHEN zeroifnull(dep_delay_min) <= {bound} THEN '{name}'"
        for name, bound in bounds
    )
    return f"""
        WITH versions AS (SELECT {select_list} FROM ({raw_query}) WHERE diverted IS NULL OR diverted = 0)
        SELECT
            * EXCEPT (place),
            (dep_delay_min > {rules.DELAY_THRESHOLD_MIN}) IS TRUE AS is_delayed,
            CASE {when_clauses} ELSE '{rules.UNBOUNDED_CATEGORY}' END AS delay_category
        FROM ({_ranked_versions_sql(num_partitions)})
        WHERE place = 1"""
