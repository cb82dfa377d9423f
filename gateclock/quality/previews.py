"""Preview the changes that pending files and lookup versions would make, without loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import first_match
from gateclock.functions.periods import in_months, collect_distinct_months
from gateclock.operators.staging import DETAIL_COLUMNS, clean
from gateclock.operators.totals import count_column, sum_by_keys
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import FLIGHT_KEY, ROUTE_KEY


def _fingerprint_rows(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each raw row's flight key, a `details` hash of its cleaned detail columns, and any `extra_columns`."""
    detail_columns = (*DETAIL_COLUMNS, "is_diverted")
    # xxhash64 skips nulls, so also hash the null flags to detect a value that moves to an adjacent column.
    fingerprint = F.xxhash64(*detail_columns, *map(F.isnull, detail_columns))
    cleaned = clean(raw, also=["is_diverted", *extra_columns])
    return cleaned.select(*FLIGHT_KEY, fingerprint.alias("details"), *extra_columns)


def _filter_matching_keys(
    df: DataFrame, other_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Return the rows of `df` whose keys occur in `other_df`, using a null-safe semi join."""
    # Null keys compare equal inside a struct. Leading with the hash speeds up the join's sorts.
    key_hash = F.xxhash64(*join_keys)
    key_struct = F.struct(*join_keys)
    known_keys = other_df.select(
        key_hash.alias("known_hash"), key_struct.alias("known_key")
    ).distinct()
    return df.join(
        known_keys,
        (key_hash == F.col("known_hash")) & (key_struct == F.col("known_key")),
        "semi",
    )


def count_overlap_with_stored(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the records in each file that are new flights, duplicates of a stored version, or corrections.

    The raw table is scanned once, only for the months in `records`, and only its keys and hashes are shuffled.
    """
    incoming = checkpoint_rows(
        _fingerprint_rows(records, "file_id")
        .groupBy("file_id", *FLIGHT_KEY, "details")
        .count()
    )
    raw_in_months = raw.filter(
        in_months("flightdate", collect_distinct_months(incoming, "flight_date"))
    )
    stored = checkpoint_rows(
        _filter_matching_keys(_fingerprint_rows(raw_in_months), incoming, FLIGHT_KEY)
    )

    def select_count_as(df: DataFrame, name: str) -> DataFrame:
        return df.select("file_id", F.col("count").alias(name))

    return sum_by_keys(
        ["file_id"],
        select_count_as(incoming, "records"),
        select_count_as(_filter_matching_keys(incoming, stored, FLIGHT_KEY), "known"),
        select_count_as(
            _filter_matching_keys(incoming, stored, (*FLIGHT_KEY, "details")), "repeats"
        ),
    ).selectExpr(
        "file_id",
        "records",
        "records - known AS new_records",
        "repeats",
        "known - repeats AS corrections",
    )


def diff_lookup_entries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each `entry_code` (the lookup's first column) that is `added`, `dropped` or `changed` in `new_df`."""
    key, *_ = columns = old_df.columns
    counts = sum_by_keys(
        columns,
        old_df.select("*", count_column("before")),
        new_df.select("*", count_column("after")),
    )
    change_type = first_match(
        {
            "added": F.sum("before") == 0,
            "dropped": F.sum("after") == 0,
            "changed": F.bool_or(F.col("before") != F.col("after")),
        }
    )
    return (
        counts.groupBy(F.col(key).alias("entry_code"))
        .agg(change_type.alias("change"))
        .filter(F.isnotnull("change"))
    )


def count_flights_per_code(flights: DataFrame) -> DataFrame:
    """Count flights per carrier code and airport code. A flight counts once for each distinct airport it uses."""
    origin, dest = ROUTE_KEY

    def build_entry(lookup_name: str, code: Column) -> Column:
        return F.struct(
            F.lit(lookup_name).alias("lookup_name"), code.alias("entry_code")
        )

    entries = F.array(
        build_entry("carriers", F.col("carrier_code")),
        build_entry("airports", F.col(origin)),
        build_entry("airports", F.nullif(dest, origin)),
    )
    return (
        flights.select(F.inline(entries))
        .groupBy("lookup_name", "entry_code")
        .agg(F.count("*").alias("flights"))
    )
