"""Entry points for running the data tests and diagnostics on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.functions.periods import FIRST_PERIOD, LAST_PERIOD, Period
from gateclock.operators import marts
from gateclock.operators.facts import monthly_facts, roll_up
from gateclock.operators.inputs import read_facts, read_flights
from gateclock.operators.staging import OUTCOME_AND_CAUSE_COLUMNS
from gateclock.quality import arrivals, checks, consistency, naming, previews, raw_data
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import (
    AIRPORTS,
    CARRIERS,
    FLIGHT_EXTRACTS,
    LOOKUP_FILES,
    ORIGIN_LABEL_COLUMNS,
    RAW_FLIGHTS,
)
from gateclock.sources.deliveries import scan_flights
from gateclock.sources.lookups import read_latest_editions
from gateclock.sources.tables import read_extracts, read_table


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their nine key tests. `gates.require_tests_passed` enforces the result."""
    facts = checkpoint_rows(
        monthly_facts(read_flights(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS))
    )
    return checks.run_model_tests(
        checks.find_incomplete_flights(
            read_table(spark, data_dir, RAW_FLIGHTS), details=()
        ),
        marts.build_airline_mart(facts, read_table(spark, data_dir, CARRIERS)),
        marts.build_airport_mart(facts, read_table(spark, data_dir, AIRPORTS)),
        marts.build_cause_mart(facts),
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the three label columns. `gates.require_accepted_values` enforces the result."""
    grain = ("flight_month", *ORIGIN_LABEL_COLUMNS, *checks.FLIGHT_LABELS)
    facts = checkpoint_rows(
        roll_up(read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS), *grain)
    )
    return checks.run_label_tests(
        facts, marts.build_airport_mart(facts, read_table(spark, data_dir, AIRPORTS))
    )


def check_files_present(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
) -> DataFrame:
    """Check whether each expected month has a delivered file. `gates.require_files_present` enforces the result."""
    return arrivals.count_files_per_period(
        read_table(spark, data_dir, FLIGHT_EXTRACTS), first, last
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct column layouts of the delivered files, to show when the source schema changed."""
    return arrivals.summarize_header_layouts(
        read_table(spark, data_dir, FLIGHT_EXTRACTS)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, padding and cardinality of each raw column per loaded month.

    All rows are counted, including duplicates and diversions, so that an anomalous load can be traced to its source.
    """
    return raw_data.profile_columns(read_table(spark, data_dir, RAW_FLIGHTS))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with their staging outcomes, by flight month and carrier."""
    return raw_data.reconcile_staging(read_table(spark, data_dir, RAW_FLIGHTS))


def restated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights for which the version kept by deduplication affects the marts.

    These are the flights whose versions, including diverted ones, conflict on delay, cancellation or diversion.
    """
    return raw_data.find_conflicting_flights(read_table(spark, data_dir, RAW_FLIGHTS))


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with inconsistent times, delays, causes or cancellation fields, by month and carrier."""
    return consistency.summarize_rule_violations(
        read_flights(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS)
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes missing from the lookups, with the count and share of affected flights."""
    carriers = read_table(spark, data_dir, CARRIERS)
    airports = read_table(spark, data_dir, AIRPORTS)
    return naming.find_unmatched_codes(
        read_flights(spark, data_dir, details=()), carriers, airports
    )


def split_airport_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports whose inconsistent spellings split them across rows in the airport mart."""
    return naming.find_conflicting_labels(
        read_flights(spark, data_dir, ["origin_city", "origin_state"])
    )


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and corrected records in each readable delivered file, relative to the stored rows."""
    records = scan_flights(read_extracts(spark, data_dir))
    return previews.count_overlap_with_stored(
        records, read_table(spark, data_dir, RAW_FLIGHTS)
    )


def lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that reloading the lookups would add, drop or change, with the number of affected flights."""
    current = {
        lookup: read_table(spark, data_dir, lookup) for lookup in (CARRIERS, AIRPORTS)
    }
    reloaded = current | read_latest_editions(
        read_table(spark, data_dir, LOOKUP_FILES), current.keys()
    )
    carrier_diff, airport_diff = (
        previews.diff_lookup_entries(df, reloaded[lookup]).withColumn(
            "lookup_name", F.lit(lookup.name)
        )
        for lookup, df in current.items()
    )
    code_usage = previews.count_flights_per_code(
        read_flights(spark, data_dir, details=())
    )
    return (
        carrier_diff.union(airport_diff)
        .join(code_usage, ["lookup_name", "entry_code"], "left")
        .fillna(0, "flights")
    )
