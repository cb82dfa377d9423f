"""Entry points that run an end-to-end job on a folder of input tables and return a summary read from its output.

Each job uses the warehouse at `output_dir`, or creates one in the cluster's shared folder.
"""

from contextlib import suppress
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateclock.functions.clock import timestamp_ntz_literal
from gateclock.functions.columns import first_match
from gateclock.functions.periods import Period, flight_month, in_months, period_between
from gateclock.operators.totals import count_column, sum_by_keys
from gateclock.plans import building, housekeeping, loading, monthly, reporting, upkeep
from gateclock.plans.runs import recorded_run, task_log
from gateclock.plans.warehouse import Catalog, Warehouse
from gateclock.quality.gates import DataCheckError
from gateclock.runtime import checkpoint_rows, resolve_output_folder
from gateclock.schemas import (
    AIRPORTS,
    CARRIERS,
    LOAD_RUNS,
    LOOKUP_FILES,
    PERIOD_COLUMNS,
    RAW_FLIGHTS,
)
from gateclock.sources.archives import ARCHIVES
from gateclock.sources.deliveries import EXTRACTS
from gateclock.sources.tables import read_archives, read_extracts, read_table

# Incremental jobs treat rows loaded on or after this date as new.
NEW_LOADS_FROM = date(2025, 1, 1)

# Maps each catalog view to the column that is summed as a control total to verify its contents.
CONTROL_COLUMNS = {
    "staging.stg_flights": "dep_delay_min",
    "marts.mart_airline_performance": "on_time_flights",
    "marts.mart_airport_delays": "delayed_departures",
    "marts.mart_delay_causes": "total_delay_min",
}


def _warehouse(spark: SparkSession, data_dir: str, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, output_dir), base_dir=data_dir)


def _loaded_before(cutoff_date: date) -> Column:
    return F.col("loaded_at") < timestamp_ntz_literal(cutoff_date)


def monthly_load_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
    month: int | None = None,
    anchor: date = date(2023, 7, 1),
) -> DataFrame:
    """Run the monthly pipeline from archives to tested marts, and return the stored airline mart.

    Processes the given `year` and `month`, defaulting to the month before `anchor`.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    return monthly.run_month(
        warehouse, read_archives(spark, data_dir), year, month, anchor
    ).marts.airline


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: Period = Period(2023, 1),
    last: Period = Period(2023, 12),
) -> DataFrame:
    """Backfill a range of months in one job, and return each month's outcome with its raw row and mart flight counts.

    A month is `missing` if it has no archives, `failed` if all were rejected, `partial` if some were, and `loaded`
    otherwise.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    result = monthly.backfill(warehouse, read_archives(spark, data_dir), first, last)
    mart_months = result.marts.airline.select(
        F.year("flight_month"), F.month("flight_month"), "total_flights"
    )
    stored_totals = sum_by_keys(
        PERIOD_COLUMNS,
        warehouse.raw_flights()
        .filter(period_between(first, last))
        .select(*PERIOD_COLUMNS, count_column("raw_rows")),
        mart_months.toDF(*PERIOD_COLUMNS, "mart_flights"),
    )
    return result.periods.join(stored_totals, list(PERIOD_COLUMNS), "left").fillna(
        0, ["raw_rows", "mart_flights"]
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load half of the archives, stop, then resume from the last commit. Returns each archive's final state.

    The status is `loaded` or the first error: `bad_name`, `bad_zip`, `no_csv`, `missing_columns`, `too_few_lines` or
    `bad_value`. Row counts and delay sums are read back from the raw table to expose missing or duplicated files.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    archives = read_archives(spark, data_dir)
    loading.load_history(warehouse, archives, steps=2, stop_after=1, land=False)
    loading.load_history(warehouse, archives, land=False)
    stored_totals = (
        warehouse.appended_flights(ARCHIVES)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("stored_rows"), F.sum("depdelay").alias("dep_delay_sum")
        )
    )
    return (
        warehouse.file_audit(ARCHIVES)
        .select("file_id", *PERIOD_COLUMNS, "status")
        .join(stored_totals, "file_id", "left")
        .fillna(0, "stored_rows")
        .withColumnRenamed("file_id", "archive_id")
    )


def append_raw_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every valid CSV to the raw table, and return each period's initial, loaded and final row counts.

    Records are partitioned by their file's period regardless of flight date. A redelivered file is appended again.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    with recorded_run(warehouse, "manual", "load") as run:
        audit = loading.load_files(
            warehouse, read_extracts(spark, data_dir), EXTRACTS, run, land=False
        )
    raw_measures = warehouse.raw_flights().select(
        *PERIOD_COLUMNS,
        (F.col("run_id") != run.run_id).cast("bigint").alias("rows_before"),
        count_column("rows_after"),
        F.col("depdelay").alias("dep_delay_sum"),
    )
    load_measures = audit.filter("status = 'loaded'").select(
        *PERIOD_COLUMNS,
        count_column("files_loaded"),
        F.col("loaded_rows").alias("rows_loaded"),
    )
    return (
        sum_by_keys(PERIOD_COLUMNS, raw_measures, load_measures)
        .filter("rows_after > 0")
        .select(
            *PERIOD_COLUMNS,
            "rows_before",
            "files_loaded",
            "rows_loaded",
            "rows_after",
            "dep_delay_sum",
        )
    )


def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and load the delivered CSV files, and return the new audit rows.

    A file is `rejected` if it fails validation, `load_failed` if it has a bad value, and `loaded` otherwise. Validation
    counts lines and loading counts records, so `row_difference` is the number of empty lines and quoted line breaks.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    with recorded_run(warehouse, "manual") as run:
        audit = loading.load_files(
            warehouse, read_extracts(spark, data_dir), EXTRACTS, run
        )
    status = F.col("status")
    outcome = first_match(
        {"loaded": status == "loaded", "load_failed": status == "bad_value"},
        otherwise="rejected",
    )
    return audit.select(
        "file_id",
        *PERIOD_COLUMNS,
        outcome.alias("status"),
        "lake_path",
        "validated_rows",
        "loaded_rows",
        "row_difference",
    )


def restore_raw_from_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the delivered files, populate an empty raw table from the lake, and count its files and rows by period."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.lake.land_valid(read_extracts(spark, data_dir))
    loading.restore_from_lake(warehouse, warehouse.lake)
    by_period = warehouse.appended_flights().groupBy(*PERIOD_COLUMNS)
    return by_period.agg(
        F.count_distinct("file_id").alias("files_loaded"),
        F.count("*").alias("stored_rows"),
    )


def reload_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite both lookups with their latest editions, and return the union of their stored rows."""
    warehouse = _warehouse(spark, data_dir, output_dir)
    loading.replace_lookups(warehouse, read_table(spark, data_dir, LOOKUP_FILES))
    carriers, airports = (
        warehouse.lookup(table)
        .select(F.lit(table.name).alias("lookup_name"), "*")
        .withColumnsRenamed(
            {f"{prefix}_code": "entry_code", f"{prefix}_name": "entry_name"}
        )
        for table, prefix in ((CARRIERS, "carrier"), (AIRPORTS, "airport"))
    )
    return carriers.unionByName(airports, allowMissingColumns=True)


def materialize_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the three marts, and return their control totals per flight month.

    The airline and airport marts count the same flights, so their totals must reconcile in every month.
    """
    marts = building.build_marts(_warehouse(spark, data_dir, output_dir))
    month = "flight_month"
    return sum_by_keys(
        [month],
        marts.airline.select(
            month,
            count_column("airline_rows"),
            "total_flights",
            "delayed_flights",
            "on_time_flights",
        ),
        marts.airport.select(
            month,
            count_column("airport_rows"),
            "total_departures",
            "delayed_departures",
        ),
        marts.cause.select(month, count_column("cause_rows"), "total_delay_min"),
    )


def gated_mart_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts if the data tests pass, and return quarantined and published flight counts by month."""
    marts, quarantined = building.publish_tested_marts(
        _warehouse(spark, data_dir, output_dir)
    )
    published = marts.airline.select(
        "flight_month",
        F.col("total_flights").alias("published_flights"),
        F.col("on_time_flights").alias("published_on_time_flights"),
    )
    return sum_by_keys(
        ["flight_month"],
        quarantined.select(flight_month(), count_column("quarantined_flights")),
        published,
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = NEW_LOADS_FROM,
) -> DataFrame:
    """Build the marts from loads before `new_from`, then refresh only the months affected by the remaining loads.

    Returns the stored airline mart, with `month_touched` flagging the months that the refresh rebuilt.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    building.build_marts(
        warehouse, warehouse.raw_flights().filter(_loaded_before(new_from))
    )
    affected_months = building.refresh_marts(warehouse)
    return building.read_published_marts(warehouse).airline.withColumn(
        "month_touched", in_months("flight_month", affected_months)
    )


def upsert_latest_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = NEW_LOADS_FROM,
) -> DataFrame:
    """Build the current flights table from loads before `new_from`, upsert the rest, and return the stored table."""
    warehouse = _warehouse(spark, data_dir, output_dir)
    store = warehouse.store("current")
    raw = warehouse.raw_flights()
    upkeep.upsert_latest_versions(store, raw.filter(_loaded_before(new_from)))
    upkeep.upsert_latest_versions(store, raw.filter(~_loaded_before(new_from)))
    return upkeep.read_current_flights(store)


def compact_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the raw table without exact duplicates, and return each flight month's row counts before and after.

    Rows are partitioned by flight month; `rows_refiled` counts those originally loaded under a different period.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    raw = warehouse.raw_flights()
    compacted = upkeep.compact(warehouse.store("compacted"), raw)
    month = flight_month("flightdate")
    matches_load_period = F.equal_null(F.year(month), "period_year") & F.equal_null(
        F.month(month), "period_month"
    )
    return sum_by_keys(
        ["flight_month"],
        raw.select(month, count_column("rows_before")),
        compacted.select(
            month,
            count_column("rows_after"),
            (~matches_load_period).cast("bigint").alias("rows_refiled"),
        ),
    )


def report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all tables for the four report pages from one build, and return each table's page and row count."""
    return reporting.refresh_reports(_warehouse(spark, data_dir, output_dir))


def _read_catalog_totals(spark: SparkSession, phase: str) -> DataFrame:
    """Query each catalog view by name and snapshot its monthly row counts and control totals."""

    def compute_totals(view_name: str, control_column: str) -> DataFrame:
        df = spark.table(view_name)
        month = "flight_month" if "flight_month" in df.columns else flight_month()
        by_month = df.groupBy(
            F.lit(phase).alias("phase"), F.lit(view_name).alias("relation_name"), month
        )
        return by_month.agg(
            F.count("*").alias("row_count"),
            F.sum(control_column).cast("double").alias("control_total"),
        )

    return checkpoint_rows(
        reduce(DataFrame.union, starmap(compute_totals, CONTROL_COLUMNS.items()))
    )


def publish_catalog_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = NEW_LOADS_FROM,
) -> DataFrame:
    """Populate a new warehouse in two loads, and return the monthly totals of its catalog views for each `phase`.

    The `first` build covers loads before `new_from`. The remaining loads are then appended and a build is `stopped`
    after one mart, so the staging view includes the new rows but the marts do not. After the `second` build, the two
    earlier builds are deleted.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir), catalog=Catalog()
    )
    raw = read_table(spark, data_dir, RAW_FLIGHTS)
    with warehouse.store("lookups").begin() as batch:
        batch.write_all(
            {
                lookup: read_table(spark, data_dir, lookup)
                for lookup in (CARRIERS, AIRPORTS)
            }
        )

    loading.append_rows(warehouse, raw.filter(_loaded_before(new_from)))
    building.build_marts(warehouse)
    first_totals = _read_catalog_totals(spark, "first")

    loading.append_rows(warehouse, raw.filter(~_loaded_before(new_from)))
    building.build_draft_mart(warehouse, building.AIRLINE_MART)
    stopped_totals = _read_catalog_totals(spark, "stopped")

    building.build_marts(warehouse)
    housekeeping.delete_expired_folders(warehouse)
    return first_totals.union(stopped_totals).union(
        _read_catalog_totals(spark, "second")
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ids: list[int] | None = None,
) -> DataFrame:
    """Build the marts, roll back `run_ids` (the failed runs by default), and return monthly totals before and after.

    Flights also loaded by another run are retained. Months with no remaining flights are removed from the marts.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    if run_ids is None:
        failed_runs = (
            read_table(spark, data_dir, LOAD_RUNS)
            .filter("run_status = 'failed'")
            .select("run_id")
        )
        run_ids = [run.run_id for run in failed_runs.collect()]
    marts_before = building.build_marts(warehouse)
    housekeeping.roll_back(warehouse, run_ids)
    marts_after = building.read_published_marts(warehouse)
    month = "flight_month"
    return sum_by_keys(
        [month],
        warehouse.withdrawn_flights().select(
            flight_month("flightdate"), count_column("rows_withdrawn")
        ),
        warehouse.raw_flights().select(
            flight_month("flightdate"), count_column("rows_kept")
        ),
        marts_before.airline.select(
            month, F.col("total_flights").alias("flights_before")
        ),
        marts_after.airline.select(
            month, F.col("total_flights").alias("flights_after"), "on_time_flights"
        ),
        marts_after.airport.select(month, "delayed_departures"),
        marts_after.cause.select(month, "total_delay_min"),
    )


def _exit_at_load(task: str) -> None:
    if task == "load":
        raise SystemExit


def run_task_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: Period = Period(2023, 9),
    repeated: Period = Period(2023, 6),
) -> DataFrame:
    """Execute three monthly runs, and return the status of each task from the stored log.

    One run processes the month `first` and two process the month `repeated`. The earlier of those two is killed when
    its load task starts, so its status remains `running`. A run that fails a data check does not block the others.
    """
    warehouse = _warehouse(spark, data_dir, output_dir)
    archives = read_archives(spark, data_dir)
    for period, on_task in ((first, None), (repeated, _exit_at_load), (repeated, None)):
        with suppress(DataCheckError, SystemExit):
            monthly.run_month(
                warehouse, archives, period.year, period.month, on_task=on_task
            )
    run_no = F.dense_rank().over(Window.orderBy("run_id")).alias("run_no")
    return task_log(warehouse).select(
        run_no, "task_name", "task_status", "run_status", "row_count"
    )
