"""Entry points that stream the available data in an input directory and return the table they maintain.

When rerun with the same `output_dir`, each resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.plans.warehouse import Warehouse
from gateclock.runtime import resolve_output_folder
from gateclock.schemas import CARRIERS, FLIGHT_EXTRACTS, PERIOD_COLUMNS, RAW_FLIGHTS
from gateclock.sources.deliveries import EXTRACTS
from gateclock.sources.store import Store
from gateclock.sources.tables import read_table, stream_table
from gateclock.streaming.file_ingest import ingest_new_files
from gateclock.streaming.monitor import LOAD_MONITOR, monitor_loads
from gateclock.streaming.scorecard import SCORECARD, follow_scorecard
from gateclock.streaming.staged import STAGED_FLIGHTS, update_staged_flights


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new file to the raw table exactly once, and summarise the stored rows per accepted file."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    ingest_new_files(
        warehouse, stream_table(spark, data_dir, FLIGHT_EXTRACTS, files_per_batch)
    )
    accepted_files_df = (
        warehouse.file_audit(EXTRACTS)
        .filter("status = 'loaded'")
        .select("file_id", *PERIOD_COLUMNS)
    )
    file_stats_df = (
        warehouse.appended_flights(EXTRACTS)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("flightdate").alias("first_flight_date"),
            F.max("flightdate").alias("last_flight_date"),
            F.sum("depdelay").alias("dep_delay_sum"),
        )
    )
    return accepted_files_df.join(file_stats_df, "file_id", "left").fillna(
        0, "stored_rows"
    )


def stream_staged_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return one staged row per flight, taken from the micro-batch in which the flight first arrived."""
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/staged")
    update_staged_flights(
        store, stream_table(spark, data_dir, RAW_FLIGHTS, files_per_batch)
    )
    return STAGED_FLIGHTS.read(store)


def stream_airline_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return monthly counts and on-time rate per carrier, matching the airline mart regardless of batching."""
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/scorecard")
    raw_stream = stream_table(spark, data_dir, RAW_FLIGHTS, files_per_batch)
    follow_scorecard(store, raw_stream, read_table(spark, data_dir, CARRIERS))
    return store.read_latest(SCORECARD)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return counts of raw rows with a null key, an unknown carrier or a late report for each load day."""
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/monitor")
    raw_stream = stream_table(spark, data_dir, RAW_FLIGHTS, files_per_batch)
    monitor_loads(store, raw_stream, read_table(spark, data_dir, CARRIERS))
    return store.read_latest(LOAD_MONITOR)
