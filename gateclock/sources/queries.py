"""Entry points that unpack, read and land the delivered files from a folder of input tables.

Output is written under `output_dir`, which defaults to a new folder in the cluster's shared folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from gateclock.runtime import resolve_output_folder
from gateclock.schemas import Table
from gateclock.sources import deliveries
from gateclock.sources.archives import unpack_to_folder
from gateclock.sources.lake import Lake
from gateclock.sources.store import Store
from gateclock.sources.tables import read_archives, read_extracts

log = logging.getLogger(__name__)

UNPACKED_ARCHIVES = Table("unpacked_archives")
SCANNED_FILES = Table("scanned_files", partition_by=("fault",))
FILE_FAULTS = Table("file_faults")
BAD_VALUES = Table("bad_values")


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive's CSV to the `landing` folder and return each archive's status, size and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    receipts_df = unpack_to_folder(read_archives(spark, data_dir), f"{folder}/landing")
    return Store(spark, f"{folder}/receipts").save(UNPACKED_ARCHIVES, receipts_df)


def validate_extracts(
    spark: SparkSession, data_dir: str, min_lines: int = deliveries.MIN_DATA_LINES
) -> DataFrame:
    """Return each file's missing columns, data line count and status. Use `gates.require_valid_files` to enforce it."""
    validated_df = deliveries.validate(read_extracts(spark, data_dir), min_lines)
    return validated_df.selectExpr("file_id", "missing_columns", "data_lines", "status")


def tolerant_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the typed records of all readable files, in any column layout. Record rejected files in `file_faults`."""
    folder = resolve_output_folder(spark, output_dir)
    parsed_df = deliveries.read_flights_and_faults(read_extracts(spark, data_dir))
    scanned_df = Store(spark, f"{folder}/scan").save(SCANNED_FILES, parsed_df)
    quarantine = Store(spark, f"{folder}/quarantine")
    quarantine.save(
        FILE_FAULTS,
        scanned_df.filter("fault IS NOT NULL").select("file_id", "fault", "detail"),
    )
    log.info(
        "Files that yield no rows are listed in %s/%s",
        quarantine.root,
        FILE_FAULTS.name,
    )
    return scanned_df.filter("fault IS NULL").drop("fault", "detail")


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the record number, column and raw value of every field that prevents a file from loading."""
    quarantine = Store(spark, f"{resolve_output_folder(spark, output_dir)}/quarantine")
    return quarantine.save(
        BAD_VALUES, deliveries.bad_values(read_extracts(spark, data_dir))
    )


def land_raw_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the files that pass validation and return the updated lake inventory."""
    lake = Lake(spark, f"{resolve_output_folder(spark, output_dir)}/lake")
    lake.land_valid(read_extracts(spark, data_dir))
    return lake.inventory()
