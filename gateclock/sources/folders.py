"""Read folders of ZIP or CSV files into the schemas of the whole-file input tables.

Flight files are listed but not loaded: a `location` column replaces their content column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.functions.periods import period_from_name
from gateclock.schemas import DELIVERY_COLUMNS


def _read_folder(
    spark: SparkSession, folder: str, pattern: str, extra_column: Column
) -> DataFrame:
    """Return each file's ID, name, UTC modification time and `extra_column`. The ID is stable until redelivery."""
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("path", "length", "modificationTime"),
        F.substring_index("path", "/", -1),
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01')"
        ),
        extra_column,
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.zip` files under `folder`, with the metadata columns of `flight_archives`."""
    return _read_folder(spark, folder, "*.zip", F.col("path")).toDF(
        "archive_id", "file_name", "fetched_at", "location"
    )


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `*_YEAR_MONTH.csv` files under `folder`, with the metadata columns of `flight_extracts`."""
    return (
        _read_folder(spark, folder, "*.csv", F.col("path"))
        .toDF("file_id", "file_name", "landed_at", "location")
        .withColumns(period_from_name("file_name", "csv"))
        .filter(F.isnotnull("period_year"))
        .select(*DELIVERY_COLUMNS, "location")
    )


def read_lookup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files `carriers.csv` and `airports.csv` under `folder`, with the columns of `lookup_files`."""
    editions_df = _read_folder(
        spark, folder, "{carriers,airports}.csv", F.col("content").cast("string")
    )
    return editions_df.toDF("edition_id", "file_name", "saved_at", "csv_text")
