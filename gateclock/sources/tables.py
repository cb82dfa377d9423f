"""Readers for the input tables, stored under one directory as `<table>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.schemas import FLIGHT_ARCHIVES, FLIGHT_EXTRACTS, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream, optionally limiting each micro-batch to `files_per_batch` files."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, whereas a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def repartition_to_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition to one partition per core if `df` has fewer partitions than the cluster has cores.

    Intended for tables with one file per row, which are small on disk but costly to process. Large scans are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, partitioned for parallel whole-file processing."""
    return repartition_to_cores(read_table(spark, data_dir, FLIGHT_EXTRACTS), "file_id")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded archives, partitioned for parallel extraction."""
    return repartition_to_cores(
        read_table(spark, data_dir, FLIGHT_ARCHIVES), "archive_id"
    )
