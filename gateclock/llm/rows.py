"""Helpers for document keys, temporary column names and deterministic random numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build a non-null composite key of id and text hash, which distinguishes different texts that share an id."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a uniform value in the open interval (0, 1). It depends only on `seeds`, so task retries reproduce it."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(2**52)
