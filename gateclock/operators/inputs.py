"""Read staged flights and facts from a directory of input tables. Most queries start from these."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators.facts import build_flight_facts
from gateclock.operators.staging import DETAIL_COLUMNS, OUTCOME_COLUMNS, stage_flights
from gateclock.schemas import RAW_FLIGHTS
from gateclock.sources.tables import read_table


def read_flights(
    spark: SparkSession, data_dir: str, details: Collection[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Read and stage the flights in `data_dir`, including at least the `details` columns."""
    return stage_flights(read_table(spark, data_dir, RAW_FLIGHTS), details)


def read_facts(
    spark: SparkSession, data_dir: str, details: Collection[str] = OUTCOME_COLUMNS
) -> DataFrame:
    """Read the flights in `data_dir` as facts, with the measures derivable from the `details` columns."""
    return build_flight_facts(read_flights(spark, data_dir, details))
