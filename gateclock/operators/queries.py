"""Entry points that build the data model layers from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import marts
from gateclock.operators.enrichment import enrich
from gateclock.operators.inputs import read_facts, read_flights
from gateclock.operators.staging import OUTCOME_AND_CAUSE_COLUMNS, stage_as_view
from gateclock.schemas import AIRPORTS, CARRIERS, RAW_FLIGHTS
from gateclock.sources.tables import read_table


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per non-diverted flight and register the result as the temp view `staged_flights`."""
    return stage_as_view(read_table(spark, data_dir, RAW_FLIGHTS))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged flights with the carrier's name and group and both airports' names and coordinates."""
    carriers = read_table(spark, data_dir, CARRIERS)
    airports = read_table(spark, data_dir, AIRPORTS)
    return enrich(read_flights(spark, data_dir), carriers, airports)


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly airline mart, ranked by month and then on-time rate, both descending."""
    mart = marts.build_airline_mart(
        read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS),
        read_table(spark, data_dir, CARRIERS),
    )
    return marts.rank_newest_first(mart, "on_time_pct")


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly airport mart, ranked by month and then delay rate, both descending."""
    mart = marts.build_airport_mart(
        read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS),
        read_table(spark, data_dir, AIRPORTS),
    )
    return marts.rank_newest_first(mart, "delay_rate_pct")


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national delay cause mart, ranked by month in ascending order."""
    return marts.rank_oldest_first(
        marts.build_cause_mart(read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS))
    )
