"""Exactly-once ingestion of newly landed CSV files into the raw table."""

from pyspark.sql import DataFrame

from gateclock.plans.loading import load_new_extracts
from gateclock.plans.warehouse import Warehouse
from gateclock.sources.deliveries import MIN_DATA_LINES
from gateclock.sources.tables import repartition_to_cores
from gateclock.streaming.runner import process_available


def ingest_new_files(
    warehouse: Warehouse, file_stream: DataFrame, min_lines: int = MIN_DATA_LINES
) -> None:
    """Validate and append a stream of delivered files. The file audit records rejections and filters out replays."""

    def append_batch(files_df: DataFrame) -> None:
        load_new_extracts(
            warehouse,
            repartition_to_cores(files_df, "file_id"),
            "scheduled",
            min_lines,
            land=False,
        )

    process_available(file_stream, f"{warehouse.root}/loads/_progress", append_batch)
