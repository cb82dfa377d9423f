"""Incremental staging of raw rows, emitting each flight exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.operators.staging import (
    STAGED_SCHEMA,
    clean,
    deduplicate_flights,
    exclude_diverted,
    with_delay_flags,
)
from gateclock.schemas import FLIGHT_KEY
from gateclock.sources.flight_table import FlightTable
from gateclock.sources.store import Store
from gateclock.streaming.runner import process_available

STAGED_FLIGHTS = FlightTable("staged_flights", STAGED_SCHEMA, appends=True)


def append_unseen_flights(store: Store, arrived: DataFrame) -> None:
    """Deduplicate the cleaned rows in `arrived` and append only new flights. Existing flights are never updated.

    Existing keys are unioned into the deduplication with top priority, which avoids the extra shuffle of an anti-join.
    """
    with store.begin() as batch:
        existing_df = STAGED_FLIGHTS.read(
            store, STAGED_FLIGHTS.months_to_merge(store, arrived)
        )
        existing_keys_df = existing_df.select(
            *FLIGHT_KEY, F.lit(True).alias("is_stored")
        )
        versions_df = arrived.withColumn("is_stored", F.lit(False)).unionByName(
            existing_keys_df, allowMissingColumns=True
        )
        new_flights_df = deduplicate_flights(
            versions_df, prefer=[F.desc("is_stored")]
        ).filter("NOT is_stored")
        STAGED_FLIGHTS.write(batch, with_delay_flags(new_flights_df))


def update_staged_flights(store: Store, raw_stream: DataFrame) -> None:
    """Update the staged flights table from a stream of raw rows."""
    process_available(
        clean(exclude_diverted(raw_stream)),
        f"{store.root}/_progress",
        partial(append_unseen_flights, store),
    )
