"""Flight-level tables derived from the raw table: the latest version of each flight, and a compacted copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.operators.dedup import keep_first_partitioned
from gateclock.operators.staging import (
    clean,
    clean_schema,
    deduplicate_flights,
    with_delay_flags,
)
from gateclock.schemas import PERIOD_COLUMNS, RAW_COLUMNS, RAW_FLIGHTS, RAW_SERVICE_KEY
from gateclock.sources.flight_table import FlightTable
from gateclock.sources.store import Store

LATEST_VERSIONS = FlightTable(
    "latest_versions", f"{clean_schema()}, is_diverted boolean, loaded_at timestamp_ntz"
)
COMPACTED_FLIGHTS = FlightTable(
    "compacted_flights", RAW_FLIGHTS.schema, date_column="flightdate"
)


def upsert_latest_versions(store: Store, raw: DataFrame) -> None:
    """Upsert raw rows into the stored flights. A newer load inserts, updates or (if diverted) soft-deletes a flight.

    A soft-deleted flight is kept as a tombstone so that replaying an older load cannot restore it. Upserts are
    therefore idempotent and order-independent. An interrupted upsert leaves the table unchanged.
    """
    incoming = clean(raw, also=["is_diverted", "loaded_at"])
    with store.begin() as batch:
        stored = LATEST_VERSIONS.read(
            store, LATEST_VERSIONS.months_to_merge(store, incoming)
        )
        latest = deduplicate_flights(
            stored.unionByName(incoming),
            prefer=[F.desc("loaded_at"), F.asc("is_diverted")],
        )
        LATEST_VERSIONS.write(batch, latest)


def read_current_flights(store: Store) -> DataFrame:
    """Return the staged columns and load time of every flight whose latest version is not diverted."""
    flights = with_delay_flags(LATEST_VERSIONS.read(store).filter("NOT is_diverted"))
    return flights.selectExpr("* EXCEPT (is_diverted, loaded_at)", "loaded_at")


def compact(store: Store, raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows, keeping the earliest load, then write and return them partitioned by flight month."""
    load_order = ["loaded_at", *PERIOD_COLUMNS, "run_id"]
    cluster_keys = ["origin", "dest", "reporting_airline"]
    deduped = keep_first_partitioned(
        raw, RAW_COLUMNS, load_order, deal_by=RAW_SERVICE_KEY, cluster_by=cluster_keys
    )
    with store.begin() as batch:
        return COMPACTED_FLIGHTS.write(batch, deduped)
