"""A monthly airline scorecard, updated incrementally from new flights, reloads and corrections."""

from functools import partial

from pyspark.sql import DataFrame

from gateclock.functions.periods import in_months
from gateclock.operators.enrichment import with_carrier
from gateclock.operators.facts import build_flight_facts, on_time_pct, roll_up
from gateclock.operators.staging import (
    OUTCOME_COLUMNS,
    clean,
    clean_schema,
    deduplicate_flights,
    exclude_diverted,
    with_delay_flags,
)
from gateclock.schemas import Table
from gateclock.sources.flight_table import FlightTable
from gateclock.sources.store import Store
from gateclock.streaming.runner import process_available

# The currently counted version of each flight, with only the columns needed to tell if a new version supersedes it.
COUNTED_VERSIONS = FlightTable("counted_versions", clean_schema(OUTCOME_COLUMNS))
SCORECARD = Table(
    "airline_scorecard",
    "flight_month date, carrier_code string, carrier_name string, total_flights bigint, cancelled_flights bigint, "
    "delayed_flights bigint, on_time_flights bigint, on_time_pct double",
)


def update_scorecard(store: Store, carriers: DataFrame, arrived: DataFrame) -> None:
    """Upsert the cleaned rows in `arrived` into the counted versions, and recompute the affected months.

    Recomputing rather than incrementing the counts handles corrections and makes batch replays idempotent.
    """
    with store.begin() as batch:
        affected_months = COUNTED_VERSIONS.months_to_merge(store, arrived)
        merged_df = COUNTED_VERSIONS.write(
            batch,
            deduplicate_flights(
                COUNTED_VERSIONS.read(store, affected_months).unionByName(arrived)
            ),
        )
        monthly_df = roll_up(
            build_flight_facts(with_delay_flags(merged_df)),
            "flight_month",
            "carrier_code",
        )
        unchanged_df = store.read_latest(SCORECARD).filter(
            ~in_months("flight_month", affected_months)
        )
        recomputed_df = (
            with_carrier(monthly_df, carriers)
            .select("*", on_time_pct())
            .select(unchanged_df.columns)
        )
        batch.write(SCORECARD, unchanged_df.union(recomputed_df))


def follow_scorecard(store: Store, raw_stream: DataFrame, carriers: DataFrame) -> None:
    """Update the stored scorecard from a stream of raw rows."""
    cleaned_stream = clean(exclude_diverted(raw_stream), OUTCOME_COLUMNS)
    process_available(
        cleaned_stream,
        f"{store.root}/_progress",
        partial(update_scorecard, store, carriers),
    )
