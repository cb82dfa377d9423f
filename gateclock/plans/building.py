"""Build the stored marts: full rebuilds, quality-gated builds and incremental refreshes of the affected months.

A build shuffles the flights once to aggregate the monthly facts, then derives the three marts from those facts. All
tables in a build are committed atomically, so readers never see marts from different builds. Once a build has passed
the quality gate, later builds and refreshes are also gated until the gate is explicitly disabled.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.clock import timestamp_ntz_literal
from gateclock.functions.periods import Months, in_months, collect_distinct_months
from gateclock.operators.facts import COUNT_MEASURES, MINUTE_MEASURES, monthly_facts
from gateclock.operators.marts import (
    CAUSES_WITH_SHARE,
    build_airline_mart,
    build_airport_mart,
    build_cause_mart,
)
from gateclock.operators.staging import (
    OUTCOME_AND_CAUSE_COLUMNS,
    STAGED_SCHEMA,
    stage_flights,
    stage_as_view,
    exclude_diverted,
)
from gateclock.plans import catalog_views
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.checks import (
    complete_rows,
    find_incomplete_flights,
    run_model_tests,
)
from gateclock.quality.gates import require_tests_passed, require_unique_codes
from gateclock.reports.monitoring import load_totals
from gateclock.runtime import run_concurrently
from gateclock.schemas import AIRPORTS, CARRIERS, CAUSE_COLUMNS, Table
from gateclock.sources.store import Batch


def _columns_ddl(names: Iterable[str], column_type: str) -> str:
    return ", ".join(f"{name} {column_type}" for name in names)


MONTHLY_FACTS = Table(
    "monthly_facts",
    "flight_month date, carrier_code string, origin_airport_code string, origin_city string, origin_state string, "
    f"{_columns_ddl(COUNT_MEASURES, 'bigint')}, {_columns_ddl(MINUTE_MEASURES, 'double')}",
)
AIRLINE_MART = Table(
    "airline_performance",
    f"flight_month date, carrier_code string, carrier_name string, carrier_group string, {_columns_ddl(COUNT_MEASURES, 'bigint')}, "
    "on_time_pct double, cancellation_pct double, avg_delay_min_delayed double, "
    + _columns_ddl(
        [*(f"total_{minutes}" for minutes in CAUSE_COLUMNS), "on_time_pct_mom_change"],
        "double",
    ),
)
AIRPORT_MART = Table(
    "airport_delays",
    "flight_month date, origin_airport_code string, origin_airport_name string, origin_city string, "
    "origin_state string, origin_lat double, origin_lon double, total_departures bigint, delayed_departures bigint, "
    "delay_rate_pct double, avg_delay_min double, dominant_delay_cause string",
)
CAUSE_MART = Table(
    "delay_causes",
    "flight_month date, "
    + _columns_ddl(
        [
            *CAUSE_COLUMNS,
            "total_delay_min",
            *(f"{cause}_pct" for cause in CAUSES_WITH_SHARE),
        ],
        "double",
    ),
)
# The `load_totals` of the raw rows that a build has processed.
APPLIED_LOADS = Table(
    "applied_loads",
    "run_id bigint, loaded_at timestamp_ntz, period_year int, period_month int, "
    + _columns_ddl(["raw_rows", "late_rows", "undated_rows"], "bigint"),
)
QUARANTINED_FLIGHTS = Table(
    "quarantined_flights", f"{STAGED_SCHEMA}, failed_columns array<string>"
)

MART_TABLES = (AIRLINE_MART, AIRPORT_MART, CAUSE_MART)
BUILT_TABLES = (MONTHLY_FACTS, *MART_TABLES)


class Marts(NamedTuple):
    """The stored tables of one build."""

    facts: DataFrame
    airline: DataFrame
    airport: DataFrame
    cause: DataFrame


class BuildMetadata(NamedTuple):
    """A build's quality gate setting, lookup hash and excluded (rolled-back) run IDs."""

    is_gated: bool = False
    lookup_digest: int | None = None
    withdrawn_runs: Sequence[int] = ()


def _read_build_metadata(build: Batch | None) -> BuildMetadata:
    return BuildMetadata(**build.read_notes()) if build else BuildMetadata()


def get_published_build(warehouse: Warehouse) -> Batch:
    """Return the latest committed build."""
    build = warehouse.store("marts").latest_batch()
    if build is None:
        raise FileNotFoundError(f"No marts have been built in {warehouse.root}")
    return build


def read_published_marts(warehouse: Warehouse) -> Marts:
    """Read the tables of the latest committed build."""
    return Marts(*map(get_published_build(warehouse).read, BUILT_TABLES))


def refresh_catalog_views(warehouse: Warehouse) -> None:
    """Point all catalog views at the latest committed data, if the warehouse has a catalog."""
    if warehouse.catalog:
        catalog_views.refresh_staging_view(warehouse)
        catalog_views.refresh_mart_views(
            warehouse, get_published_build(warehouse), MART_TABLES
        )


def _build_monthly_facts(raw: DataFrame) -> DataFrame:
    return monthly_facts(stage_flights(raw, OUTCOME_AND_CAUSE_COLUMNS))


def _compute_marts(warehouse: Warehouse, facts: DataFrame) -> dict[Table, DataFrame]:
    return {
        AIRLINE_MART: build_airline_mart(facts, warehouse.lookup(CARRIERS)),
        AIRPORT_MART: build_airport_mart(facts, warehouse.lookup(AIRPORTS)),
        CAUSE_MART: build_cause_mart(facts),
    }


def _validate_and_hash_lookups(warehouse: Warehouse) -> int | None:
    """Return a combined hash of both lookup tables. Raises `DataCheckError` if either has duplicate codes."""

    def hash_entries(lookup: Table) -> DataFrame:
        entries = warehouse.lookup(lookup)
        row_hashes = entries.select(
            F.lit(lookup.name), entries.columns[0], F.xxhash64(F.to_json(F.struct("*")))
        )
        return row_hashes.toDF("lookup_name", "entry_code", "hash").dropna(
            subset="entry_code"
        )

    by_code = (
        hash_entries(CARRIERS)
        .union(hash_entries(AIRPORTS))
        .groupBy("lookup_name", "entry_code")
    )
    codes = by_code.agg(F.count("*").alias("entries"), F.max("hash").alias("hash"))
    duplicate_count, digest = codes.agg(
        F.count_if(F.col("entries") > 1), F.bit_xor("hash")
    ).first()
    if duplicate_count:
        require_unique_codes(codes)
    return digest


def check_marts(raw: DataFrame, marts: Marts) -> DataFrame:
    """Run the nine data tests on marts built from `raw`, materializing the results to avoid recomputation."""
    test_results = run_model_tests(
        find_incomplete_flights(raw, details=()),
        marts.airline,
        marts.airport,
        marts.cause,
    )
    return raw.sparkSession.createDataFrame(
        test_results.toArrow(), test_results.schema
    ).coalesce(1)


def filter_published_rows(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> DataFrame:
    """Return the raw rows in scope for the published marts: complete rows for a gated build, otherwise all rows."""
    raw = warehouse.raw_flights() if raw is None else raw
    return (
        complete_rows(raw)
        if _read_build_metadata(get_published_build(warehouse)).is_gated
        else raw
    )


def check_published(warehouse: Warehouse, raw: DataFrame | None = None) -> DataFrame:
    """Run the nine data tests on the published marts and their source flights."""
    return check_marts(
        filter_published_rows(warehouse, raw), read_published_marts(warehouse)
    )


def _publish_build(
    warehouse: Warehouse,
    batch: Batch,
    raw: DataFrame,
    new_rows: DataFrame,
    retained: Mapping[Table, DataFrame],
    is_gated: bool,
) -> Marts:
    """Commit a build from `raw` and the rows `retained` from the previous build, recording `new_rows` as applied."""
    source_rows = complete_rows(raw) if is_gated else raw
    rebuilt = {
        MONTHLY_FACTS: _build_monthly_facts(source_rows),
        APPLIED_LOADS: load_totals(new_rows),
    }
    if is_gated:
        rebuilt[QUARANTINED_FLIGHTS] = find_incomplete_flights(raw)
    merged = {
        table: df.unionByName(retained[table]) if retained else df
        for table, df in rebuilt.items()
    }

    with batch:
        steps = [
            partial(_validate_and_hash_lookups, warehouse),
            partial(batch.write_all, merged),
        ]
        lookup_digest, (facts, *_) = run_concurrently(warehouse.spark, steps)
        marts = Marts(facts, *batch.write_all(_compute_marts(warehouse, facts)))
        if is_gated:
            require_tests_passed(check_marts(source_rows, marts))
        batch.write_notes(
            BuildMetadata(
                is_gated, lookup_digest, sorted(warehouse.withdrawn_runs())
            )._asdict()
        )
    refresh_catalog_views(warehouse)
    return marts


def build_marts(
    warehouse: Warehouse, raw: DataFrame | None = None, gated: bool | None = None
) -> Marts:
    """Rebuild the marts from `raw` (the full raw table by default) and register the staging view.

    `gated` defaults to the previous build's setting. A duplicate lookup code raises `DataCheckError` and leaves the
    previous build published.
    """
    store = warehouse.store("marts")
    batch = store.begin()
    raw = warehouse.raw_flights() if raw is None else raw
    stage_as_view(raw)
    return _publish_build(
        warehouse,
        batch,
        raw,
        raw,
        {},
        _read_build_metadata(store.latest_batch()).is_gated if gated is None else gated,
    )


def publish_tested_marts(warehouse: Warehouse) -> tuple[Marts, DataFrame]:
    """Build the marts, quarantining flights with a missing key, and publish only if the data tests pass.

    Returns the marts and the quarantined flights. A failed test raises and leaves the previous build published.
    """
    return build_marts(warehouse, gated=True), get_published_build(warehouse).read(
        QUARANTINED_FLIGHTS
    )


def build_draft_mart(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Preview one mart by writing it to an uncommitted batch, which is never visible to readers."""
    df = _compute_marts(warehouse, _build_monthly_facts(warehouse.raw_flights()))[mart]
    return warehouse.store("marts").begin().write(mart, df)


def find_unapplied_rows(
    raw: DataFrame, applied_loads: DataFrame
) -> tuple[DataFrame, int] | None:
    """Return the rows loaded after the high watermark of `applied_loads`, and their count.

    Parquet predicate pushdown on `loaded_at` skips older rows, and the total row count comes from the file footers.
    Returns None if the new and applied counts do not add up to that total, which means rows were added with an old
    timestamp or removed.
    """
    high_watermark, applied_count = applied_loads.agg(
        F.max("loaded_at"), F.zeroifnull(F.sum("raw_rows"))
    ).first()
    new_rows = (
        raw
        if high_watermark is None
        else raw.filter(F.col("loaded_at") > timestamp_ntz_literal(high_watermark))
    )
    new_count, total_count = run_concurrently(
        raw.sparkSession, [new_rows.count, raw.count]
    )
    return (new_rows, new_count) if applied_count + new_count == total_count else None


def refresh_marts(warehouse: Warehouse, raw: DataFrame | None = None) -> Months:
    """Restage only the flight months affected by new or rolled-back loads, and return those months.

    The result matches a full rebuild because all versions of a flight fall in the same month, and all three marts are
    recomputed from the merged monthly facts with the current lookups. An up-to-date build is left unchanged.
    """
    store = warehouse.store("marts")
    batch = store.begin()
    previous_build = store.latest_batch()
    raw = warehouse.raw_flights() if raw is None else raw
    applied_loads = previous_build and warehouse.not_withdrawn(
        previous_build.read(APPLIED_LOADS)
    )
    unapplied = previous_build and find_unapplied_rows(raw, applied_loads)
    if unapplied is None:
        return collect_distinct_months(
            build_marts(warehouse, raw).facts, "flight_month"
        )

    (new_rows, new_count), metadata = unapplied, _read_build_metadata(previous_build)
    rolled_back_ids = warehouse.withdrawn_runs().difference(metadata.withdrawn_runs)
    if (
        not new_count
        and not rolled_back_ids
        and metadata.lookup_digest == _validate_and_hash_lookups(warehouse)
    ):
        refresh_catalog_views(warehouse)
        return set()

    rolled_back_rows = warehouse.withdrawn_flights().filter(
        F.col("run_id").isin(*rolled_back_ids)
    )
    affected_months = collect_distinct_months(
        exclude_diverted(new_rows.unionByName(rolled_back_rows)), "flightdate"
    )
    retained = {
        MONTHLY_FACTS: previous_build.read(MONTHLY_FACTS).filter(
            ~in_months("flight_month", affected_months)
        ),
        QUARANTINED_FLIGHTS: previous_build.read(QUARANTINED_FLIGHTS).filter(
            ~in_months("flight_date", affected_months)
        ),
        APPLIED_LOADS: applied_loads,
    }
    _publish_build(
        warehouse,
        batch,
        raw.filter(in_months("flightdate", affected_months)),
        new_rows,
        retained,
        metadata.is_gated,
    )
    return affected_months
