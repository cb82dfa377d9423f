"""Build and persist the tables for the four report pages."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.periods import FIRST_PERIOD, LAST_PERIOD, Period
from gateclock.operators.marts import build_airline_mart, build_cause_mart
from gateclock.plans import building
from gateclock.plans.warehouse import Warehouse
from gateclock.reports import airlines, headline, monitoring, network
from gateclock.schemas import AIRPORTS, CARRIERS, Table

REPORT_CONTENTS = Table(
    "report_contents", "page string, table_name string, row_count bigint"
)


def build_report_pages(
    warehouse: Warehouse,
    first: Period,
    last: Period,
    carriers: Collection[str] = (),
    states: Collection[str] = (),
) -> dict[str, dict[str, DataFrame]]:
    """Build each page's tables from the published build only. Slicers filter every page except data quality."""
    build = building.get_published_build(warehouse)
    carrier_names = warehouse.lookup(CARRIERS)
    airports = warehouse.lookup(AIRPORTS)
    all_facts = build.read(building.MONTHLY_FACTS)
    loads = build.read(building.APPLIED_LOADS)
    facts = headline.apply_slicers(all_facts, carriers, states)
    if carriers or states:
        airline_mart = build_airline_mart(facts, carrier_names)
        cause_mart = build_cause_mart(facts)
    else:
        airline_mart = build.read(building.AIRLINE_MART)
        cause_mart = build.read(building.CAUSE_MART)
    return {
        "executive_summary": {
            "executive_kpis": headline.compute_kpis(facts),
            "on_time_trend": airlines.monthly_trend(airline_mart, first, last),
            "carrier_ranking": airlines.rank_carriers(facts, carrier_names),
            "cause_share": headline.cause_shares(cause_mart),
        },
        "airline_performance": {
            "carrier_scorecard": airlines.scorecard(airline_mart),
            "delay_minutes_by_carrier_cause": airlines.minutes_by_cause(airline_mart),
            "slicer_kpi_totals": headline.compute_kpis_by_slicer(facts),
        },
        "airport_delays": {
            "airport_map_points": network.map_points(facts, airports),
            "worst_airports": network.most_delayed_origins(facts, airports),
            "airport_summary": network.origin_summary(facts, airports),
        },
        "data_quality": {
            "data_quality_kpis": monitoring.coverage_kpis(all_facts),
            "rows_per_month": monitoring.rows_per_period(loads),
            "run_history": monitoring.rank_runs_newest_first(
                warehouse.load_runs(), loads
            ),
        },
    }


def refresh_reports(
    warehouse: Warehouse,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
    carriers: Collection[str] = (),
    states: Collection[str] = (),
) -> DataFrame:
    """Refresh the marts, write all report tables from that build in one commit, and return their row counts.

    An up-to-date build is reused. `first` and `last` set the range of the trend chart. Loads committed during the
    refresh do not appear in any of the tables.
    """
    update_marts = (
        building.refresh_marts
        if warehouse.store("marts").committed()
        else building.build_marts
    )
    update_marts(warehouse)
    pages = build_report_pages(warehouse, first, last, carriers, states)
    table_keys = [(page, name) for page, tables in pages.items() for name in tables]
    with warehouse.store("reports").begin() as batch:
        written_dfs = batch.write_all(
            {Table(name): pages[page][name] for page, name in table_keys}
        )
        row_counts = (
            df.agg(
                F.lit(page).alias("page"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for (page, name), df in zip(table_keys, written_dfs)
        )
        return batch.write(
            REPORT_CONTENTS, reduce(DataFrame.union, row_counts).coalesce(1)
        )


def read_stored_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the latest report tables keyed by name, or an empty dict before the first refresh."""
    batch = warehouse.store("reports").latest_batch()
    if batch is None:
        return {}
    return {
        row.table_name: batch.read(Table(row.table_name))
        for row in batch.read(REPORT_CONTENTS).collect()
    }
