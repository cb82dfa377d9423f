"""Expose the warehouse tables as views for SQL users and tools."""

from gateclock.operators.enrichment import enrich
from gateclock.operators.staging import STAGED_VIEW, stage_flights
from gateclock.plans.building import BUILT_TABLES, read_published_marts
from gateclock.plans.monthly import PERIOD_AUDIT, TEST_RESULTS
from gateclock.plans.reporting import read_stored_reports
from gateclock.plans.runs import task_log
from gateclock.plans.warehouse import FILE_AUDIT, WITHDRAWN_FLIGHTS, Warehouse
from gateclock.schemas import AIRPORTS, CARRIERS, LOAD_RUNS, RAW_FLIGHTS


def register_views(warehouse: Warehouse) -> list[str]:
    """Register temporary views over the currently committed snapshot of every layer, and return the view names."""
    raw = warehouse.raw_flights()
    carriers = warehouse.lookup(CARRIERS)
    airports = warehouse.lookup(AIRPORTS)
    flights = stage_flights(raw)
    views = {
        RAW_FLIGHTS.name: raw,
        CARRIERS.name: carriers,
        AIRPORTS.name: airports,
        STAGED_VIEW: flights,
        "enriched_flights": enrich(flights, carriers, airports),
        LOAD_RUNS.name: warehouse.load_runs(),
        "task_log": task_log(warehouse),
        WITHDRAWN_FLIGHTS.name: warehouse.withdrawn_flights(),
        FILE_AUDIT.name: warehouse.file_audit(),
        **{
            table.name: warehouse.store("runs").read_all(table)
            for table in (PERIOD_AUDIT, TEST_RESULTS)
        },
        **read_stored_reports(warehouse),
    }
    if warehouse.store("marts").committed():
        views |= {
            table.name: df
            for table, df in zip(BUILT_TABLES, read_published_marts(warehouse))
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
