"""Roll back loads and clean up expired storage folders."""

from collections.abc import Iterable

from pyspark.sql import functions as F

from gateclock.functions.periods import Months
from gateclock.plans.building import refresh_catalog_views, refresh_marts
from gateclock.plans.upkeep import LATEST_VERSIONS
from gateclock.plans.warehouse import WITHDRAWN_FLIGHTS, Warehouse
from gateclock.sources.files import delete_if_owned
from gateclock.streaming.monitor import LOAD_MONITOR
from gateclock.streaming.scorecard import COUNTED_VERSIONS, SCORECARD

# Stores in which every batch fully overwrites the tables it writes.
_OVERWRITE_STORES = ("marts", "reports", "lookups", "compacted")
# The remaining stores, each mapped to the tables that its batches overwrite rather than append to.
_OVERWRITE_TABLES = {
    "current": [LATEST_VERSIONS.table],
    "scorecard": [COUNTED_VERSIONS.table, SCORECARD],
    "monitor": [LOAD_MONITOR],
    **dict.fromkeys(("loads", "runs", "withdrawals", "lake", "staged"), ()),
}


def roll_back(warehouse: Warehouse, run_ids: Iterable[int]) -> Months:
    """Move the runs' raw rows to the withdrawn flights table, then rebuild and return the affected flight months.

    The rows and run IDs are committed atomically. All later reads of the raw table exclude these runs, and their files
    become pending again. Runs that have already been rolled back are skipped.
    """
    withdrawn_ids = warehouse.withdrawn_runs()
    if ids_to_withdraw := set(run_ids) - withdrawn_ids:
        with warehouse.store("withdrawals").begin() as batch:
            batch.write(
                WITHDRAWN_FLIGHTS,
                warehouse.raw_flights().filter(F.col("run_id").isin(*ids_to_withdraw)),
            )
            batch.write_notes({"run_ids": sorted(withdrawn_ids | ids_to_withdraw)})
    return refresh_marts(warehouse)


def find_expired_folders(warehouse: Warehouse) -> list[str]:
    """Return the superseded and orphaned folders of all tables.

    The result never includes the current build, committed loads or any month's current flights.
    """
    overwrite_tables = _OVERWRITE_TABLES | {
        name: warehouse.store(name).tables() for name in _OVERWRITE_STORES
    }
    return [
        folder
        for name, tables in overwrite_tables.items()
        for folder in warehouse.store(name).expired(tables)
    ]


def delete_expired_folders(warehouse: Warehouse) -> list[str]:
    """Delete the expired folders written by this process, and return the rest for their owner to clean up.

    Call this only after all reads that started before the latest commits have finished.
    """
    if warehouse.store("marts").committed():
        refresh_catalog_views(warehouse)
    return [
        folder
        for folder in find_expired_folders(warehouse)
        if not delete_if_owned(warehouse.spark, folder)
    ]
