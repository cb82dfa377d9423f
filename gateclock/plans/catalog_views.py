"""Expose the staged flights and the marts to BI tools and other sessions under stable catalog names.

Each name is a permanent view over committed folders only, so it never exposes an incomplete load or build. If the
warehouse has a `catalog`, its jobs refresh the views after every commit.
"""

from collections.abc import Iterable

from gateclock.operators.staging import staging_sql, estimate_staging_partitions
from gateclock.plans.warehouse import LOAD_OUTPUT, Warehouse
from gateclock.schemas import RAW_FIELDS, RAW_FLIGHTS, Table
from gateclock.sources.files import glob_paths, qualify_path
from gateclock.sources.store import Batch

STAGING_VIEW = "stg_flights"
MART_PREFIX = "mart_"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parquet_table_ref(warehouse: Warehouse, folder: str) -> str:
    return f"parquet.{_quote_identifier(qualify_path(warehouse.spark, folder))}"


def _create_or_replace_view(
    warehouse: Warehouse, schema: str, view: str, query: str
) -> None:
    location = (
        qualify_path(warehouse.spark, f"{warehouse.root}/catalog")
        .replace("\\", r"\\")
        .replace("'", r"\'")
    )
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{location}'"
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{view} AS {query}"
    )


def _raw_table_sql(warehouse: Warehouse) -> str:
    """Return a SQL query equivalent to `Warehouse.raw_flights` that reads the underlying files directly."""
    column_types = {field.name: field.type for field in RAW_FIELDS} | {
        "run_id": "bigint"
    }
    columns = ", ".join(column_types)
    selects = [
        f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in column_types.items())} WHERE false"
    ]
    if warehouse.base_dir is not None:
        selects.append(
            f"SELECT {columns} FROM {_parquet_table_ref(warehouse, f'{warehouse.base_dir}/{RAW_FLIGHTS.name}.parquet')}"
        )
    load_store = warehouse.store("loads")
    load_output_path = f"{load_store.root}/{LOAD_OUTPUT.name}"
    batch_ids = ", ".join(map(repr, load_store.committed()))
    if batch_ids and glob_paths(
        warehouse.spark, f"{load_output_path}/batch=*/part=flights"
    ):
        partition_filter = f"part = 'flights' AND batch IN ({batch_ids})"
        selects.append(
            f"SELECT {columns} FROM {_parquet_table_ref(warehouse, load_output_path)} WHERE {partition_filter}"
        )
    query = " UNION ALL ".join(selects)
    withdrawn_ids = ", ".join(map(str, sorted(warehouse.withdrawn_runs())))
    return (
        f"SELECT * FROM ({query}) WHERE run_id NOT IN ({withdrawn_ids})"
        if withdrawn_ids
        else query
    )


def refresh_staging_view(warehouse: Warehouse) -> None:
    """Recreate the staging view over the currently committed raw flights."""
    if warehouse.catalog:
        query = staging_sql(
            _raw_table_sql(warehouse),
            estimate_staging_partitions(warehouse.raw_flights()),
        )
        _create_or_replace_view(
            warehouse, warehouse.catalog.staging, STAGING_VIEW, query
        )


def refresh_mart_views(
    warehouse: Warehouse, build: Batch, marts: Iterable[Table]
) -> None:
    """Point the views for `marts` at a committed build."""
    for mart in marts if warehouse.catalog else ():
        query = (
            f"SELECT * FROM {_parquet_table_ref(warehouse, build.folder(mart.name))}"
        )
        _create_or_replace_view(
            warehouse, warehouse.catalog.marts, MART_PREFIX + mart.name, query
        )
