"""Monthly and backfill pipelines: extract, validate, land, append, build, test and audit.

Both rebuild the marts from the full raw table. With `incremental`, they rebuild only the flight months affected by
loads since the last build, which produces the same marts. If the published build is quality-gated, so is the new one.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import first_match
from gateclock.functions.periods import (
    Period,
    resolve_period,
    period_between,
    period_range,
)
from gateclock.plans.building import (
    Marts,
    build_marts,
    check_published,
    read_published_marts,
    refresh_marts,
)
from gateclock.plans.loading import load_files
from gateclock.plans.runs import Run, recorded_run
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.gates import DataCheckError, require_tests_passed
from gateclock.schemas import PERIOD_COLUMNS, Table
from gateclock.sources.archives import ARCHIVES, with_period
from gateclock.sources.deliveries import MIN_DATA_LINES

PERIOD_AUDIT = Table(
    "period_audit",
    "run_id bigint, run_status string, period_year int, period_month int, status string, archives_found bigint, "
    "archives_rejected bigint, rows_loaded bigint",
)
TEST_RESULTS = Table(
    "test_results",
    "run_id bigint, run_status string, table_name string, column_name string, check_name string, failures bigint, "
    "passed boolean",
)


class RunResult(NamedTuple):
    """A completed run with its per-month outcomes, built marts and data test results."""

    run: Run
    periods: DataFrame
    marts: Marts
    findings: DataFrame


def summarize_period_outcomes(
    file_audit: DataFrame, first: Period, last: Period
) -> DataFrame:
    """Return one row per month in the range, with its archive counts, loaded row count and status."""
    aggregations = {
        "archives_found": F.count("*"),
        "archives_rejected": F.count_if(F.col("status") != "loaded"),
        "rows_loaded": F.sum("loaded_rows"),
    }
    period_totals = file_audit.groupBy(*PERIOD_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    found = F.col("archives_found")
    rejected = F.col("archives_rejected")
    status = first_match(
        {"missing": found == 0, "failed": rejected == found, "partial": rejected > 0},
        "loaded",
    )
    return (
        period_range(file_audit.sparkSession, first, last)
        .join(period_totals, list(PERIOD_COLUMNS), "left")
        .fillna(0, list(aggregations))
        .select(*PERIOD_COLUMNS, status.alias("status"), *aggregations)
    )


def _load_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    run: Run,
    min_lines: int,
    first: Period,
    last: Period,
) -> DataFrame:
    """Load the archives and return each month's outcome. Sets `run.row_count` to None if no archive was accepted."""
    audit = load_files(warehouse, archives, ARCHIVES, run, min_lines)
    run.row_count = audit.agg(F.sum("loaded_rows")).first()[0]
    run.attachments[PERIOD_AUDIT] = summarize_period_outcomes(audit, first, last)
    return run.attachments[PERIOD_AUDIT]


def _build_and_test(
    warehouse: Warehouse, run: Run, periods: DataFrame, incremental: bool
) -> RunResult:
    """Rebuild the marts, then test them. A test failure is recorded on the run but does not roll back the marts."""
    run.begin("build")
    raw = warehouse.raw_flights()
    build_fn = refresh_marts if incremental else build_marts
    build_fn(warehouse, raw)
    marts = read_published_marts(warehouse)
    mart_dfs = (
        mart.select("flight_month")
        for mart in (marts.airline, marts.airport, marts.cause)
    )
    run.row_count = reduce(DataFrame.union, mart_dfs).count()

    run.begin("test")
    test_results = run.attachments[TEST_RESULTS] = check_published(warehouse, raw)
    try:
        require_tests_passed(test_results)
    except DataCheckError as error:
        run.error = str(error)
    return RunResult(run, periods, marts, test_results)


def run_month(
    warehouse: Warehouse,
    archives: DataFrame,
    year: int | None = None,
    month: int | None = None,
    anchor: date | None = None,
    min_lines: int = MIN_DATA_LINES,
    incremental: bool = False,
    on_task: Callable[[str], object] | None = None,
) -> RunResult:
    """Load one month's archives and rebuild the marts.

    Defaults to the month before `anchor` unless both `year` and `month` are given. Archives are matched by the
    publisher's file name suffix, `_YEAR_MONTH.zip` with no leading zero. Raises `DataCheckError` before the build if
    no archive is accepted. The `on_task` callback receives each task's name when the task starts.
    """
    conf = {} if year is None or month is None else {"year": year, "month": month}
    run_type = "manual" if conf else "scheduled"
    with recorded_run(
        warehouse, run_type, "period", conf=conf, anchor=anchor, on_task=on_task
    ) as run:
        period = run.period = resolve_period(year, month, anchor)
        period_archives = archives.filter(
            F.col("file_name").endswith(f"_{period.year}_{period.month}.zip")
        )
        periods = _load_archives(
            warehouse, period_archives, run, min_lines, period, period
        )
        if run.row_count is None:
            raise DataCheckError(
                f"No archive for {period} was accepted; see run {run.run_id} in the file audit"
            )
        return _build_and_test(warehouse, run, periods, incremental)


def backfill(
    warehouse: Warehouse,
    archives: DataFrame,
    first: Period,
    last: Period,
    min_lines: int = MIN_DATA_LINES,
    incremental: bool = False,
) -> RunResult:
    """Load months `first` to `last` in one pass and rebuild the marts once. A failed month does not block the rest."""
    if first > last:
        raise ValueError(f"The range from {first} to {last} holds no month")
    archives_in_range = with_period(archives).filter(period_between(first, last))
    with recorded_run(
        warehouse, "backfill", "period", conf={"first": str(first), "last": str(last)}
    ) as run:
        return _build_and_test(
            warehouse,
            run,
            _load_archives(warehouse, archives_in_range, run, min_lines, first, last),
            incremental,
        )
