"""End-to-end tests for the monthly run and the backfill."""

from collections import Counter
from datetime import date

import pytest

from gateclock.plans import monthly, queries
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.gates import DataCheckError
from gateclock.sources.tables import read_archives
from tests.builders import make_flight, read_rows, write_tables
from tests.comparing import assert_same_rows, defined_rows, without
from tests.plain_files import ReferenceArchive


def write_post_load_tables(data_dir, archives, output_dir):
    """Write the input tables to `output_dir` with the archives' accepted records appended to the raw table."""
    tables = {
        name: read_rows(data_dir, name)
        for name in ("raw_flights", "carriers", "airports")
    }
    tables["raw_flights"] += [
        make_flight(**row, **archive.period)
        for archive in archives
        for row in archive.loaded_rows
    ]
    return write_tables(output_dir, **tables)


@pytest.mark.parametrize(("tables", "runs"), [("sample_dir", 1), ("awkward_dir", 2)])
def test_monthly_run_loads_builds_tests_and_audits(
    spark, request, tmp_path, tables, runs
):
    data_dir = request.getfixturevalue(tables)
    june_archives = [
        ReferenceArchive(r)
        for r in read_rows(data_dir, "flight_archives")
        if r["file_name"].endswith("_2023_6.zip")
    ]
    post_load_dir = write_post_load_tables(data_dir, june_archives, tmp_path / "after")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(runs):
        mart_df = queries.monthly_load_run(spark, data_dir, warehouse.root)
        assert_same_rows(
            mart_df,
            without(defined_rows("airline_performance", post_load_dir), "sort_rank"),
        )

    expected_checks = defined_rows("quality_suite", post_load_dir)
    assert_same_rows(
        warehouse.store("runs")
        .read_latest(monthly.TEST_RESULTS)
        .drop("run_id", "run_status"),
        expected_checks,
    )
    expected_outcome = (
        ("success", None)
        if all(row["passed"] for row in expected_checks)
        else ("failed", "test")
    )
    assert [
        (run.run_status, run.failed_task) for run in warehouse.load_runs().collect()
    ] == [expected_outcome] * runs
    audit_rows = warehouse.store("runs").read_all(monthly.PERIOD_AUDIT).collect()
    assert [
        (row.run_status, row.archives_found, row.rows_loaded) for row in audit_rows
    ] == [
        (
            expected_outcome[0],
            len(june_archives),
            sum(len(archive.loaded_rows) for archive in june_archives),
        )
    ] * runs
    assert [path.name for path in tmp_path.glob("warehouse/lake/raw/year=2023/*")] == [
        "month=06"
    ]


def test_monthly_run_without_accepted_archive_fails_before_build(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(DataCheckError, match="2023-01"):
        monthly.run_month(
            warehouse,
            read_archives(spark, awkward_dir),
            year=1999,
            anchor=date(2023, 2, 10),
        )
    assert warehouse.store("marts").committed() == []
    (run,) = warehouse.load_runs().collect()
    assert (run.run_type, run.run_status, run.failed_task) == (
        "scheduled",
        "failed",
        "download",
    )
    (audit_row,) = warehouse.store("runs").read_all(monthly.PERIOD_AUDIT).collect()
    assert (audit_row.run_id, audit_row.status, audit_row.archives_rejected) == (
        run.run_id,
        "failed",
        3,
    )


def test_backfill_reports_every_month_in_range(spark, data_dir, tmp_path):
    archives = [
        a
        for a in map(ReferenceArchive, read_rows(data_dir, "flight_archives"))
        if a.year == 2023
    ]
    post_load_dir = write_post_load_tables(data_dir, archives, tmp_path)
    raw_counts = Counter(
        (row["period_year"], row["period_month"])
        for row in read_rows(post_load_dir, "raw_flights")
    )
    staged_counts = Counter(
        row["flight_month"] for row in defined_rows("flights", post_load_dir)
    )
    expected = []
    for month in range(1, 13):
        month_archives = [archive for archive in archives if archive.month == month]
        rejected = sum(archive.status != "loaded" for archive in month_archives)
        status = (
            "missing"
            if not month_archives
            else (
                "failed"
                if rejected == len(month_archives)
                else "partial" if rejected else "loaded"
            )
        )
        expected.append(
            {
                "period_year": 2023,
                "period_month": month,
                "status": status,
                "archives_found": len(month_archives),
                "archives_rejected": rejected,
                "rows_loaded": sum(
                    len(archive.loaded_rows) for archive in month_archives
                ),
                "raw_rows": raw_counts[2023, month],
                "mart_flights": staged_counts[date(2023, month, 1)],
            }
        )
    assert_same_rows(queries.backfill_range(spark, data_dir), expected)
