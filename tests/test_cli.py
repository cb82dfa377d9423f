"""Test the CLI against directories of synthetic files."""

import json
from datetime import date
from pathlib import Path

import pytest

from gateclock import cli
from tests.builders import make_csv_text, make_flight, flights, make_zip

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return cli.main([str(arg) for arg in args])


def read_output_rows(output_dir):
    return [
        json.loads(line)
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.fixture
def select(tmp_path_factory):
    """Provide a helper that runs SQL on a warehouse through the CLI and returns the rows as tuples."""

    def run_sql(warehouse, statement):
        output_dir = tmp_path_factory.mktemp("sql") / "result"
        assert (
            run(
                "sql",
                statement,
                "--warehouse",
                warehouse,
                "--save",
                output_dir,
                "--format",
                "json",
            )
            == 0
        )
        return [tuple(row.values()) for row in read_output_rows(output_dir)]

    return run_sql


@pytest.fixture
def published(tmp_path):
    """Create a source directory with the carrier lookup and archives for May and June 2023."""
    source_dir = tmp_path / "published"
    source_dir.mkdir()
    for month in (5, 6):
        text = make_csv_text(flights(1000 + month, flightdate=date(2023, month, 1)))
        (source_dir / f"ontime_2023_{month}.zip").write_bytes(
            make_zip({"legs.csv": text})
        )
    (source_dir / "carriers.csv").write_text(
        "carrier_code,carrier_name,carrier_group\nQV,Quill Air,Value\n"
    )
    return source_dir


def test_end_to_end_from_fetch_to_reports(tmp_path, published, select):
    downloads = tmp_path / "downloads"
    warehouse = tmp_path / "warehouse"
    url_template = published.as_uri() + "/ontime_{year}_{month}.zip"
    assert (
        run("fetch", url_template, downloads, "--first", "2023-05", "--last", "2023-06")
        == 0
    )
    assert run("lookups", published, "--warehouse", warehouse) == 0
    assert (
        run(
            "backfill",
            downloads,
            "--first",
            "2023-04",
            "--last",
            "2023-05",
            "--warehouse",
            warehouse,
        )
        == 0
    )
    assert (
        run(
            "monthly",
            downloads,
            "--anchor",
            "2023-07-01",
            "--incremental",
            "--warehouse",
            warehouse,
        )
        == 0
    )
    assert run("test", "--labels", "--warehouse", warehouse) == 0
    assert run("reports", "--warehouse", warehouse) == 0
    monthly_totals = select(
        warehouse,
        "SELECT carrier_name, total_flights FROM airline_performance NATURAL JOIN on_time_trend ORDER BY flight_month",
    )
    assert monthly_totals == [("Quill Air", 1005), ("Quill Air", 1006)]
    runs = select(
        warehouse, "SELECT run_type, run_status FROM load_runs ORDER BY run_id"
    )
    assert runs == [("backfill", "success"), ("scheduled", "success")]


def test_fetch_fails_on_missing_month_but_downloads_available_months(
    tmp_path, published, caplog
):
    url_template = published.as_uri() + "/ontime_{year}_{month}.zip"
    assert (
        run(
            "fetch",
            url_template,
            tmp_path / "downloads",
            "--first",
            "2023-06",
            "--last",
            "2023-07",
        )
        == 1
    )
    assert "Months without a file: 2023-07" in caplog.text
    assert [path.name for path in (tmp_path / "downloads").iterdir()] == [
        "flights_2023_6.zip"
    ]


def test_history_load_resumes_and_can_be_restored_from_lake(
    tmp_path, published, select
):
    original = tmp_path / "first"
    restored = tmp_path / "second"
    assert (
        run(
            "history",
            published,
            "--steps",
            2,
            "--stop-after",
            1,
            "--warehouse",
            original,
        )
        == 0
    )
    assert select(original, "SELECT count(*) FROM file_audit") == [(1,)]
    assert run("history", published, "--warehouse", original) == 0
    assert run("restore", original / "lake", "--warehouse", restored) == 0
    assert select(restored, "SELECT count(*) FROM raw_flights") == [(2011,)]


def test_extract_load_is_idempotent_and_failed_data_test_sets_exit_code(
    tmp_path, select, caplog, capsys
):
    inbox = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    inbox.mkdir()
    (inbox / "legs_2023_06.csv").write_text(
        make_csv_text([make_flight(), make_flight(dest=None)])
    )
    for _ in range(2):
        assert run("extracts", inbox, "--min-lines", 2, "--warehouse", warehouse) == 0
    assert select(warehouse, "SELECT count(*) FROM raw_flights") == [(2,)]
    assert run("test", "--warehouse", warehouse) == 1
    assert "No marts have been built" in caplog.text
    assert run("build", "--warehouse", warehouse) == 0
    assert run("test", "--warehouse", warehouse) == 1
    assert "not_null on stage_flights.dest_airport_code (1)" in caplog.text

    for command in (
        ["build", "--mode", "gated"],
        ["reports"],
        ["build", "--mode", "incremental"],
        ["test"],
    ):
        assert run(*command, "--warehouse", warehouse) == 0
    assert select(warehouse, "SELECT total_flights FROM airline_performance") == [(1,)]

    capsys.readouterr()
    assert run("expired", "--warehouse", warehouse) == 0
    expired_dirs = capsys.readouterr().out.splitlines()
    assert expired_dirs and all(
        "/marts/" in path and "batch=00000000" in path for path in expired_dirs
    )
    assert all(Path(path).exists() for path in expired_dirs)

    ((run_id,),) = select(warehouse, "SELECT DISTINCT run_id FROM raw_flights")
    assert run("rollback", run_id, "--warehouse", warehouse) == 0
    assert select(warehouse, "SELECT total_flights FROM airline_performance") == []
    assert run("extracts", inbox, "--min-lines", 2, "--warehouse", warehouse) == 0
    assert select(warehouse, "SELECT count(*) FROM raw_flights") == [(2,)]


def test_query_command_runs_a_single_query(awkward_dir, tmp_path):
    assert (
        run(
            "query",
            "cause_share",
            awkward_dir,
            "--save",
            tmp_path / "result",
            "--format",
            "json",
        )
        == 0
    )
    assert sum(
        row["share_pct"] for row in read_output_rows(tmp_path / "result")
    ) == pytest.approx(100)
    assert (
        run(
            "query", "unpack_archives", awkward_dir, "--output-dir", tmp_path / "output"
        )
        == 0
    )
    assert list(tmp_path.glob("output/landing/*.csv"))
