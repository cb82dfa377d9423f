"""Test the run and task logs for successful, failed, in-progress and killed runs."""

import pytest

from gateclock.plans import monthly, queries, runs
from gateclock.plans.runs import TASKS, recorded_run, task_log
from gateclock.plans.warehouse import Warehouse
from tests.builders import (
    archive,
    make_csv_text,
    make_flight,
    flights,
    make_dataframe,
    write_tables,
    make_zip,
)


@pytest.mark.parametrize(
    ("stored", "verdict"),
    [(make_flight(), "success"), (make_flight(dest=None), "failed")],
)
def test_task_log_reports_failed_killed_and_completed_runs(
    spark, tmp_path, stored, verdict
):
    csv_texts = [
        make_csv_text(flights(1000, depdelay=20.0)) + "\n",
        make_csv_text(flights(1000, distance="far")),
        make_csv_text(flights(5)),
    ]
    archives = [
        archive(i, "legs_2023_6.zip", make_zip({"a.csv": text}))
        for i, text in enumerate(csv_texts)
    ]
    result = queries.run_task_log(
        spark, write_tables(tmp_path, raw_flights=[stored], flight_archives=archives)
    )
    expected_statuses = {
        (1, "failed"): ["success", "failed", *["not_started"] * 5],
        (2, "running"): [*["success"] * 4, "running", "not_started", "not_started"],
        (3, verdict): [*["success"] * 6, verdict],
    }
    expected_counts = {
        (2, "validate"): 2001,
        (3, "validate"): 2001,
        (3, "load"): 1000,
        (3, "build"): 3,
    }
    assert sorted(map(tuple, result.collect())) == sorted(
        (run_no, task, task_status, run_status, expected_counts.get((run_no, task)))
        for (run_no, run_status), task_statuses in expected_statuses.items()
        for task, task_status in zip(TASKS, task_statuses)
    )


@pytest.mark.parametrize(
    ("month", "rows", "task"),
    [
        (13, [], "period"),
        (6, flights(5), "validate"),
        (6, flights(1000, distance="far"), "load"),
    ],
)
def test_failed_task_is_logged_with_its_error(spark, tmp_path, month, rows, task):
    warehouse = Warehouse(spark, str(tmp_path))
    archives_df = make_dataframe(
        spark,
        "flight_archives",
        [archive(1, "legs_2023_6.zip", make_zip({"a.csv": make_csv_text(rows)}))],
    )
    with pytest.raises(ValueError) as exc_info:
        monthly.run_month(warehouse, archives_df, 2023, month)
    (failed_task,) = task_log(warehouse).filter("task_status = 'failed'").collect()
    assert (failed_task.task_name, failed_task.error) == (
        task,
        f"{exc_info.typename}: {exc_info.value}",
    )


def test_run_is_logged_at_start_and_updated_on_completion(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with recorded_run(warehouse, "manual") as run:
        (running,) = warehouse.load_runs().collect()
    (completed,) = warehouse.load_runs().collect()
    assert (running.run_id, running.run_status, running.ended_at) == (
        run.run_id,
        "running",
        None,
    )
    assert (completed.run_status, completed.started_at) == ("success", run.started_at)
    assert completed.ended_at > completed.started_at


def test_logging_failure_does_not_mask_job_error(spark, tmp_path, monkeypatch, caplog):
    def raise_storage_error(path):
        raise OSError("the storage is full")

    with pytest.raises(MemoryError), recorded_run(
        Warehouse(spark, str(tmp_path)), "manual"
    ):
        monkeypatch.setattr(runs, "new_file", raise_storage_error)
        raise MemoryError
    assert "could not be recorded" in caplog.text
