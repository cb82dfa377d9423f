"""Test that streaming queries match batch results regardless of micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gateclock.plans.warehouse import Warehouse
from gateclock.schemas import FLIGHT_KEY
from gateclock.sources.store import Batch
from gateclock.streaming import queries
from tests.builders import add_rows, make_flight, read_rows, write_tables
from tests.comparing import assert_same_rows, defined_rows, collect_dicts, without
from tests.plain_files import ReferenceFile, sum_delays


def check_staged(result, data_dir):
    def get_flight_keys(rows):
        return [{column: row[column] for column in FLIGHT_KEY} for row in rows]

    assert_same_rows(
        get_flight_keys(result),
        get_flight_keys(defined_rows("stage_flights", data_dir)),
    )
    versions = [
        row
        for row in defined_rows("flight_versions", data_dir)
        if not row["is_diverted"]
    ]
    source_rows = {
        tuple(row.items())
        for row in without(versions, "is_diverted", "run_id", "loaded_at")
    }
    assert {tuple(row.items()) for row in result} <= source_rows


def check_scorecard(result, data_dir):
    assert_same_rows(result, defined_rows("stream_airline_scorecard", data_dir))


def check_monitor(result, data_dir):
    assert_same_rows(result, defined_rows("stream_load_monitor", data_dir))


def check_ingested(result, data_dir):
    expected = []
    for extract in read_rows(data_dir, "flight_extracts"):
        if ReferenceFile(extract["csv_text"]).status == "loaded":
            rows = ReferenceFile(extract["csv_text"]).rows
            flight_dates = [row["flightdate"] for row in rows if row["flightdate"]]
            expected.append(
                {
                    **{
                        column: extract[column]
                        for column in ("file_id", "period_year", "period_month")
                    },
                    "stored_rows": len(rows),
                    "first_flight_date": min(flight_dates, default=None),
                    "last_flight_date": max(flight_dates, default=None),
                    "dep_delay_sum": sum_delays(rows),
                }
            )
    assert_same_rows(result, expected)


parametrize_streams = pytest.mark.parametrize(
    ("stream", "table", "check"),
    [
        (queries.stream_staged_flights, "raw_flights", check_staged),
        (queries.stream_airline_scorecard, "raw_flights", check_scorecard),
        (queries.stream_load_monitor, "raw_flights", check_monitor),
        (queries.incremental_file_ingest, "flight_extracts", check_ingested),
    ],
    ids=["staged", "scorecard", "monitor", "files"],
)


@parametrize_streams
@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_single_micro_batch_matches_batch_result(
    spark, request, tables, stream, table, check
):
    data_dir = request.getfixturevalue(tables)
    check(collect_dicts(stream(spark, data_dir)), data_dir)


@parametrize_streams
def test_micro_batches_restarts_and_replay_do_not_change_results(
    spark, awkward_dir, tmp_path, monkeypatch, stream, table, check
):
    rows = read_rows(awkward_dir, table)
    source_dir = write_tables(
        tmp_path / "tables",
        carriers=read_rows(awkward_dir, "carriers"),
        **{table: rows[2::3]}
    )
    original_commit = Batch.commit

    def commit_and_crash(batch):
        original_commit(batch)
        raise OSError("stopped before the stream could save its progress")

    def run_stream():
        return collect_dicts(
            stream(spark, source_dir, str(tmp_path / "output"), files_per_batch=1)
        )

    add_rows(source_dir, table, rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Batch, "commit", commit_and_crash)
        run_stream()
    run_stream()
    add_rows(source_dir, table, rows[1::3])
    final_rows = run_stream()
    check(final_rows, awkward_dir)
    assert_same_rows(run_stream(), final_rows)


def test_deduplication_keeps_first_emitted_version_and_accepts_late_data(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path / "tables", raw_flights=[make_flight(depdelay=50.0)]
    )
    queries.stream_staged_flights(spark, source_dir, str(tmp_path / "output"))
    add_rows(
        source_dir,
        "raw_flights",
        [
            make_flight(depdelay=5.0),
            make_flight(flightdate=date(1990, 1, 1), depdelay=7.0),
        ],
    )
    staged_df = queries.stream_staged_flights(
        spark, source_dir, str(tmp_path / "output")
    )
    assert sorted(row.dep_delay_min for row in staged_df.collect()) == [7.0, 50.0]


def test_file_audit_records_rejection_reasons(spark, awkward_dir, tmp_path):
    queries.incremental_file_ingest(spark, awkward_dir, str(tmp_path))
    audit_df = Warehouse(spark, str(tmp_path)).file_audit()
    assert dict(audit_df.select("file_id", "status").collect()) == {
        row["file_id"]: ReferenceFile(row["csv_text"]).status
        for row in read_rows(awkward_dir, "flight_extracts")
    }
