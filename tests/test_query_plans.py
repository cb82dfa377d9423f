"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from gateclock.catalog import discover_queries
from gateclock.functions.periods import Period, in_months, period_between
from gateclock.operators.staging import stage_flights
from gateclock.plans import queries as jobs
from gateclock.plans.building import find_unapplied_rows
from gateclock.plans.loading import find_pending_files
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.checks import find_incomplete_flights
from gateclock.reports.monitoring import load_totals
from gateclock.schemas import FLIGHT_EXTRACTS, RAW_FLIGHTS
from gateclock.sources.deliveries import EXTRACTS
from gateclock.sources.folders import read_archive_folder, read_extract_folder
from gateclock.sources.tables import read_table

QUERIES = discover_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "gateclock.reports.queries"
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_plan_field(label, plan_text):
    return " ".join(re.findall(rf"^{label}: (.*)$", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", [*REPORTS, "enrich_flights", "airport_congestion", "root_cause_minutes"]
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, plan, name
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        plan(QUERIES[name](spark, sample_dir)),
    )


def test_enrich_flights_uses_one_shuffle_with_map_side_deduplication(
    spark, sample_dir, plan
):
    plan_text = plan(QUERIES["enrich_flights"](spark, sample_dir))
    operators = re.findall(
        r"^\(\d+\) (WindowGroupLimit|Exchange|\w+Join)", plan_text, re.MULTILINE
    )
    assert operators == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        *["BroadcastHashJoin"] * 3,
    ]
    assert "EqualTo(diverted,0.0)" in extract_plan_field("PushedFilters", plan_text)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("worst_airports", "arrdelay"),
        ("executive_kpis", "carrierdelay"),
        ("lookup_coverage", "tail_number"),
        ("restated_flights", "origincityname"),
        ("run_history", "flightdate"),
        ("check_files_present", "csv_text"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan, name, unread):
    read_schema = extract_plan_field(
        "ReadSchema", plan(QUERIES[name](spark, sample_dir))
    )
    assert read_schema and unread not in read_schema


def test_flight_key_filters_push_down_through_deduplication(spark, sample_dir, plan):
    raw_df = read_table(spark, sample_dir, RAW_FLIGHTS)
    june_df = stage_flights(raw_df).where(in_months("flight_date", [Period(2023, 6)]))
    assert "LessThan(flightdate,2023-07-01)" in extract_plan_field(
        "PushedFilters", plan(june_df)
    )
    assert "IsNull(dest)" in extract_plan_field(
        "PushedFilters", plan(find_incomplete_flights(raw_df))
    )


def test_period_range_prunes_raw_table_partitions(spark, awkward_dir, tmp_path, plan):
    jobs.append_raw_load(spark, awkward_dir, str(tmp_path))
    june_df = (
        Warehouse(spark, str(tmp_path))
        .raw_flights()
        .where(period_between(Period(2023, 6), Period(2023, 6)))
    )
    assert "period_month" in extract_plan_field("PartitionFilters", plan(june_df))


def test_trend_pushes_down_date_range(spark, sample_dir, plan):
    pushed_filters = extract_plan_field(
        "PushedFilters",
        plan(
            QUERIES["on_time_trend"](
                spark, sample_dir, Period(2023, 6), Period(2023, 6)
            )
        ),
    )
    assert "GreaterThanOrEqual(flightdate,2023-06-01)" in pushed_filters
    assert "LessThan(flightdate,2023-07-01)" in pushed_filters


def test_airport_map_drops_origins_without_coordinates_before_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(QUERIES["airport_map_points"](spark, sample_dir))
    assert re.findall(r"^\(\d+\) (Exchange|\w+Join)", plan_text, re.MULTILINE)[:2] == [
        "BroadcastHashJoin",
        "Exchange",
    ]
    assert extract_plan_field("Join type", plan_text).startswith("LeftSemi")


def test_connections_are_counted_without_a_join(spark, sample_dir, plan):
    assert not re.search(
        "Join|Cartesian|Python|Arrow",
        plan(QUERIES["missed_connections"](spark, sample_dir)),
    )


def test_incremental_refresh_pushes_down_loaded_at_filter(spark, awkward_dir, plan):
    raw_df = read_table(spark, awkward_dir, RAW_FLIGHTS)
    unapplied_df, row_count = find_unapplied_rows(
        raw_df, load_totals(raw_df.where("run_id <= 4"))
    )
    assert row_count == raw_df.where("run_id > 4").count()
    assert "GreaterThan(loaded_at,2025-01-01" in extract_plan_field(
        "PushedFilters", plan(unapplied_df)
    )


def test_find_pending_files_does_not_shuffle_file_contents(
    spark, awkward_dir, tmp_path, plan
):
    jobs.append_raw_load(spark, awkward_dir, str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    pending_df = find_pending_files(
        Warehouse(session, str(tmp_path)),
        read_table(session, awkward_dir, FLIGHT_EXTRACTS),
        EXTRACTS,
    )
    assert not re.search(r"\bExchange", plan(pending_df))


@pytest.mark.parametrize("read_folder", [read_archive_folder, read_extract_folder])
def test_folder_readers_do_not_scan_file_contents(spark, tmp_path, plan, read_folder):
    assert "content" not in extract_plan_field(
        "ReadSchema", plan(read_folder(spark, str(tmp_path)))
    )
