"""Test large-table query plans on small tables by lowering the task sizing thresholds."""

import re
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from gateclock.catalog import discover_queries
from gateclock.operators import sizing, staging
from gateclock.plans import loading, upkeep
from gateclock.plans.warehouse import Catalog, Warehouse
from gateclock.schemas import RAW_FLIGHTS
from gateclock.sources.store import Store
from gateclock.sources.tables import read_table
from tests.builders import (
    NOON,
    add_rows,
    make_edge_case_tables,
    make_flight,
    flights,
    make_dataframe,
    write_tables,
)
from tests.comparing import assert_same_rows, defined_rows, collect_dicts

QUERIES = discover_queries()
# Higher than the session's default of 8 shuffle partitions.
MANY_TASKS_THRESHOLD = 12
# Maximum partition count for which Spark streams shuffle writes. Above it, scan tasks buffer rows in memory first.
STREAMED_TASKS = 200


@contextmanager
def small_tasks(rows_per_task=100):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
        patch.setattr(sizing, "MIN_LARGE_BYTES", 0)
        yield


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables plus two services too big for a small task: one of exact duplicates, one of versions."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("crowded"), **make_edge_case_tables()
    )
    for run_id, loaded_at in ((1, NOON), (2, NOON.replace(year=2025))):
        load_metadata = {"run_id": run_id, "loaded_at": loaded_at}
        flight_dates = (date(2023, 6, 1) + timedelta(i % 7) for i in range(150))
        versions = [
            make_flight(
                crsdeptime=None,
                flightdate=flight_date,
                depdelay=150.0 + run_id - i,
                **load_metadata
            )
            for i, flight_date in enumerate(flight_dates)
        ]
        add_rows(
            data_dir, "raw_flights", [make_flight(**load_metadata)] * 150 + versions
        )
    return data_dir


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write three years of flights, half later restated, enough to exceed `STREAMED_TASKS` at 4 rows per task."""
    rows = [
        make_flight(
            flight_number_reporting_airline=str(i),
            flightdate=date(2022 + i % 36 // 12, 1 + i % 12, 1),
            depdelay=60.0 if i % 36 == 0 else float(i % 19),
        )
        for i in range(900)
    ]
    restated = [
        row | {"depdelay": 17.0, "run_id": 2, "loaded_at": NOON.replace(year=2025)}
        for row in rows[::2]
    ]
    return write_tables(tmp_path_factory.mktemp("long"), raw_flights=rows + restated)


def steps(plan_text):
    return re.findall(r"^\(\d+\) (Sort|Exchange)$", plan_text, re.MULTILINE)


def run_with_task_counts(spark, name, data_dir, rows_per_task):
    """Run a query and return its rows and the number of completed tasks per stage."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()

    def next_stage_id():
        spark.range(1).collect()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    first_stage_id = next_stage_id()
    with small_tasks(rows_per_task):
        rows = collect_dicts(QUERIES[name](spark, data_dir))
    stages = filter(
        None, map(tracker.getStageInfo, range(first_stage_id, next_stage_id() + 1))
    )
    return rows, [stage.numCompletedTasks for stage in stages]


def run_with_parallel_stage_count(spark, name, data_dir, rows_per_task=100):
    """Run a query and return its rows and the number of stages with at least `MANY_TASKS_THRESHOLD` tasks."""
    rows, task_counts = run_with_task_counts(spark, name, data_dir, rows_per_task)
    return rows, sum(num_tasks >= MANY_TASKS_THRESHOLD for num_tasks in task_counts)


def test_partitions_scale_with_row_count_without_pre_shuffle_sort(spark, plan):
    cores = spark.sparkContext.defaultParallelism
    for num_tasks in (cores, 3 * cores):
        with small_tasks():
            staged_df = staging.stage_flights(
                make_dataframe(spark, "raw_flights", flights(100 * num_tasks))
            )
        assert steps(plan(staged_df)) == ["Exchange", "Sort"]
        partition_sizes = [
            row["count"]
            for row in staged_df.selectExpr("spark_partition_id() id")
            .groupBy("id")
            .count()
            .collect()
        ]
        assert (len(partition_sizes), sum(partition_sizes)) == (
            num_tasks,
            100 * num_tasks,
        )
        assert max(partition_sizes) < 150


def test_skewed_flight_is_deduplicated_before_shuffle(spark, plan):
    with small_tasks():
        staged_df = staging.stage_flights(
            make_dataframe(spark, "raw_flights", flights(500) + flights(1) * 200)
        )
    assert steps(plan(staged_df)) == ["Exchange", "Sort", "Exchange", "Sort"]
    assert staged_df.count() == 500


def test_staging_view_prunes_unneeded_detail_columns(
    spark, awkward_dir, tmp_path, plan
):
    warehouse = Warehouse(
        spark, str(tmp_path), catalog=Catalog("sized_staging", "sized_marts")
    )
    with small_tasks():
        loading.append_rows(warehouse, read_table(spark, awkward_dir, RAW_FLIGHTS))
    view_df = spark.table("sized_staging.stg_flights")
    expected = defined_rows("stage_flights", awkward_dir)
    assert view_df.schema.names == list(expected[0])
    assert_same_rows(view_df, expected)
    delays_df = view_df.select("flight_date", "dep_delay_min")
    assert (
        "arrdelay"
        not in re.search("^ReadSchema: .*$", plan(delays_df), re.MULTILINE)[0]
    )
    assert steps(plan(delays_df)) == ["Exchange", "Sort"]
    assert_same_rows(
        delays_df, [{name: row[name] for name in delays_df.columns} for row in expected]
    )


def test_appended_files_are_sorted_by_service(spark, tmp_path):
    rows = [
        row
        for day in range(20)
        for row in flights(10, flightdate=date(2023, 6, 1) + timedelta(day))
    ]
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    loading.append_rows(
        Warehouse(spark, str(tmp_path)), make_dataframe(spark, "raw_flights", rows)
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
    flight_numbers_per_file = [
        pq.read_table(path)["flight_number_reporting_airline"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, flight_numbers_per_file)) == len(rows)
    assert all(
        flight_numbers == sorted(flight_numbers)
        for flight_numbers in flight_numbers_per_file
    )


def test_compaction_splits_large_month_across_tasks_and_restores_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(conf_key, "1g")
    monkeypatch.setattr(sizing, "_WRITING_TASK_SIZE", "4k")
    with small_tasks():
        compacted_df = upkeep.compact(
            Store(session, str(tmp_path)),
            make_dataframe(session, "raw_flights", flights(3000)),
        )
    assert compacted_df.count() == 3000
    assert len(list(tmp_path.rglob("*.parquet"))) > 1
    assert session.conf.get(conf_key) == "1g"


def test_movements_are_shuffled_once_between_staging_and_aggregation(
    spark, sample_dir, plan
):
    with small_tasks():
        assert (
            steps(plan(QUERIES["missed_connections"](spark, sample_dir))).count(
                "Exchange"
            )
            == 3
        )


@pytest.mark.parametrize(
    "name",
    [
        "aircraft_rotations",
        "delay_chains",
        "root_cause_minutes",
        "missed_connections",
    ],
)
def test_sort_after_staging_keeps_high_parallelism(spark, sample_dir, name):
    rows, parallel_stage_count = run_with_parallel_stage_count(
        spark, name, sample_dir, rows_per_task=2000
    )
    assert_same_rows(rows, defined_rows(name, sample_dir))
    assert parallel_stage_count >= 2


@pytest.mark.parametrize(
    "name",
    [
        "stage_flights",
        "on_time_revisions",
        "upsert_latest_flights",
        "incremental_mart_refresh",
        "compact_raw_table",
        "carrier_ranking",
        "carrier_worst_month",
        "stream_airline_scorecard",
        "volume_change_yoy",
        "yearly_on_time",
        "executive_kpis",
        "outlier_months",
    ],
)
def test_high_parallelism_matches_sql_definition(spark, awkward_dir, name):
    rows, parallel_stage_count = run_with_parallel_stage_count(spark, name, awkward_dir)
    assert_same_rows(rows, defined_rows(name, awkward_dir))
    assert parallel_stage_count >= 1


@pytest.mark.parametrize(
    "name",
    [
        "stream_staged_flights",
        "airport_cause_clusters",
        "approx_delay_percentiles",
        "approx_fleet_and_routes",
        "on_time_forecast",
    ],
)
def test_high_parallelism_matches_default_sizing(spark, awkward_dir, name):
    rows, parallel_stage_count = run_with_parallel_stage_count(spark, name, awkward_dir)
    assert_same_rows(rows, QUERIES[name](spark, awkward_dir))
    assert parallel_stage_count >= 1


@pytest.mark.parametrize(
    "name",
    [
        "stage_flights",
        "on_time_revisions",
        "compact_raw_table",
        "upsert_latest_flights",
        "incremental_mart_refresh",
        "root_cause_minutes",
        "carrier_ranking",
        "carrier_worst_month",
        "stream_airline_scorecard",
        "volume_change_yoy",
        "yearly_on_time",
        "executive_kpis",
        "outlier_months",
    ],
)
def test_skewed_services_keep_high_parallelism_and_match_sql_definition(
    spark, crowded_dir, name
):
    rows, parallel_stage_count = run_with_parallel_stage_count(spark, name, crowded_dir)
    assert_same_rows(rows, defined_rows(name, crowded_dir))
    assert parallel_stage_count >= 2


@pytest.mark.parametrize(
    "name",
    [
        "airport_cause_clusters",
        "approx_delay_percentiles",
        "approx_fleet_and_routes",
        "on_time_forecast",
    ],
)
def test_skewed_services_keep_high_parallelism_and_match_default_sizing(
    spark, crowded_dir, name
):
    rows, parallel_stage_count = run_with_parallel_stage_count(spark, name, crowded_dir)
    assert_same_rows(rows, QUERIES[name](spark, crowded_dir))
    assert parallel_stage_count >= 2


def test_leg_linking_and_chain_merging_keep_high_parallelism_under_skew(
    spark, crowded_dir, plan
):
    with small_tasks():
        plan_text = plan(QUERIES["root_cause_minutes"](spark, crowded_dir))
    partition_counts = re.findall(
        r"hashpartitioning\(tail_number#\d+, flight_date#\d+, (?:scope#\w+, )?(\d+)\)",
        plan_text,
    )
    assert len(partition_counts) == 3
    assert min(map(int, partition_counts)) >= MANY_TASKS_THRESHOLD


@pytest.mark.parametrize(
    ("needed", "used"),
    [(199, 199), (201, STREAMED_TASKS), (3200, STREAMED_TASKS), (3201, 3201)],
)
def test_partition_count_is_capped_while_that_uses_less_memory_than_buffering_a_split(
    spark, plan, needed, used
):
    raw_df = make_dataframe(spark, "raw_flights", flights(needed))
    with small_tasks(rows_per_task=1):
        assert re.findall(
            r", (\d+)\), REPARTITION_BY_NUM", plan(staging.stage_flights(raw_df))
        ) == [str(used)]
        assert staging.estimate_staging_partitions(raw_df) == used


@pytest.mark.parametrize(
    "name",
    [
        "incremental_mart_refresh",
        "approx_delay_percentiles",
        "approx_fleet_and_routes",
        "carrier_ranking",
        "carrier_worst_month",
        "volume_change_yoy",
        "yearly_on_time",
        "executive_kpis",
        "stream_airline_scorecard",
        "on_time_forecast",
        "outlier_months",
    ],
)
def test_large_scan_streams_shuffle_writes_without_changing_results(
    spark, long_dir, name
):
    rows, task_counts = run_with_task_counts(spark, name, long_dir, rows_per_task=4)
    assert rows
    assert_same_rows(rows, QUERIES[name](spark, long_dir))
    assert max(task_counts) == STREAMED_TASKS
