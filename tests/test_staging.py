"""Test the invariants of flight staging."""

import pytest

from gateclock.operators import staging
from tests.builders import make_edge_case_flights, make_flight, make_dataframe
from tests.comparing import assert_same_rows, defined_rows


def test_staging_ignores_row_order_and_duplicates(spark, awkward_dir):
    rows = make_edge_case_flights()
    raw_df = make_dataframe(spark, "raw_flights", rows[::-1] + rows[::3]).repartition(7)
    assert_same_rows(
        staging.stage_flights(raw_df), defined_rows("stage_flights", awkward_dir)
    )


@pytest.mark.parametrize(
    "details",
    [
        (),
        ("origin_state",),
        staging.DEPARTURE_COLUMNS,
        staging.OUTCOME_AND_CAUSE_COLUMNS,
    ],
)
def test_detail_column_subset_matches_full_staging(spark, awkward_dir, details):
    subset_df = staging.stage_flights(
        make_dataframe(spark, "raw_flights", make_edge_case_flights()), details
    )
    columns = subset_df.columns
    assert set(details) <= set(columns)
    full_rows = defined_rows("stage_flights", awkward_dir)
    assert_same_rows(
        subset_df, [{column: row[column] for column in columns} for row in full_rows]
    )


def test_deduplication_keeps_lowest_sorting_non_diverted_version_intact(spark):
    versions = [
        make_flight(tail_number="A", depdelay=1.0, diverted=1.0),
        make_flight(tail_number=None, depdelay=2.0),
        make_flight(tail_number="B", depdelay=50.0, distance=1.0),
        make_flight(tail_number=" B", depdelay=5.0, distance=2.0),
    ]
    (staged_row,) = staging.stage_flights(
        make_dataframe(spark, "raw_flights", versions)
    ).collect()
    assert (
        staged_row.tail_number,
        staged_row.dep_delay_min,
        staged_row.distance_miles,
    ) == ("B", 5.0, 2.0)


def test_delay_flags_support_custom_thresholds(spark):
    staged_df = staging.stage_flights(
        make_dataframe(spark, "raw_flights", [make_flight(depdelay=10.0)])
    )
    flagged_df = staging.with_delay_flags(
        staged_df, delayed_after_min=5, category_bounds={"fine": 5, "late": 10}
    )
    assert flagged_df.columns == staged_df.columns
    assert flagged_df.select("is_delayed", "delay_category").collect() == [
        (True, "late")
    ]


def test_staged_flights_are_registered_as_a_view(spark):
    staging.stage_as_view(
        make_dataframe(spark, "raw_flights", [make_flight(), make_flight()])
    )
    assert spark.sql("SELECT carrier_code FROM staged_flights").collect() == [("QV",)]
