"""Test report parameters. Default results are checked separately against the SQL definitions."""

from datetime import date

import pytest

from gateclock.functions.periods import Period
from gateclock.reports import queries
from tests.comparing import assert_same_rows, defined_rows, group_rows


@pytest.mark.parametrize(
    ("carriers", "states"), [((), ()), (("QV",), ()), ((), ("WE", "XX"))]
)
def test_empty_slicer_applies_no_filter(spark, awkward_dir, carriers, states):
    filtered_rows = [
        row
        for row in defined_rows("flights", awkward_dir)
        if (not carriers or row["carrier_code"] in carriers)
        and (not states or row["origin_state"] in states)
    ]
    monthly_df = queries.slice_carrier_state(spark, awkward_dir, carriers, states)
    expected = {
        month: len(rows)
        for month, rows in group_rows(
            filtered_rows, lambda row: row["flight_month"]
        ).items()
    }
    assert (
        dict(monthly_df.select("flight_month", "total_flights").collect()) == expected
    )


def test_scorecard_respects_as_of_period(spark, awkward_dir):
    rows = (
        queries.carrier_scorecard(spark, awkward_dir, as_of=Period(2023, 7))
        .filter("carrier_code = 'QV'")
        .collect()
    )
    assert [row.flight_month for row in rows] == [date(2023, 6, 1)]


def test_trend_range_is_inclusive(spark, awkward_dir):
    months = (date(2022, 12, 1), date(2023, 1, 1))
    expected = [
        row
        for row in defined_rows("on_time_trend", awkward_dir)
        if row["flight_month"] in months
    ]
    assert_same_rows(
        queries.on_time_trend(spark, awkward_dir, Period(2022, 12), Period(2023, 1)),
        expected,
    )


def test_worst_airports_limit_is_configurable(spark, awkward_dir):
    expected = [
        row
        for row in defined_rows("worst_airports", awkward_dir)
        if row["worst_rank"] <= 2
    ]
    assert_same_rows(queries.worst_airports(spark, awkward_dir, k=2), expected)
