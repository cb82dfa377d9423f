"""Test scalar functions at their boundary values."""

from datetime import date

import pytest

from gateclock.functions import clock, flights, periods
from gateclock.functions.numbers import round_half_away_from_zero
from gateclock.functions.periods import Period
from gateclock.functions.text import WHITE_SPACE, trimmed


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each input of the given type to its expected output."""

    def assert_mapping(column_fn, value_type, expected):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {value_type}"
        ).coalesce(1)
        assert dict(df.select("value", column_fn(df["value"])).collect()) == expected

    return assert_mapping


def test_trim_removes_only_leading_and_trailing_whitespace(check):
    unchanged = ["a", "a b", "~a", "é", "à", "\x1fa\x00", "\N{ZERO WIDTH SPACE}a", ""]
    padded = [
        f"{left}a{right}"
        for space in WHITE_SPACE
        for left, right in ((space, ""), ("", space))
    ]
    check(
        trimmed,
        "string",
        {text: text for text in unchanged}
        | dict.fromkeys(padded, "a")
        | {WHITE_SPACE: "", None: None},
    )


def test_rounding_uses_the_scaled_double(check):
    check(
        lambda value: round_half_away_from_zero(value, 2),
        "double",
        {1.005: 1.0, 0.125: 0.13, -0.125: -0.13, None: None},
    )


def test_delay_categories_include_their_upper_bound(check):
    bounds = {
        None: "on_time",
        0.0: "on_time",
        15.0: "minor",
        30.0: "moderate",
        60.0: "significant",
        120.0: "severe",
    }
    above_bounds = {
        0.5: "minor",
        15.5: "moderate",
        30.5: "significant",
        60.5: "severe",
        120.5: "extreme",
    }
    check(flights.delay_category, "double", bounds | above_bounds)


def test_flags_are_never_null(check):
    check(flights.is_delayed, "double", {15.0: False, 15.5: True, None: False})
    check(
        flights.is_cancelled, "double", {1.0: True, 2.0: False, 0.0: False, None: False}
    )
    check(
        flights.is_undiverted, "double", {1.0: False, 2.0: False, 0.0: True, None: True}
    )


def test_cancellation_reason_requires_exact_code_match(check):
    check(flights.cancellation_code, "string", {" B\t": "B", " ": None, "": None})
    check(
        flights.cancellation_reason,
        "string",
        {"C": "National Air System", "c": None, "E": None, None: None},
    )


def test_invalid_clock_times_return_null_minute_and_hour(check):
    invalid_times = dict.fromkeys([-1, 60, 975, 2401, 2**62, None])
    check(
        clock.minute_of_day,
        "bigint",
        {0: 0, 59: 59, 730: 450, 2400: 1440} | invalid_times,
    )
    check(
        clock.hour_of_day, "bigint", {59: 0, 100: 1, 2359: 23, 2400: 0} | invalid_times
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"anchor": date(2023, 1, 1)}, "2022-12"),
        ({"anchor": date(2023, 7, 31)}, "2023-06"),
        ({"year": "2021", "month": "6", "anchor": date(2023, 7, 1)}, "2021-06"),
        ({"year": 2021, "anchor": date(2023, 7, 1)}, "2023-06"),
    ],
)
def test_resolve_period_uses_year_and_month_or_falls_back_to_anchor(settings, expected):
    assert periods.resolve_period(**settings) == Period.parse(expected)


def test_resolve_period_rejects_out_of_range_month():
    with pytest.raises(ValueError, match="13"):
        periods.resolve_period(2023, 13)


@pytest.mark.parametrize(
    "months",
    [
        set(),
        {None},
        {Period(2022, 12), Period(2023, 1), Period(2023, 3)},
        {
            None,
            *(
                Period(2023, 1).plus(2 * step)
                for step in range(periods.MAX_PUSHDOWN_RANGES + 1)
            ),
        },
    ],
    ids=["none", "undated", "ranges", "scattered"],
)
def test_in_months_matches_dates_in_selected_months(check, months):
    days = [
        date(2022, 11, 30),
        date(2022, 12, 1),
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2023, 3, 9),
    ]
    expected = {day: Period(day.year, day.month) in months for day in days} | {
        None: None in months
    }
    check(lambda day: periods.in_months(day, months), "date", expected)
