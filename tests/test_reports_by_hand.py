"""Test each report on synthetic flights against hand-calculated results, covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta

from tests.builders import NOON, make_flight, make_distinct_flights

MAY, JUNE, JULY = (date(2023, month, 1) for month in (5, 6, 7))
DELAYED = {"depdelay": 16.0}
CANCELLED = {"cancelled": 1.0}
NULL_FLIGHT_DATE = {"flightdate": None}
WEST_ORIGIN = {"originstate": "WE"}


def by(carrier):
    return {"reporting_airline": carrier}


def on(day):
    return {"flightdate": day}


def test_executive_kpis(answer):
    on_time = [{"depdelay": 15.0}, {"depdelay": None, "cancelled": 2.0}]
    rows = make_distinct_flights(
        *on_time, DELAYED | NULL_FLIGHT_DATE, {"depdelay": 30.0} | CANCELLED
    )
    assert answer(
        "executive_kpis", [*rows, *rows, make_flight(dest="X", diverted=1.0)]
    ) == {(4, 50.0, 23.0, 25.0)}
    assert answer("executive_kpis", []) == {(0, None, None, None)}


def test_slicers_apply_after_deduplication(answer):
    conflicting_versions = [
        make_flight(dest="X", originstate="AA"),
        make_flight(dest="X", originstate="PL"),
    ]
    rows = make_distinct_flights(
        {}, DELAYED | by("NA"), NULL_FLIGHT_DATE, by("qv"), {"originstate": None}
    )
    assert answer("slice_carrier_state", rows + conflicting_versions) == {
        (JUNE, 2, 50.0, 16.0, 0.0),
        (None, 1, 100.0, None, 0.0),
    }


def test_slicer_totals_distinguish_null_keys_from_subtotals(answer):
    assert answer(
        "slicer_kpi_totals", make_distinct_flights({}, DELAYED | by(None))
    ) == {
        ("carrier_state", "QV", "PL", 1, 100.0, None, 0.0),
        ("carrier_state", None, "PL", 1, 0.0, 16.0, 0.0),
        ("carrier", "QV", None, 1, 100.0, None, 0.0),
        ("carrier", None, None, 1, 0.0, 16.0, 0.0),
        ("state", None, "PL", 2, 50.0, 16.0, 0.0),
        ("all", None, None, 2, 50.0, 16.0, 0.0),
    }


def test_cause_minutes_are_rounded_by_month_and_cover_delayed_or_all_flights(answer):
    half_minute = DELAYED | {"carrierdelay": 0.5}
    rows = make_distinct_flights(
        half_minute,
        half_minute | NULL_FLIGHT_DATE | {"nasdelay": 6.0, "securitydelay": 0.0},
        {"weatherdelay": 9.0},
    )
    assert answer("cause_share", rows) == {
        ("carrier", 2.0, 25.0),
        ("weather", None, None),
        ("nas", 6.0, 75.0),
        ("security", 0.0, 0.0),
        ("late_aircraft", None, None),
    }
    minutes = {
        "carrier": 2.0,
        "weather": 9.0,
        "nas": 6.0,
        "security": 0.0,
        "late_aircraft": None,
    }
    assert answer("delay_minutes_by_carrier_cause", rows) == {
        ("QV", key, "Quill", minutes[key]) for key in minutes
    }


def test_trend_ends_on_last_day_of_range(answer):
    days = (date(2018, 12, 31), date(2019, 1, 1), date(2026, 1, 1), None)
    last_day = on(date(2025, 12, 31)) | by(None)
    assert answer(
        "on_time_trend",
        make_distinct_flights(*map(on, days), last_day, last_day, last_day | DELAYED),
    ) == {
        ("QV", date(2019, 1, 1), "Quill", 1, 100.0),
        (None, date(2025, 12, 1), None, 3, 66.7),
    }


def test_carriers_with_equal_rates_share_a_rank(answer):
    rows = make_distinct_flights(
        {},
        by("ZZ"),
        by("ZZ") | NULL_FLIGHT_DATE,
        by("NA") | CANCELLED,
        by(" "),
        by(None),
    )
    assert answer("carrier_ranking", rows) == {
        ("QV", "Quill", "Value", 1, 1, 100.0, 1),
        ("ZZ", None, None, 2, 2, 100.0, 1),
        ("NA", "North", "Value", 1, 0, 0.0, 3),
    }


def test_like_for_like_excludes_flights_without_competing_carriers(answer):
    rows = make_distinct_flights(
        {}, DELAYED, by("NA"), DELAYED | on(MAY), by("NA") | DELAYED | {"origin": "CCC"}
    )
    assert answer("carrier_like_for_like", rows) == {
        ("QV", "Quill", 2, 50.0, 100.0, -50.0),
        ("NA", "North", 1, 100.0, 50.0, 50.0),
    }


def test_scorecard_skips_missing_months_and_applies_slicers(answer):
    rows = make_distinct_flights(
        on(MAY),
        on(MAY) | WEST_ORIGIN | DELAYED,
        on(JULY) | WEST_ORIGIN,
        by("NA") | on(MAY) | CANCELLED,
        by("ZZ") | NULL_FLIGHT_DATE,
    )
    assert answer("carrier_scorecard", rows) == {
        ("QV", "Quill", "Value", JULY, 1, 100.0, 0.0, None, 50.0),
        ("NA", "North", "Value", MAY, 1, 0.0, 100.0, None, None),
    }
    west_scorecard = answer("carrier_scorecard", rows, states=["WE"])
    assert west_scorecard == {
        ("QV", "Quill", "Value", JULY, 1, 100.0, 0.0, None, 100.0)
    }


def test_worst_month_breaks_ties_by_earliest_month(answer):
    rows = make_distinct_flights(
        on(MAY),
        DELAYED,
        DELAYED,
        DELAYED | on(JULY),
        DELAYED | NULL_FLIGHT_DATE,
        DELAYED | by(None),
    )
    assert answer("carrier_worst_month", rows) == {
        ("QV", "Quill", JUNE, 2, 0.0, 25.0, -25.0)
    }


def test_cancellation_reason_requires_cancelled_flight_and_exact_code(answer):
    cancelled = (
        CANCELLED | {"cancellationcode": code} for code in (" A", "C", "a", " ")
    )
    rows = make_distinct_flights(*cancelled, {"cancellationcode": "B"})
    assert answer("cancellation_reasons", rows) == {
        (JUNE, "QV", "Carrier", 1, 25.0),
        (JUNE, "QV", "National Air System", 1, 25.0),
        (JUNE, "QV", None, 2, 50.0),
    }


def test_delay_categories_have_inclusive_bounds_and_aggregate_by_carrier_group(answer):
    delays = ({"depdelay": minutes} for minutes in (0.0, 120.0, 120.5))
    rows = make_distinct_flights(
        *delays,
        by("NA") | CANCELLED | {"depdelay": None},
        by("ZZ") | {"depdelay": 15.0}
    )
    assert answer("delay_category_mix", rows) == {
        (JUNE, "Value", "on_time", 2, 1, 50.0),
        (JUNE, "Value", "severe", 1, 0, 25.0),
        (JUNE, "Value", "extreme", 1, 0, 25.0),
        (JUNE, None, "minor", 1, 0, 100.0),
    }


def test_airport_map_groups_by_trimmed_code_and_requires_coordinates(answer):
    rows = make_distinct_flights(
        {"origin": "\tAAA"},
        DELAYED | NULL_FLIGHT_DATE | {"origincityname": "Other"},
        {"origin": "aaa"},
    )
    assert answer("airport_map_points", rows) == {
        ("AAA", "Afield", 1.0, 2.0, 2, 1, 50.0)
    }


def test_worst_airports_breaks_ties_by_code_point_and_applies_slicers(answer):
    rows = make_distinct_flights(
        *(DELAYED | {"origin": code} for code in ("b", "Z", "", None)),
        DELAYED | by("NA"),
        {}
    )
    assert answer("worst_airports", rows) == {
        ("Z", None, 1, 1, 100.0, 1),
        ("b", None, 1, 1, 100.0, 2),
        ("AAA", "Afield", 2, 1, 50.0, 3),
    }
    assert answer("worst_airports", rows, carriers=["NA"]) == {
        ("AAA", "Afield", 1, 1, 100.0, 1)
    }


def test_dominant_cause_breaks_ties_by_priority_and_falls_through_on_nulls(answer):
    tied_causes = dict.fromkeys(
        ("lateaircraftdelay", "carrierdelay", "weatherdelay", "nasdelay"), 5.0
    )
    rows = make_distinct_flights(
        tied_causes | DELAYED,
        CANCELLED,
        tied_causes | {"origincityname": None, "carrierdelay": None},
    )
    assert answer("airport_summary", rows) == {
        (
            "AAA",
            "Afield",
            "Aville, PL",
            "PL",
            1.0,
            2.0,
            2,
            1,
            50.0,
            16.0,
            "Late aircraft",
        ),
        ("AAA", "Afield", None, "PL", 1.0, 2.0, 1, 0, 0.0, None, "Weather"),
    }


def test_route_median_averages_middle_two_arrival_delays(answer):
    arrivals = ({"arrdelay": minutes} for minutes in (-10.0, 2.0, 5.0, 43.0))
    cancelled = CANCELLED | by(None) | {"arrdelay": 99.0}
    rows = make_distinct_flights(
        *arrivals, cancelled, {"origin": "BBB", "dest": "AAA"}, {"dest": None}
    )
    assert answer("route_performance", rows) == {
        ("AAA", "BBB", 1.0, 2.0, None, None, 5, 1, 80.0, 10.0, 3.5),
        ("BBB", "AAA", None, None, 1.0, 2.0, 1, 1, 100.0, None, None),
    }


def test_yoy_compares_only_same_month_of_prior_year_and_tied_years_share_a_rank(answer):
    june_2022 = date(2022, 6, 1)
    june_2020 = date(2020, 6, 1)
    rows = make_distinct_flights(
        on(june_2020), on(june_2022), {}, DELAYED, NULL_FLIGHT_DATE
    )
    assert answer("volume_change_yoy", rows) == {
        (june_2020, 1, 100.0, None, None, None, None),
        (june_2022, 1, 100.0, None, None, None, None),
        (JUNE, 2, 50.0, 1, 100.0, 100.0, -50.0),
    }
    assert answer("yearly_on_time", rows) == {
        (2020, 1, 1, 100.0, 1),
        (2022, 1, 1, 100.0, 1),
        (2023, 2, 1, 50.0, 3),
    }


def test_top_three_ranking_skips_ranks_after_ties(answer):
    prior_year = on(date(2022, 1, 1))
    rows = make_distinct_flights(
        *map(by, ("A", "B", "C", "")),
        DELAYED,
        prior_year,
        prior_year | by("A") | CANCELLED
    )
    assert answer("consistent_leaders", rows) == {
        ("carrier", "A", 2, 2, 1),
        ("carrier", "B", 1, 1, 1),
        ("carrier", "C", 1, 1, 1),
        ("carrier", "QV", 1, 2, 1),
        ("airport", "AAA", 1, 1, 1),
    }


def test_departure_hour_is_zero_at_midnight_and_null_for_invalid_times(answer):
    causes = {"lateaircraftdelay": 10.0, "nasdelay": 30.0}
    invalid_times = ({"crsdeptime": time} for time in (60, 2401, -1, None))
    rows = make_distinct_flights(
        {"crsdeptime": 2400} | DELAYED | causes,
        {"crsdeptime": 59} | causes,
        *invalid_times
    )
    assert answer("delay_by_hour", rows) == {
        (0, 2, 1, 50.0, 10.0, 40.0, 25.0),
        (None, 4, 0, 0.0, 0.0, 0.0, None),
    }


def test_coverage_counts_flights_by_date_and_rows_by_period(answer):
    rows = [
        make_flight(),
        make_flight(run_id=2),
        make_flight(flightdate=date(2023, 5, 31)),
        make_flight(flightdate=None, depdelay=16.0),
    ]
    rows += [
        make_flight(flightdate=JULY, diverted=1.0),
        make_flight(period_year=2024, period_month=1),
    ]
    assert answer("data_quality_kpis", rows) == {(2, 3, 66.67, JUNE)}
    assert answer("rows_per_month", rows) == {
        (2023, 6, 5, 2, 1, 1),
        (2024, 1, 1, 1, 1, 0),
    }


def test_run_history_breaks_start_time_ties_by_id_and_truncates_durations(answer):
    runs = [
        {
            "run_id": 1,
            "run_status": "failed",
            "started_at": NOON,
            "ended_at": NOON + timedelta(seconds=1.9),
        },
        {"run_id": 2, "run_status": "running", "started_at": NOON},
    ]
    assert answer(
        "run_history",
        [make_flight(), make_flight(diverted=1.0), make_flight(run_id=9)],
        runs,
    ) == {
        (2, None, "running", None, NOON, None, 0, 1),
        (1, None, "failed", None, NOON, 1, 2, 2),
    }


def test_run_period_uses_conf_only_for_single_json_object_with_year_and_month(answer):
    from_conf = ("conf", 2023, 6, 2, MAY, JUNE)
    from_anchor = ("anchor", 2023, 12, 0, None, None)
    invalid = ("invalid", None, None, 0, None, None)
    expected = {
        ' {"year":2023,"month":"06"}\n': from_conf,
        '{"year":2023,"month":6,"note":{"a":1,"a":"]"}}': from_conf,
        '{"year":2023,"month":-1}': ("conf", 2023, -1, 0, None, None),
        '{"year":2023,"month":"-1"}': invalid,
        '{"year":2023,"month":6e0}': invalid,
        '{"year":2023,"month":null}': invalid,
        '{"year":2023,"month":{"a":1,"a":2}}': invalid,
        '{"year":2023,"month":6}] junk': from_anchor,
        '{"year":2023,"month":6},"x"]': from_anchor,
        '{"year":2023,"month":6},{}': from_anchor,
        '{"year":2023,"month":NaN}': from_anchor,
        '{"year":2023}': from_anchor,
    }
    runs = [
        {"run_id": i, "conf": conf, "interval_start": datetime(2024, 1, 31)}
        for i, conf in enumerate(expected)
    ]
    actual = answer(
        "period_scan", [make_flight(), make_flight(flightdate=MAY, diverted=1.0)], runs
    )
    assert actual == {
        (run_id, *outcome) for run_id, outcome in enumerate(expected.values())
    }
