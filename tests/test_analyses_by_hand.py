"""Test diagnostics and analyses on synthetic flights against hand-computed rows, covering ties, nulls and boundaries."""

from datetime import date, datetime

from tests.builders import make_flight, make_distinct_flights

MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
NEXT_DAY = date(2023, 6, 2)
DELAYED = {"depdelay": 16.0}
CANCELLED = {"cancelled": 1.0}


def make_leg(origin, dest, dep_time, arr_time=None, **overrides):
    return make_flight(
        origin=origin, dest=dest, crsdeptime=dep_time, crsarrtime=arr_time, **overrides
    )


def test_column_profile_distinguishes_null_blank_and_padded_values(answer):
    rows = [
        make_flight(origin=code)
        for code in ("AAA", "AAA", "aaa", "AAA\N{NO-BREAK SPACE}", "", "\t ", None)
    ]
    profile = {row[2]: row for row in answer("raw_column_profile", rows)}
    assert len(profile) == 28
    assert profile["origin"] == (2023, 6, "origin", 7, 1, 2, 1, 5)
    assert profile["distance"] == (2023, 6, "distance", 7, 7, 0, 0, 0)


def test_reconciliation_counts_each_raw_row_as_diverted_duplicate_or_staged(answer):
    same_key_rows = [
        make_flight(dest=None),
        *(
            make_flight(dest=None, reporting_airline=" QV", diverted=flag)
            for flag in (None, 2.0)
        ),
    ]
    other_rows = [
        make_flight(dest=None, flight_number_reporting_airline="1 "),
        make_flight(flightdate=None, diverted=1.0),
    ]
    assert answer("staging_reconciliation", same_key_rows + other_rows) == {
        (JUNE, "QV", 4, 1, 1, 2),
        (None, "QV", 1, 1, 0, 0),
    }


def test_restated_flights_require_versions_with_different_outcomes(answer):
    rows = [
        *(
            make_flight(dest="A", depdelay=15.0),
            make_flight(dest="A", depdelay=15.5, run_id=2),
            make_flight(dest="A", depdelay=15.5),
        ),
        *(
            make_flight(dest=None, depdelay=None),
            make_flight(dest=None, depdelay=None, diverted=1.0),
        ),
        *(
            make_flight(dest="C", cancelled=2.0),
            make_flight(dest="C", tail_number="Q2", diverted=None),
        ),
    ]
    assert answer("restated_flights", rows) == {
        (JUNE, "QV", "1", "AAA", "A", 800, 3, 2, 2, 15.0, 15.5, True, False, False),
        (JUNE, "QV", "1", "AAA", None, 800, 2, 2, 1, None, None, False, False, True),
    }


def test_lookup_coverage_reports_empty_codes_and_ignores_nulls(answer):
    rows = make_distinct_flights(
        {},
        {"flightdate": MAY},
        {"dest": None, "origin": "aaa"},
        {"dest": "AAA", "reporting_airline": " "},
    )
    assert answer("lookup_coverage", rows) == {
        ("dest", "BBB", 2, 50.0, MAY, JUNE),
        ("origin", "aaa", 1, 25.0, JUNE, JUNE),
        ("carrier", "", 1, 25.0, JUNE, JUNE),
    }


def test_most_common_label_breaks_ties_ascending_with_nulls_last(answer):
    labels = ({"origincityname": city} for city in (None, "b", "Z"))
    assert answer(
        "split_airport_labels",
        make_distinct_flights(*labels, {"origin": "ONE"}, {"origin": "ONE"}),
    ) == {
        ("AAA", "Z", "PL", 1, JUNE, JUNE, True),
        ("AAA", "b", "PL", 1, JUNE, JUNE, False),
        ("AAA", None, "PL", 1, JUNE, JUNE, False),
    }


def test_value_rules_handle_midnight_and_require_causes_from_fifteen_minutes(answer):
    rows = make_distinct_flights(
        {
            "crsdeptime": 2350,
            "deptime": 10,
            "depdelay": 20.0,
            "arrdelay": 15.0,
            "nasdelay": 15.0,
        },
        {"deptime": 801, "arrdelay": 15.0},
        {"deptime": 975, "arrdelay": 14.0, "nasdelay": 14.0},
        CANCELLED | {"cancellationcode": "a"},
    )
    violated_rules = (
        "departure_delay_off_the_clock",
        "causes_do_not_add_up",
        "impossible_clock_time",
    )
    violated_rules += ("causes_without_late_arrival", "cancelled_without_reason")
    assert answer("value_rule_violations", rows) == {
        (JUNE, "QV", rule, 1, 25.0) for rule in violated_rules
    }


def test_congestion_window_extends_thirty_minutes_and_crosses_midnight(answer):
    rows = make_distinct_flights(
        {"crsdeptime": 2329},
        {"crsdeptime": 2400} | DELAYED,
        {"crsdeptime": 0, "flightdate": NEXT_DAY},
        {"crsdeptime": 30, "flightdate": NEXT_DAY},
        {"crsdeptime": 2330} | CANCELLED,
        {"crsdeptime": 2360},
    )
    assert answer("airport_congestion", rows) == {
        ("AAA", 0, 1, 0, 0.0),
        ("AAA", 2, 3, 1, 33.33),
    }


def test_volume_correlation_requires_twelve_months_and_nonzero_variance(answer):
    def make_monthly_overrides(origin, months, **overrides):
        return [
            {"origin": origin, "flightdate": date(2023, month, 1), **overrides}
            for month in months
        ]

    varying_volume = make_monthly_overrides("A", range(1, 13)) + make_monthly_overrides(
        "A", range(1, 7), **DELAYED
    )
    rows = make_distinct_flights(
        *varying_volume,
        *make_monthly_overrides("B", range(1, 13)),
        *make_monthly_overrides("C", range(1, 12))
    )
    assert answer("volume_punctuality_link", rows) == {
        ("A", 12, 1.5, -1.0, -50.0),
        ("B", 12, 1.0, None, None),
    }


def test_single_delayed_month_is_an_outlier_among_nine_months_but_not_eight(answer):
    rows = [
        make_flight(
            reporting_airline=carrier,
            flightdate=date(2023, month, 1),
            depdelay=16.0 * (month == 6),
        )
        for carrier, month_count in (("QV", 9), ("NA", 8), ("ZZ", 5))
        for month in range(1, month_count + 1)
    ]
    assert answer("outlier_months", rows) == {("QV", JUNE, 1, 0.0, 88.89, 33.33, -2.67)}


def test_disruption_episodes_span_years_and_end_on_empty_or_half_on_time_days(answer):
    dec_31, jan_1, jan_3, jan_4 = date(2022, 12, 31), *(
        date(2023, 1, day) for day in (1, 3, 4)
    )
    days = [
        (dec_31, DELAYED),
        (jan_1, DELAYED | CANCELLED),
        (jan_3, CANCELLED),
        (jan_4, DELAYED),
        (jan_4, {}),
    ]
    assert answer(
        "disruption_episodes",
        make_distinct_flights(
            *({"flightdate": day} | outcome for day, outcome in days)
        ),
    ) == {
        ("QV", dec_31, jan_1, 2, 2, 1, 2),
        ("QV", jan_3, jan_3, 1, 1, 1, 0),
    }


def test_revisions_include_only_load_dates_that_changed_a_metric(answer):
    def make_flight_loaded_on(day, **overrides):
        return make_flight(loaded_at=datetime(2024, 1, day), **overrides)

    rows = [
        make_flight_loaded_on(1, **DELAYED),
        make_flight_loaded_on(2, dest="NEW"),
        make_flight_loaded_on(3, depdelay=90.0),
        make_flight_loaded_on(4, depdelay=15.0),
    ]
    assert answer("on_time_revisions", rows) == {
        (JUNE, date(2024, 1, 1), 1, 1, 0.0, None),
        (JUNE, date(2024, 1, 2), 1, 2, 50.0, 50.0),
        (JUNE, date(2024, 1, 4), 0, 2, 100.0, 50.0),
    }


def test_rotations_skip_cancelled_legs_break_ties_by_code_and_reset_daily(answer):
    rows = [
        make_leg("A", "B", 800, arrdelay=7.0),
        make_leg("B", "X", 900, **CANCELLED),
        make_leg("B", "C", 1000, lateaircraftdelay=3.0),
        make_leg("D", "E", 1000),
        make_leg("E", "A", 100, flightdate=NEXT_DAY),
        make_leg("E", "F", None),
        make_leg("E", "F", 1100, tail_number=" "),
    ]
    assert answer("aircraft_rotations", rows) == {
        (JUNE, "QV", "1", "A", "B", 800, "Q1", 1, False, None, None, 0.0, None),
        (JUNE, "QV", "1", "B", "C", 1000, "Q1", 2, True, "A", 7.0, 0.0, 3.0),
        (JUNE, "QV", "1", "D", "E", 1000, "Q1", 3, False, None, None, 0.0, None),
        (NEXT_DAY, "QV", "1", "E", "A", 100, "Q1", 1, False, None, None, 0.0, None),
    }


def test_delay_chains_end_on_zero_delay_or_airport_mismatch(answer):
    legs = [
        ("A", "B", 9.0),
        ("B", "C", 20.0),
        ("C", "D", 0.5),
        ("D", "E", 0.0),
        ("E", "F", 4.0),
        ("X", "Y", 8.0),
    ]
    rows = [
        make_leg(origin, dest, 800 + i, lateaircraftdelay=minutes)
        for i, (origin, dest, minutes) in enumerate(legs)
    ]
    assert answer("delay_chains", rows) == {
        (JUNE, "QV", "1", "A", "B", 800, "Q1", 0.0, 2, 20.5, "D"),
        (JUNE, "QV", "1", "D", "E", 803, "Q1", 0.0, 1, 4.0, "F"),
    }


def test_connections_span_30_to_180_minutes_across_midnight_and_exclude_return_flights(
    answer,
):
    def make_outbound_leg(dest, dep_time, **overrides):
        return make_leg("HUB", dest, dep_time, 2300, flightdate=NEXT_DAY, **overrides)

    rows = [
        make_leg("A", "HUB", 2330, 30, arrdelay=10.0),
        make_outbound_leg("TOO_SOON", 59),
        make_outbound_leg("MISSED", 100, depdelay=9.5),
        make_outbound_leg("JUST_MADE", 100, depdelay=10.0),
        make_outbound_leg("CANCELLED", 101, **CANCELLED),
        make_outbound_leg("LAST", 330, depdelay=None),
        make_outbound_leg("TOO_LATE", 331),
        make_outbound_leg("A", 100),
        make_outbound_leg("RIVAL", 200, reporting_airline="NA"),
    ]
    assert answer("missed_connections", rows * 2) == {("HUB", "QV", 4, 1, 1, 50.0)}
