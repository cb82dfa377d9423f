"""Test the three marts against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from gateclock.operators import queries
from tests.builders import RAW_CAUSES, make_flight, write_tables

NULL_DELAY_CAUSES = (None,) * 5


def reported(month, day, carrier, origin, delay, causes=NULL_DELAY_CAUSES, **overrides):
    """Build a raw flight row. `causes` holds the carrier, weather, NAS, security and late-aircraft delay minutes."""
    values = {
        "flightdate": date(2023, month, day),
        "reporting_airline": carrier,
        "origin": origin,
        "depdelay": delay,
    }
    return make_flight(**values, **dict(zip(RAW_CAUSES, causes)), **overrides)


RAW_ROWS = [
    reported(1, 2, "QV", "AAA", -5),
    # Exactly 15 minutes late is not delayed, so these minutes count in the airline mart but not in the cause mart.
    reported(1, 3, "QV", "AAA", 15, (5, 0, 15, 0, 0)),
    reported(1, 4, "QV", "AAA", 16, (10, 0, 0, 0, 15)),
    reported(1, 4, " QV ", "AAA", 16, (10, 0, 0, 0, 15)),
    reported(1, 5, "QV", "AAA", None, cancelled=1),
    reported(1, 6, "QV", "AAA", 200, diverted=1),
    reported(1, 2, "NA", "BBB", 30, (20, 20, 0, 0, 0), diverted=None),
    # Both cancelled and delayed.
    reported(1, 3, "NA", "BBB", 31, cancelled=1),
    reported(1, 2, "ZZ", "XXX", 60, (0, 5, 5, 50, 0), crsdeptime=None),
    reported(1, 2, "ZZ", "XXX", 60, (0, 5, 5, 50, 0), crsdeptime=None),
    reported(2, 1, "NA", "BBB", 61, (0, 0, 0, 0, 0)),
    reported(2, 2, "NA", "BBB", 0),
    reported(3, 1, "QV", "AAA", 120),
    reported(3, 2, "QV", "AAA", None, cancelled=None),
    reported(3, 3, "QV", "AAA", 1),
    # Comparisons with a null weather total are never true, so late aircraft is not the dominant cause.
    reported(4, 1, "NA", "BBB", 121, (10, None, 5, 0, 106)),
    reported(5, 1, "QV", "AAA", 10, (0, 0, 25, 0, 0)),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_flights=RAW_ROWS,
        carriers=[{"carrier_code": "QV", "carrier_name": "Quill"}],
        airports=[{"airport_code": "AAA", "airport_name": "Aville"}],
    )


def collect_in_rank_order(mart_df, *drop_columns):
    """Collect the mart's rows as tuples in rank order, replacing the leading date with its month number."""
    return [
        (row[0].month, *row[1:])
        for row in mart_df.orderBy("sort_rank", 2).drop(*drop_columns).collect()
    ]


def test_airline_mart(spark, tables):
    assert collect_in_rank_order(
        queries.airline_performance(spark, tables), "carrier_group"
    ) == [
        (5, "QV", "Quill", 1, 0, 0, 1, 100.0, 0.0, None, 0, 0, 25, 0, 0, 33.3, 1),
        (4, "NA", None, 1, 0, 1, 0, 0.0, 0.0, 121.0, 10, None, 5, 0, 106, -50.0, 2),
        (3, "QV", "Quill", 3, 0, 1, 2, 66.7, 0.0, 120.0, *NULL_DELAY_CAUSES, 16.7, 3),
        (2, "NA", None, 2, 0, 1, 1, 50.0, 0.0, 61.0, 0, 0, 0, 0, 0, 50.0, 4),
        (1, "QV", "Quill", 4, 1, 1, 2, 50.0, 25.0, 16.0, 15, 0, 15, 0, 15, None, 5),
        (1, "NA", None, 2, 1, 2, 0, 0.0, 50.0, 30.5, 20, 20, 0, 0, 0, None, 6),
        (1, "ZZ", None, 1, 0, 1, 0, 0.0, 0.0, 60.0, 0, 5, 5, 50, 0, None, 6),
    ]


def test_airport_mart(spark, tables):
    mart_df = queries.airport_delays(spark, tables)
    assert collect_in_rank_order(
        mart_df, "origin_city", "origin_state", "origin_lat", "origin_lon"
    ) == [
        (5, "AAA", "Aville", 1, 0, 0.0, None, "NAS / ATC", 1),
        (4, "BBB", None, 1, 1, 100.0, 121.0, "NAS / ATC", 2),
        (3, "AAA", "Aville", 3, 1, 33.3, 120.0, "NAS / ATC", 3),
        (2, "BBB", None, 2, 1, 50.0, 61.0, "Late aircraft", 4),
        (1, "BBB", None, 2, 2, 100.0, 30.5, "Carrier", 5),
        (1, "XXX", None, 1, 1, 100.0, 60.0, "Weather", 5),
        (1, "AAA", "Aville", 4, 1, 25.0, 16.0, "Late aircraft", 7),
    ]


def test_cause_mart(spark, tables):
    assert collect_in_rank_order(queries.delay_causes(spark, tables)) == [
        (1, 30, 25, 5, 50, 15, 125, 12.0, 24.0, 20.0, 4.0, 1),
        (2, 0, 0, 0, 0, 0, 0, None, None, None, None, 2),
        (3, *NULL_DELAY_CAUSES, None, None, None, None, None, 3),
        (4, 10, None, 5, 0, 106, None, None, None, None, None, 4),
    ]
