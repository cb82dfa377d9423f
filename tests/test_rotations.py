"""Test skewed rotations, split into slices and blocks, against sequential reference implementations."""

import random
from collections import Counter

import pytest

from gateclock.analytics import knock_on, queries, root_causes, rotations
from gateclock.operators.inputs import read_flights
from gateclock.schemas import CAUSES, RAW_FLIGHTS
from gateclock.sources.tables import read_table
from tests.builders import (
    RAW_CAUSES,
    make_edge_case_flights,
    make_flight,
    flights,
    make_dataframe,
    write_tables,
)
from tests.comparing import assert_same_rows, defined_rows, group_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case flights plus one skewed rotation whose delay propagates across hundreds of legs."""
    rng = random.Random(3)
    shuttle_flights = [
        make_flight(
            **{cause: rng.choice([0.0, 0.0, 3.0, None]) for cause in RAW_CAUSES[:-1]},
            lateaircraftdelay=(
                0.0 if i in (100, 101, 140, 147) else rng.choice([0.5, 40.0])
            ),
            tail_number="UNKNOWN",
            flight_number_reporting_airline=f"{i:04d}",
            origin="AB"[i % 2],
            dest="BA"[i % 2],
        )
        for i in range(1200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        raw_flights=make_edge_case_flights() + shuttle_flights,
    )


@pytest.fixture(scope="module")
def sliced_legs(spark, crowded_dir):
    return rotations.link_legs(read_flights(spark, crowded_dir), slices=13)


def test_slices_are_used_only_for_skewed_rotations(spark, crowded_dir, sample_dir):
    skewed_df, balanced_df = (
        read_table(spark, data_dir, RAW_FLIGHTS)
        for data_dir in (crowded_dir, sample_dir)
    )
    assert rotations.estimate_skew_slices(skewed_df, min_crowded_legs=100) == 8
    assert rotations.estimate_skew_slices(balanced_df, min_crowded_legs=100) is None
    assert rotations.estimate_skew_slices(skewed_df) is None
    assert (
        rotations.estimate_skew_slices(
            make_dataframe(spark, "raw_flights", [make_flight()] * 1000),
            min_crowded_legs=100,
        )
        is None
    )


def test_legs_are_linked_across_slices(sliced_legs, crowded_dir):
    assert_same_rows(
        rotations.with_inbound_leg(sliced_legs),
        defined_rows("aircraft_rotations", crowded_dir),
    )


@pytest.mark.parametrize("legs_per_block", [1, 7])
def test_delay_chains_are_merged_across_blocks(
    sliced_legs, crowded_dir, legs_per_block
):
    assert_same_rows(
        knock_on.build_delay_chains(sliced_legs, legs_per_block),
        defined_rows("delay_chains", crowded_dir),
    )


def reference_root_causes(legs):
    direct, inherited = Counter(), Counter()
    for rotation in group_rows(
        legs, lambda leg: (leg["tail_number"], leg["flight_date"])
    ).values():
        prev_dest, prev_delays = None, {}
        for leg in sorted(
            rotation, key=lambda leg: [leg[column] for column in rotations.LEG_ORDER]
        ):
            leg_direct = {
                cause: max(leg[f"{cause}_delay_min"] or 0.0, 0.0) for cause in CAUSES
            } | {"untraced": 0.0}
            late_aircraft_min = leg_direct.pop("late_aircraft")
            if prev_dest != leg["origin_airport_code"] or not sum(prev_delays.values()):
                prev_delays = {"untraced": 1.0}
            leg_inherited = {
                cause: late_aircraft_min
                * prev_delays.get(cause, 0.0)
                / sum(prev_delays.values())
                for cause in leg_direct
            }
            for cause in leg_direct:
                direct[leg["flight_month"], cause] += leg_direct[cause]
                inherited[leg["flight_month"], cause] += leg_inherited[cause]
            prev_dest, prev_delays = leg["dest_airport_code"], {
                cause: leg_direct[cause] + leg_inherited[cause] for cause in leg_direct
            }
    return [
        {
            "flight_month": month,
            "root_cause": cause,
            "direct_min": minutes,
            "inherited_min": inherited[month, cause],
        }
        for (month, cause), minutes in direct.items()
    ]


@pytest.mark.parametrize("legs_per_block", [1, 7, knock_on.LEGS_PER_BLOCK])
def test_root_causes_are_traced_to_any_depth(sliced_legs, crowded_dir, legs_per_block):
    expected = reference_root_causes(defined_rows("legs", crowded_dir))
    assert_same_rows(
        root_causes.attribute_delay_to_root_causes(sliced_legs, legs_per_block),
        expected,
    )


def test_missed_connections_at_busy_hub_match_pairwise_count(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(3000):
        route = rng.sample(["HUB", rng.choice("ABC")], 2)
        dep_time, arr_time = (
            rng.randrange(24) * 100 + rng.randrange(60) for _ in range(2)
        )
        overrides = dict(
            zip(("origin", "dest"), route),
            crsdeptime=dep_time,
            crsarrtime=arr_time,
            cancelled=i % 20 * 1.0,
        )
        delays = {
            name: rng.choice([None, rng.randrange(-40, 400) / 2])
            for name in ("depdelay", "arrdelay")
        }
        rows += flights(1 + i % 2, **overrides, **delays)
    data_dir = write_tables(tmp_path, raw_flights=rows)
    assert_same_rows(
        queries.missed_connections(spark, data_dir),
        defined_rows("missed_connections", data_dir),
    )
