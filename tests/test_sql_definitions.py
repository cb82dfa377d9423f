"""Test that every query with a SQL definition matches it on sample, edge-case and empty tables."""

from functools import partial

import pytest

from gateclock.catalog import discover_queries
from gateclock.definitions import get_definition_names
from gateclock.runtime import run_concurrently
from tests.comparing import assert_same_rows, defined_rows

QUERIES = discover_queries()


def compare(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    expected = defined_rows(name, data_dir)
    try:
        assert_same_rows(result, expected)
        assert all(list(row) == result.columns for row in expected[:1])
    except AssertionError as exc:
        exc.add_note(f"Input tables: {data_dir}")
        raise


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & get_definition_names()))
def test_query_matches_sql_definition(spark, sample_dir, awkward_dir, empty_dir, name):
    run_concurrently(
        spark,
        [
            partial(compare, spark, name, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize(
    "name",
    ["airline_performance", "incremental_mart_refresh", "period_scan", "run_history"],
)
def test_results_do_not_depend_on_session_config(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    compare(session, name, awkward_dir)
