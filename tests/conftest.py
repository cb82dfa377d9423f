import os

import pytest

from gateclock.catalog import discover_queries
from gateclock.runtime import build_session
from tests.builders import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gateclock-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run many tiny jobs, which fill the JVM code cache and would each zero out large memory pages.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the mid-sized sample dataset."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of the largest sample dataset, for tests that need many flights."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with many nulls, ties, duplicates and malformed records."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a query over raw rows, with one airport and two carriers in the lookup tables.

    It returns a set of tuples, with doubles rounded to two decimal places so that expected rows can be written by hand.
    """
    lookups = {
        "carriers": [
            {"carrier_code": "QV", "carrier_name": "Quill", "carrier_group": "Value"},
            {"carrier_code": "NA", "carrier_name": "North", "carrier_group": "Value"},
        ],
        "airports": [
            {
                "airport_code": "AAA",
                "airport_name": "Afield",
                "latitude": 1.0,
                "longitude": 2.0,
            }
        ],
    }

    def run_query(query, raw_flights, load_runs=(), **options):
        folder = write_tables(
            tmp_path_factory.mktemp(query),
            raw_flights=raw_flights,
            load_runs=load_runs,
            **lookups
        )
        result = discover_queries()[query](spark, folder, **options).collect()
        rounded_rows = {
            tuple(
                round(value, 2) if isinstance(value, float) else value for value in row
            )
            for row in result
        }
        assert len(rounded_rows) == len(result)
        return rounded_rows

    return run_query
