"""Helpers for comparing Spark results with expected rows and with the SQL definitions."""

import math
from collections import defaultdict
from functools import cache

import duckdb
import pyarrow.parquet as pq

from gateclock.definitions import sql_definition
from tests.builders import TABLES


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def without(rows, *columns):
    """Return the rows with the given columns dropped."""
    return [
        {column: value for column, value in row.items() if column not in columns}
        for row in rows
    ]


def group_rows(rows, key):
    """Group the rows into lists by `key(row)`."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


@cache
def defined_rows(name, data_dir):
    """Run the named SQL definition in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        result = connection.sql(sql_definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    values = [row[column] for column in sorted(row)]
    return repr([v for v in values if not isinstance(v, float)]), [
        v for v in values if isinstance(v, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, column names and value types, ignoring row order."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: (
                [row[column] is None for column in sorted(row)],
                _sort_key(row),
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"
