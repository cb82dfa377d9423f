"""Test that data quality checks detect injected errors and that quality gates report them."""

import pytest

from gateclock.functions.periods import Period
from gateclock.quality import checks, gates, queries
from gateclock.quality.gates import DataCheckError
from gateclock.sources.deliveries import validate
from tests.builders import (
    make_csv_text,
    extract,
    make_flight,
    flights,
    make_dataframe,
    write_tables,
)


def test_unique_check_counts_duplicated_values_and_ignores_nulls(spark):
    df = spark.sql("SELECT explode(array(1, 1, 1, 2, 2, 3, NULL, NULL)) AS key")
    assert checks.unique(df, "numbers", "key").collect() == [
        ("numbers", "key", "unique", 2, False)
    ]


def test_file_gate_reports_each_failure_reason(spark):
    valid_csv = make_csv_text(flights(1000))
    texts = [
        valid_csv,
        make_csv_text(flights(999)),
        valid_csv.replace("AirTime", "airtime"),
    ]
    validated_df = validate(
        make_dataframe(
            spark,
            "flight_extracts",
            [extract(file_id, text) for file_id, text in enumerate(texts)],
        )
    )
    gates.require_valid_files(validated_df.filter("file_id = 0"))
    with pytest.raises(
        DataCheckError, match="file 1 has only 999 data lines; file 2 lacks AirTime$"
    ):
        gates.require_valid_files(validated_df)


def test_presence_gate_lists_missing_months_up_to_limit_and_counts_the_rest(
    spark, awkward_dir
):
    def require_months(start, end):
        gates.require_files_present(
            queries.check_files_present(spark, awkward_dir, start, end)
        )

    require_months(Period(2023, 6), Period(2023, 8))
    with pytest.raises(DataCheckError, match=": 2023-05; 2023-09$"):
        require_months(Period(2023, 5), Period(2023, 9))
    with pytest.raises(DataCheckError, match="and 5 more$") as exc_info:
        require_months(
            Period(1990, 1), Period(1990, 1).plus(gates.MAX_REPORTED_FAILURES + 4)
        )
    assert exc_info.value.findings.count() == gates.MAX_REPORTED_FAILURES + 5


@pytest.mark.parametrize(
    ("check", "gate", "fault", "message"),
    [
        (
            queries.quality_suite,
            gates.require_tests_passed,
            {"dest": None},
            "stage_flights.dest_airport_code",
        ),
        (
            queries.check_accepted_values,
            gates.require_accepted_values,
            {"cancellationcode": "b"},
            '"b" in stage',
        ),
    ],
)
def test_quality_gates_accept_valid_flights_and_raise_on_invalid_data(
    spark, tmp_path, check, gate, fault, message
):
    gate(
        check(
            spark,
            write_tables(
                tmp_path / "clean", raw_flights=[make_flight(cancellationcode="B")]
            ),
        )
    )
    with pytest.raises(DataCheckError, match=message):
        gate(
            check(
                spark,
                write_tables(tmp_path / "faulty", raw_flights=[make_flight(**fault)]),
            )
        )
