"""Test parsing of delivered CSV files against the standard library's CSV reader."""

import random
from collections import defaultdict

import pytest
from gateclock.quality.queries import header_drift
from gateclock.schemas import REQUIRED_HEADERS
from gateclock.sources import deliveries, queries
from gateclock.sources.csv_records import CsvFile
from gateclock.sources.files import ROWS_PER_BATCH, Spool, map_files
from gateclock.sources.store import Store
from tests.builders import (
    BYTE_ORDER_MARK,
    make_csv_text,
    extract,
    make_flight,
    flights,
    make_dataframe,
    read_rows,
)
from tests.comparing import assert_same_rows
from tests.plain_files import ReferenceFile


def load_reference_files(data_dir):
    return {
        row["file_id"]: ReferenceFile(row["csv_text"])
        for row in read_rows(data_dir, "flight_extracts")
    }


def test_validation_matches_reference(spark, data_dir):
    expected = [
        {
            "file_id": file_id,
            "missing_columns": ",".join(f.missing),
            "data_lines": f.data_lines,
            "status": f.validation,
        }
        for file_id, f in load_reference_files(data_dir).items()
    ]
    assert_same_rows(queries.validate_extracts(spark, data_dir), expected)


def test_scan_returns_rows_from_readable_files_and_reports_unreadable_files(
    spark, data_dir, tmp_path
):
    files = load_reference_files(data_dir)
    expected = [
        {"file_id": file_id} | row
        for file_id, file in files.items()
        if file.is_readable
        for row in file.rows
    ]
    assert_same_rows(
        queries.tolerant_csv_scan(spark, data_dir, str(tmp_path)), expected
    )
    errors_df = Store(spark, f"{tmp_path}/quarantine").read_latest(queries.FILE_FAULTS)
    assert {row.file_id: row.fault for row in errors_df.collect()} == {
        file_id: "missing_columns" if file.missing else "bad_value"
        for file_id, file in files.items()
        if not file.is_readable
    }


def test_quarantine_identifies_each_invalid_field(spark, data_dir):
    expected = [
        {
            "file_id": file_id,
            "record_no": record_no,
            "column_name": column,
            "raw_value": raw_value,
        }
        for file_id, file in load_reference_files(data_dir).items()
        for record_no, column, raw_value in file.bad_values
    ]
    assert_same_rows(queries.quarantine_bad_values(spark, data_dir), expected)


def test_header_drift_summarizes_each_layout(spark, data_dir):
    landed_at_by_header = defaultdict(list)
    for row in read_rows(data_dir, "flight_extracts"):
        landed_at_by_header[tuple(ReferenceFile(row["csv_text"]).header)].append(
            row["landed_at"]
        )
    expected = [
        {
            "layout": ",".join(header),
            "deliveries": len(timestamps),
            "first_landed_at": min(timestamps),
            "last_landed_at": max(timestamps),
            "missing_names": len(set(REQUIRED_HEADERS) - set(header)),
            "extra_names": sum(name not in ("", *REQUIRED_HEADERS) for name in header),
            "in_required_order": tuple(
                name for name in header if name in REQUIRED_HEADERS
            )
            == REQUIRED_HEADERS,
        }
        for header, timestamps in landed_at_by_header.items()
    ]
    assert_same_rows(header_drift(spark, data_dir), expected)


def generate_fuzz_texts(count):
    """Generate seeded random strings from characters that affect CSV parsing."""
    rng = random.Random(7)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        "\N{LINE SEPARATOR}",
        BYTE_ORDER_MARK,
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(count)]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 1000])
def test_fuzzed_csv_parsing_matches_stdlib_regardless_of_chunk_boundaries(
    tmp_path, chunk_bytes
):
    header = ["a", "b", "c"]
    for text in (
        f"a,b,c\n{body}"
        for body in generate_fuzz_texts(4000 if chunk_bytes == 1000 else 800)
    ):
        reference, content = ReferenceFile(text), text.encode()
        expected = [
            dict.fromkeys(header)
            | {name: field or None for name, field in zip(header, record)}
            | {"record_no": record_no}
            for record_no, record in enumerate(reference.records, start=1)
        ]
        chunks = (
            content[start : start + chunk_bytes]
            for start in range(0, len(content), chunk_bytes)
        )
        csv = CsvFile(chunks, lambda: Spool(tmp_path.as_uri(), memory_bytes=3))
        records = [
            record
            for block in csv.texts(header)
            for record in block.sort_by("record_no").to_pylist()
        ]
        assert (records, csv.is_unclosed, csv.data_lines()) == (
            expected,
            reference.is_unclosed,
            reference.data_lines,
        ), text
    assert list(tmp_path.iterdir()) == []


def make_extract_df(spark, rows):
    return make_dataframe(spark, "flight_extracts", [extract(1, make_csv_text(rows))])


def test_clock_times_round_half_away_from_zero(spark):
    expected = {
        "0730": 730,
        "730.00": 730,
        "+730.5": 731,
        "-0.5": -1,
        "0.49999999999999999999": 0,
    }
    expected |= {str(number): number for number in (10**18, 2**63 - 1, -(2**63))}
    scanned_df = deliveries.scan_flights(
        make_extract_df(
            spark, [make_flight(crsdeptime=text, tail_number=text) for text in expected]
        )
    )
    assert {row.tail_number: row.crsdeptime for row in scanned_df.collect()} == expected


@pytest.mark.parametrize(
    ("column", "texts"),
    [
        (
            "depdelay",
            [
                "1e3",
                " 1",
                "1\n",
                "1.",
                ".5",
                "1,204.00",
                "NaN",
                "Infinity",
                "1d",
                "--",
                "٣",
                "9" * 400,
            ],
        ),
        (
            "deptime",
            [
                "07:45",
                "9" * 25,
                "9" * 19 + ".5",
                str(2**63),
                f"{2**63 - 1}.5",
                str(-(2**63) - 1),
            ],
        ),
        (
            "flightdate",
            [
                "2023-6-1",
                "2023-02-29",
                "0000-01-01",
                "2023-06-01 ",
                "2023-06-01T08:00",
                "20230601",
            ],
        ),
    ],
)
def test_rejects_invalid_values_that_a_cast_might_accept(spark, column, texts):
    invalid_df = deliveries.bad_values(
        make_extract_df(spark, [make_flight(**{column: text}) for text in texts])
    )
    assert [row.raw_value for row in invalid_df.orderBy("record_no").collect()] == texts


def test_duplicate_column_name_uses_first_occurrence(spark):
    text = make_csv_text(
        [make_flight(origin="FIRST", other="SECOND")], (*REQUIRED_HEADERS, "Other")
    ).replace("Other", "Origin")
    assert (
        deliveries.scan_flights(
            make_dataframe(spark, "flight_extracts", [extract(1, text)])
        )
        .first()
        .origin
        == "FIRST"
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'a "long", long\r\nremark ' * 50_000
    assert (
        deliveries.scan_flights(
            make_extract_df(spark, [make_flight(origincityname=long_value)])
        )
        .first()
        .origincityname
        == long_value
    )


def test_multi_batch_file_is_fully_read_with_continuous_record_numbers(spark):
    rows = flights(2 * ROWS_PER_BATCH + 1)
    assert deliveries.scan_flights(
        make_extract_df(spark, rows)
    ).distinct().count() == len(rows)
    invalid_record_numbers = [1, ROWS_PER_BATCH, ROWS_PER_BATCH + 1, len(rows)]
    for record_no in invalid_record_numbers:
        rows[record_no - 1]["distance"] = "far"
    assert (
        sorted(
            row.record_no
            for row in deliveries.bad_values(make_extract_df(spark, rows)).collect()
        )
        == invalid_record_numbers
    )


def test_tasks_emit_raw_strings_and_spark_rejects_invalid_files_entirely(
    spark, monkeypatch
):
    captured_dfs = []

    def spy_map_files(*args):
        captured_dfs.append(map_files(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(deliveries, "map_files", spy_map_files)
    # The invalid distances are synthetic test values.
    texts = [
        make_csv_text([make_flight(distance=text) for text in distances])
        for distances in (["7.5"], ["8", "far", "near"])
    ]
    files_df = make_dataframe(
        spark,
        "flight_extracts",
        [extract(file_id, text) for file_id, text in enumerate(texts)],
    )
    result_df = deliveries.read_flights_and_faults(files_df).select(
        "file_id", "distance", "fault", "detail"
    )
    assert sorted(result_df.collect()) == [
        (0, 7.5, None, None),
        (1, None, "bad_value", "2 bad in Distance"),
    ]
    (raw_fields_df,) = captured_dfs
    assert {row.distance for row in raw_fields_df.collect()} == {
        "7.5",
        "8",
        "far",
        "near",
        None,
    }
