"""Test the change previews for pending files and lookup editions."""

from collections import Counter

from gateclock.quality import queries
from gateclock.schemas import FLIGHT_KEY
from tests.builders import (
    NOON,
    make_csv_text,
    extract,
    make_flight,
    flights,
    read_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, defined_rows, group_rows
from tests.plain_files import ReferenceFile


def test_overlap_classifies_records_as_new_duplicate_or_correction(spark, tmp_path):
    existing_rows = [
        make_flight(carrierdelay=5.0),
        make_flight(carrierdelay=5.0),
        make_flight(flightdate=None),
    ]
    new_rows = [make_flight(dest="CCC")]
    duplicates = [
        make_flight(carrierdelay=5.0, origin=" AAA "),
        make_flight(flightdate=None),
    ]
    corrections = [
        make_flight(weatherdelay=5.0),
        make_flight(weatherdelay=5.0),
        make_flight(flightdate=None, diverted=1.0),
    ]
    files = [
        extract(1, make_csv_text(new_rows + duplicates + corrections)),
        extract(2, make_csv_text([make_flight(depdelay="n/a")])),
    ]
    overlap_df = queries.delivery_overlap(
        spark, write_tables(tmp_path, raw_flights=existing_rows, flight_extracts=files)
    )
    assert_same_rows(
        overlap_df,
        [
            {
                "file_id": 1,
                "records": 6,
                "new_records": 1,
                "repeats": 2,
                "corrections": 3,
            }
        ],
    )


def test_overlap_matches_full_row_comparison(spark, data_dir, tmp_path):
    def get_key(record):
        return tuple(record[column] for column in FLIGHT_KEY)

    def get_values(record):
        return tuple(
            value
            for column, value in record.items()
            if column not in ("run_id", "loaded_at")
        )

    files = {
        row["file_id"]: ReferenceFile(row["csv_text"])
        for row in read_rows(data_dir, "flight_extracts")
    }
    raw_rows = [
        make_flight(**row, run_id=key)
        for key, file in files.items()
        if file.is_readable
        for row in file.rows
    ]
    incoming_rows = defined_rows(
        "flight_versions", write_tables(tmp_path, raw_flights=raw_rows)
    )
    existing_rows = defined_rows("flight_versions", data_dir)
    existing_keys = set(map(get_key, existing_rows))
    existing_values = set(map(get_values, existing_rows))
    expected = []
    for file_id, records in group_rows(
        incoming_rows, lambda record: record["run_id"]
    ).items():
        matches = Counter(
            (get_key(row) in existing_keys, get_values(row) in existing_values)
            for row in records
        )
        counts = {
            "new_records": matches[False, False],
            "repeats": matches[True, True],
            "corrections": matches[True, False],
        }
        expected.append({"file_id": file_id, "records": len(records), **counts})
    assert_same_rows(queries.delivery_overlap(spark, data_dir), expected)


def test_lookup_changes_include_affected_flight_counts(spark, tmp_path):
    airports_csv = "airport_code,airport_name\nAAA,Renamed\nCCC,New\nSAM,Same\nTWO,Twice\nTWO,Twice\n"
    input_dir = write_tables(
        tmp_path,
        raw_flights=[*flights(2), *flights(2), make_flight(dest="AAA")],
        carriers=[{"carrier_code": "QV"}],
        airports=[
            {"airport_code": code, "airport_name": name}
            for code, name in (
                ("AAA", "Old"),
                ("BBB", "Gone"),
                ("SAM", "Same"),
                ("TWO", "Twice"),
            )
        ],
        lookup_files=[
            {
                "edition_id": 1,
                "file_name": "airports.csv",
                "saved_at": NOON,
                "csv_text": airports_csv,
            }
        ],
    )
    assert sorted(queries.lookup_changes(spark, input_dir).collect()) == [
        ("airports", "AAA", "changed", 3),
        ("airports", "BBB", "dropped", 2),
        ("airports", "CCC", "added", 0),
        ("airports", "TWO", "changed", 0),
    ]


def test_lookup_changes_are_empty_without_editions(spark, empty_dir):
    assert queries.lookup_changes(spark, empty_dir).isEmpty()
