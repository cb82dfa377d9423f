"""Test archive extraction and lake ingestion by checking the files written to disk."""

import hashlib
import io
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from gateclock.sources import queries
from gateclock.sources.archives import ARCHIVES, StorageError
from gateclock.sources.deliveries import EXTRACTS, set_down
from gateclock.sources.lake import Lake
from tests.builders import NOON, extract, make_dataframe, read_rows, make_zip
from tests.comparing import assert_same_rows, collect_dicts
from tests.plain_files import ReferenceArchive, ReferenceFile


def read_files_recursively(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_unpacking_writes_first_csv_of_each_archive_unchanged(
    spark, data_dir, tmp_path
):
    archives = [ReferenceArchive(row) for row in read_rows(data_dir, "flight_archives")]
    expected = [
        {
            "archive_id": archive.id,
            **archive.period,
            "status": archive.unpacking,
            "member_name": archive.member,
            "csv_bytes": archive.member and len(archive.content),
            "csv_sha256": archive.member
            and hashlib.sha256(archive.content).hexdigest(),
        }
        for archive in archives
    ]
    assert_same_rows(queries.unpack_archives(spark, data_dir, str(tmp_path)), expected)

    def get_landing_name(archive):
        month = (
            "undated" if archive.year is None else f"{archive.year}_{archive.month:02d}"
        )
        return f"flights_{month}_{archive.id}.csv"

    assert read_files_recursively(tmp_path / "landing") == {
        get_landing_name(a): a.content for a in archives if a.member
    }


def test_lake_keeps_latest_valid_delivery_per_partition_and_file_name(spark, data_dir):
    latest = {}
    for row in sorted(
        read_rows(data_dir, "flight_extracts"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    ):
        file = ReferenceFile(row["csv_text"])
        if file.validation == "ok":
            partition_dir = (
                f"raw/year={row['period_year']}/month={row['period_month']:02d}"
            )
            latest[partition_dir, row["file_name"]] = {
                "lake_folder": partition_dir,
                "file_name": row["file_name"],
                "file_id": row["file_id"],
                "record_count": len(file.records) + file.is_unclosed,
            }
    assert_same_rows(queries.land_raw_lake(spark, data_dir), list(latest.values()))


def land(lake, rows):
    with set_down(
        make_dataframe(lake.spark, "flight_extracts", rows), EXTRACTS
    ) as deliveries:
        return lake.land(deliveries)


def read_stored_deliveries(lake):
    rows = collect_dicts(lake.deliveries())
    for row in rows:
        row["csv_text"] = (
            Path(row.pop("location").removeprefix("file:")).read_bytes().decode()
        )
    return rows


def test_redelivery_overwrites_only_the_matching_file_and_only_if_newer(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    initial = [extract(1, "h\nold", "a.csv"), extract(2, "h\r\nother\r\n", "b.csv")]
    redelivery = extract(3, "h\nnew\nrows", "a.csv", landed_at=NOON + timedelta(1))
    assert land(lake, initial).count() == 2
    assert land(lake, [redelivery]).count() == 1
    assert land(lake, [*initial, redelivery]).count() == 0
    assert read_files_recursively(tmp_path / "raw") == {
        "year=2023/month=06/a.csv": b"h\nnew\nrows",
        "year=2023/month=06/b.csv": b"h\r\nother\r\n",
    }
    assert_same_rows(read_stored_deliveries(lake), [initial[1], redelivery])


def test_file_names_cannot_cause_path_traversal_hidden_files_or_altered_content(
    spark, tmp_path
):
    # Synthetic malicious file names.
    unsafe_names = [
        "../../../up.csv",
        "/abs.csv",
        "_hidden.csv",
        ".dot",
        "a:b.csv",
        "",
        "x" * 300,
        "é" * 130,
        "a\nb",
        "~a",
    ]
    safe_names = [
        "a b.csv",
        "plain.csv.gz",
        "a+b.csv",
        "vols_été.csv",
        "100%25 #1?.csv",
        "[a]{b}*.csv",
        "x" * 255,
    ]
    rows = [
        extract(file_id, f"h\n{file_id}", name)
        for file_id, name in enumerate(unsafe_names + safe_names)
    ]
    lake = Lake(spark, str(tmp_path / "a lake"))
    land(lake, rows)
    stored = read_files_recursively(tmp_path / "a lake/raw/year=2023/month=06")
    assert {name for name in stored if not name.startswith("~")} == set(safe_names)
    assert sorted(stored.values()) == sorted(row["csv_text"].encode() for row in rows)
    assert_same_rows(read_stored_deliveries(lake), rows)


def test_storage_error_is_not_treated_as_a_corrupt_archive(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("timed out")

    stream = pa.PythonFile(FailingStream(make_zip({"a.csv": "h"})), "r")
    monkeypatch.setattr("gateclock.sources.archives.open_bytes", lambda file: stream)
    with pytest.raises(StorageError, match="timed out"):
        list(ARCHIVES.csv_chunks({"period_year": 2023}, 100))
