"""Test warehouse file loading against a pure-Python reference implementation."""

from collections import defaultdict
from pathlib import Path

import pytest

from gateclock.plans import loading, queries
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.gates import DataCheckError
from gateclock.schemas import AIRPORTS, CARRIERS
from gateclock.sources import deliveries, folders
from gateclock.sources.store import Batch
from gateclock.sources.tables import read_archives
from tests.builders import (
    NOON,
    make_csv_text,
    make_flight,
    flights,
    make_dataframe,
    read_rows,
    make_zip,
)
from tests.comparing import assert_same_rows, collect_dicts
from tests.plain_files import ReferenceArchive, ReferenceFile, sum_delays


def get_period(row):
    return row["period_year"], row["period_month"]


def test_append_reports_each_period(spark, data_dir):
    existing_rows = defaultdict(list)
    accepted_files = defaultdict(list)
    for row in read_rows(data_dir, "raw_flights"):
        existing_rows[get_period(row)].append(row)
    for row in read_rows(data_dir, "flight_extracts"):
        if ReferenceFile(row["csv_text"]).status == "loaded":
            accepted_files[get_period(row)].append(ReferenceFile(row["csv_text"]))
    expected = []
    for period in existing_rows.keys() | accepted_files.keys():
        loaded_rows = [row for file in accepted_files[period] for row in file.rows]
        if all_rows := existing_rows[period] + loaded_rows:
            expected.append(
                {
                    "period_year": period[0],
                    "period_month": period[1],
                    "rows_before": len(existing_rows[period]),
                    "files_loaded": len(accepted_files[period]),
                    "rows_loaded": len(loaded_rows),
                    "rows_after": len(all_rows),
                    "dep_delay_sum": sum_delays(all_rows),
                }
            )
    assert_same_rows(queries.append_raw_load(spark, data_dir), expected)


def expected_audit(data_dir):
    rows = []
    for row in read_rows(data_dir, "flight_extracts"):
        file = ReferenceFile(row["csv_text"])
        is_valid = file.validation == "ok"
        is_loaded = file.status == "loaded"
        path = f"raw/year={row['period_year']}/month={row['period_month']:02d}/{row['file_name']}"
        rows.append(
            {
                **{
                    column: row[column]
                    for column in ("file_id", "period_year", "period_month")
                },
                "status": (
                    "loaded" if is_loaded else "load_failed" if is_valid else "rejected"
                ),
                "lake_path": path if is_valid else None,
                "validated_rows": file.data_lines if is_valid else None,
                "loaded_rows": len(file.rows) if is_loaded else None,
                "row_difference": (
                    file.data_lines - len(file.rows) if is_loaded else None
                ),
            }
        )
    return rows


def test_audit_describes_each_file(spark, data_dir):
    assert_same_rows(queries.load_audit(spark, data_dir), expected_audit(data_dir))


def test_second_load_preserves_existing_audit_and_rows(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert_same_rows(
            queries.load_audit(spark, awkward_dir, str(tmp_path)),
            expected_audit(awkward_dir),
        )
    warehouse = Warehouse(spark, str(tmp_path))
    files = read_rows(awkward_dir, "flight_extracts")
    assert [
        row["count"]
        for row in warehouse.file_audit().groupBy("run_id").count().collect()
    ] == [len(files)] * 2
    records = [
        record for row in files for record in ReferenceFile(row["csv_text"]).loaded_rows
    ]
    assert_same_rows(warehouse.raw_flights().select(*records[0]), records * 2)
    assert (
        len(
            list(
                tmp_path.glob(
                    "loads/raw_flights/*/part=flights/period_year=2023/period_month=6"
                )
            )
        )
        == 2
    )


def test_restore_from_lake_uses_latest_file_versions(spark, data_dir):
    lake_files = {}
    row_counts_by_period = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "flight_extracts"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    ):
        if ReferenceFile(row["csv_text"]).validation == "ok":
            lake_files[get_period(row), row["file_name"]] = ReferenceFile(
                row["csv_text"]
            )
    for (period, _), file in lake_files.items():
        if file.loaded_rows:
            row_counts_by_period[period].append(len(file.loaded_rows))
    expected = [
        {
            "period_year": year,
            "period_month": month,
            "files_loaded": len(row_counts),
            "stored_rows": sum(row_counts),
        }
        for (year, month), row_counts in row_counts_by_period.items()
    ]
    assert_same_rows(queries.restore_raw_from_lake(spark, data_dir), expected)


def expected_history(data_dir):
    return [
        {
            "archive_id": archive.id,
            **archive.period,
            "status": archive.status,
            "stored_rows": len(archive.loaded_rows),
            "dep_delay_sum": sum_delays(archive.loaded_rows),
        }
        for archive in map(ReferenceArchive, read_rows(data_dir, "flight_archives"))
    ]


def test_resumed_load_matches_uninterrupted_load(spark, data_dir):
    assert_same_rows(
        queries.resume_stopped_load(spark, data_dir), expected_history(data_dir)
    )


def test_crash_before_commit_does_not_expose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    archives_df = read_archives(spark, awkward_dir)
    original_commit = Batch.commit

    def fail_second_load_commit(batch):
        if batch.store == warehouse.store("loads") and batch.store.committed():
            raise OSError("the cluster went away")
        original_commit(batch)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Batch, "commit", fail_second_load_commit)
        loading.load_history(warehouse, archives_df, steps=2)

    expected = expected_history(awkward_dir)
    audited_ids = {row.file_id for row in warehouse.file_audit().collect()}
    assert 0 < len(audited_ids) < len(expected)
    assert len(list(tmp_path.glob("loads/raw_flights/batch=*"))) == 2
    assert warehouse.raw_flights().count() == sum(
        r["stored_rows"] for r in expected if r["archive_id"] in audited_ids
    )
    runs = warehouse.load_runs().orderBy("run_id").collect()
    assert [(run.run_status, run.failed_task) for run in runs] == [
        ("success", None),
        ("failed", "load"),
    ]

    assert_same_rows(
        queries.resume_stopped_load(spark, awkward_dir, str(tmp_path)), expected
    )
    commits = warehouse.store("loads").committed()
    loading.load_history(warehouse, archives_df)
    assert warehouse.store("loads").committed() == commits


def test_reload_applies_latest_edition_and_preserves_other_lookups(
    spark, awkward_dir, tmp_path
):
    expected = [
        ("airports", "AAA", 'A, "the" field', None, " Aville ", "NA", 1.5, -20.0),
        ("airports", "BBB", None, None, None, None, None, None),
        ("airports", "BBB", None, None, None, None, None, None),
        ("carriers", "7E ", "Padded Air", None, None, None, None, None),
        ("carriers", "NA", None, "Value", None, None, None, None),
        ("carriers", "QV", "Quill Air", "Value", None, None, None, None),
    ]
    for _ in range(2):
        assert (
            sorted(
                map(
                    tuple,
                    queries.reload_lookups(spark, awkward_dir, str(tmp_path)).collect(),
                )
            )
            == expected
        )


def test_reloaded_sample_lookups_match_latest_editions(spark, sample_dir):
    editions = sorted(
        read_rows(sample_dir, "lookup_files"),
        key=lambda row: (row["saved_at"], row["edition_id"]),
    )
    latest_files = {
        row["file_name"].removesuffix(".csv"): ReferenceFile(row["csv_text"])
        for row in editions
    }
    actual = collect_dicts(queries.reload_lookups(spark, sample_dir))
    assert sorted(
        (row["lookup_name"], row["entry_code"], row["entry_name"] or "")
        for row in actual
    ) == sorted(
        (name, record[0], record[1])
        for name, file in latest_files.items()
        for record in file.records
    )


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (
            'carrier_code,carrier_name\nA1,One\nA2,"Stray\nA3,Three\nA4,Four\n',
            "unclosed quote in record 2",
        ),
        ("code,name\nA1,One\n", "no column carrier_code"),
    ],
)
def test_malformed_edition_is_rejected_and_both_lookups_are_unchanged(
    spark, awkward_dir, tmp_path, text, reason
):
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    editions = [
        {
            "edition_id": 1,
            "file_name": "airports.csv",
            "saved_at": NOON,
            "csv_text": "airport_code\nNEW\n",
        },
        {
            "edition_id": 2,
            "file_name": "carriers.csv",
            "saved_at": NOON,
            "csv_text": text,
        },
    ]
    with pytest.raises(DataCheckError, match=rf"carriers.csv \(edition 2\): {reason}"):
        loading.replace_lookups(
            warehouse, make_dataframe(spark, "lookup_files", editions)
        )
    for lookup in (CARRIERS, AIRPORTS):
        assert_same_rows(warehouse.lookup(lookup), read_rows(awkward_dir, lookup.name))


def test_every_audited_path_exists_in_lake(spark, awkward_dir, tmp_path):
    queries.load_audit(spark, awkward_dir, str(tmp_path))
    landed_files = (
        Warehouse(spark, str(tmp_path))
        .file_audit()
        .filter("lake_path IS NOT NULL")
        .collect()
    )
    assert all((tmp_path / "lake" / row.stored_path).is_file() for row in landed_files)
    assert [
        row.file_name for row in landed_files if row.stored_path != row.lake_path
    ] == ["../_odd: ñame"]


@pytest.mark.parametrize("land", [True, False])
def test_multi_block_archives_load_atomically(spark, tmp_path, monkeypatch, land):
    monkeypatch.setattr(deliveries, "BLOCK_BYTES", 701)
    valid_csv = make_csv_text(
        flights(150, origincityname='Two\r\n"lines"\n' * 5), lineterminator="\r\n"
    )
    bad_last_record = make_csv_text([make_flight(distance="far")]).split("\n", 1)[1]
    texts = [
        valid_csv,
        valid_csv + bad_last_record,
        valid_csv + '2023-06-01,"never closed\n' + "more,lines\n" * 2000,
    ]
    input_dir = tmp_path / "an inbox"
    input_dir.mkdir()
    for month, text in enumerate(texts, start=1):
        (input_dir / f"legs_2023_{month}.zip").write_bytes(make_zip({"legs.csv": text}))
    # Corrupt this archive's checksum. The mismatch is only detected after the last block is read.
    corrupt_zip = bytearray(make_zip({"legs.csv": valid_csv}))
    corrupt_zip[corrupt_zip.rindex(b"PK\x01\x02") + 16] ^= 1
    (input_dir / "legs_2023_4.zip").write_bytes(corrupt_zip)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("gateclock-*"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loading.load_history(
        warehouse,
        folders.read_archive_folder(spark, str(input_dir)),
        min_lines=1,
        land=land,
    )
    statuses = dict(warehouse.file_audit().select("period_month", "status").collect())
    assert statuses == {1: "loaded", 2: "bad_value", 3: "bad_value", 4: "bad_zip"}
    assert_same_rows(
        warehouse.raw_flights().select(*ReferenceFile(valid_csv).rows[0]),
        ReferenceFile(valid_csv).rows,
    )
    assert [
        path.read_bytes().decode()
        for path in sorted(tmp_path.glob("warehouse/lake/raw/*/*/*"))
    ] == texts * land
    assert set(checkpoint_dir.glob("gateclock-*")) == paths_before


def test_multi_block_file_loads_by_path_with_default_block_size(spark, tmp_path):
    header, body = make_csv_text(flights(1000, depdelay=2.0)).split("\n", 1)
    copies = 3 * deliveries.BLOCK_BYTES // len(body)
    (tmp_path / "legs_2023_6.csv").write_text(f"{header}\n{body * copies}")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loading.load_new_extracts(
        warehouse,
        folders.read_extract_folder(spark, str(tmp_path)),
        "manual",
        land=False,
    )
    assert warehouse.raw_flights().selectExpr("count(*)", "sum(depdelay)").first() == (
        1000 * copies,
        2000 * copies,
    )
