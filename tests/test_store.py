"""Test the store's read visibility before, between and after commits."""

import pytest

from gateclock.schemas import Table
from gateclock.sources.store import ConcurrentWriteError, Store

NOTES_TABLE = Table("notes", "note string, shelf int", ("shelf",))
OTHER_TABLE = Table("other", "note string")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def notes(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS notes (note, shelf)")


def texts(df):
    return sorted(row.note for row in df.collect())


def test_reads_all_rows_latest_batch_or_latest_partitions(spark, store):
    store.save(NOTES_TABLE, notes(spark, "('a', 1), ('b', 2), ('c', NULL)"))
    store.save(NOTES_TABLE, notes(spark, "('d', 2), ('e', NULL)"))
    store.save(OTHER_TABLE, notes(spark, "('f', 1)"))
    assert texts(store.read_all(NOTES_TABLE)) == ["a", "b", "c", "d", "e"]
    assert texts(store.read_latest(NOTES_TABLE)) == ["d", "e"]
    assert texts(store.read_latest_partitions(NOTES_TABLE)) == ["a", "d", "e"]
    assert store.read_all(NOTES_TABLE).columns == ["note", "shelf"]


def test_batch_commits_all_tables_atomically(spark, store):
    batch = store.begin()
    batch.write_all(
        {NOTES_TABLE: notes(spark, "('a', 1)"), OTHER_TABLE: notes(spark, "('b', 1)")}
    )
    for read in (store.read_all, store.read_latest, store.read_latest_partitions):
        assert texts(read(NOTES_TABLE)) == texts(read(OTHER_TABLE)) == []
    batch.commit()
    assert (texts(store.read_all(NOTES_TABLE)), texts(store.read_all(OTHER_TABLE))) == (
        ["a"],
        ["b"],
    )


def test_conflicting_batch_fails_to_commit_and_stays_invisible(spark, store):
    stale_batch = store.begin()
    stale_batch.write(NOTES_TABLE, notes(spark, "('slow', 1)"))
    store.save(NOTES_TABLE, notes(spark, "('quick', 1)"))
    with pytest.raises(ConcurrentWriteError):
        stale_batch.commit()
    assert texts(store.read_all(NOTES_TABLE)) == ["quick"]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    store.save(NOTES_TABLE, notes(spark, "('before', 1)"))
    snapshot_df = store.read_latest(NOTES_TABLE)
    store.save(NOTES_TABLE, notes(spark, "('after', 1)"))
    assert texts(snapshot_df) == ["before"]
