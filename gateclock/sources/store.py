"""Parquet table storage with atomic commits.

A job writes each table into a new directory, `<root>/<table>/batch=<id>`, and then creates the commit marker
`<root>/_committed/<id>`. Readers scan only committed batches, so a failed job leaves no visible rows, tables written
in one batch become visible together, and nothing is overwritten or renamed.

The read method determines a table's semantics: all batches (append), the latest batch (overwrite), or the latest batch
per partition (partition overwrite). A store supports one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gateclock.runtime import run_concurrently
from gateclock.schemas import Table
from gateclock.sources.files import (
    glob_paths,
    make_folder,
    register_owned_folder,
    read_text,
    write_text,
)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the store since this batch began."""


def _parse_commit_count(batch_id: str) -> int:
    return int(batch_id.split("-")[0])


@dataclass(frozen=True)
class Store:
    """A directory of tables that are updated in atomic batches."""

    spark: SparkSession
    root: str

    def committed(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [
            posixpath.basename(marker)
            for marker in glob_paths(self.spark, f"{self.root}/_committed/*")
        ]

    def begin(self) -> "Batch":
        """Start a new batch, which is invisible to readers until committed."""
        return Batch(self, f"{len(self.committed()):08d}-{uuid.uuid4().hex[:12]}")

    def latest_batch(self) -> "Batch | None":
        """Return the latest committed batch, if any, for reading a consistent snapshot of several tables."""
        committed_ids = self.committed()
        return Batch(self, committed_ids[-1]) if committed_ids else None

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Write and commit a single-table batch, and return the stored rows."""
        with self.begin() as batch:
            return batch.write(table, df)

    def read_all(self, table: Table) -> DataFrame:
        """Read the table from all committed batches."""
        return self.scan(table, self._folders(table))

    def read_latest(self, table: Table, default: DataFrame | None = None) -> DataFrame:
        """Read the latest committed batch that wrote the table, or return `default` if there is none."""
        folders = self._folders(table)
        return self.scan(table, folders[-1:]) if folders or default is None else default

    def read_latest_partitions(self, table: Table) -> DataFrame:
        """Read each partition from the latest committed batch that wrote it."""
        return self.scan(
            table, self._newest(self._folders(table, len(table.partition_by)))
        )

    def tables(self) -> list[Table]:
        """List the tables written by any batch, without schema or partitioning information."""
        return [
            Table(name)
            for name in sorted({path.split("/")[-2] for path in self._batch_folders()})
        ]

    def expired(self, overwritten_tables: Iterable[Table] = ()) -> list[str]:
        """List the directories of abandoned batches and the superseded directories of `overwritten_tables`.

        A batch is abandoned once another has committed in its place. A partitioned table expires by partition, since
        an old batch can hold a partition's current rows.
        """
        committed_ids, expired_folders = set(self.committed()), set()
        for path in self._batch_folders():
            batch_id = path.rpartition("=")[2]
            if batch_id not in committed_ids and _parse_commit_count(batch_id) < len(
                committed_ids
            ):
                expired_folders.add("/".join(path.split("/")[-2:]))
        for table in overwritten_tables:
            folders = self._folders(table, len(table.partition_by))
            expired_folders |= {
                f"{table.name}/{folder}"
                for folder in set(folders).difference(self._newest(folders))
            }
        return [f"{self.root}/{folder}" for folder in sorted(expired_folders)]

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read `folders`, given as paths relative to the table's base path."""
        base_path = f"{self.root}/{table.name}"
        if not folders:
            if table.schema is None:
                raise FileNotFoundError(f"Nothing has been committed to {base_path}")
            # limit(0) tells the optimiser the relation is empty, so it can prune unions and joins with it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = (
            self.spark.read
            if table.schema is None
            else self.spark.read.schema(table.schema)
        )
        return (
            reader.option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in folders))
            .drop("batch")
        )

    @staticmethod
    def _newest(folders: list[str]) -> list[str]:
        """Return the latest `_folders` entry per partition, or the latest overall if the entries are whole batches."""
        return list({folder.partition("/")[2]: folder for folder in folders}.values())

    def _batch_folders(self) -> list[str]:
        return glob_paths(self.spark, f"{self.root}/*/batch=*")

    def _folders(self, table: Table, partition_levels: int = 0) -> list[str]:
        """List a table's committed batch directories, or their partition directories, oldest batch first."""
        committed_folders = {f"batch={batch_id}" for batch_id in self.committed()}
        paths = glob_paths(
            self.spark, f"{self.root}/{table.name}/batch=*" + "/*=*" * partition_levels
        )
        split_paths = (path.split("/")[-1 - partition_levels :] for path in paths)
        return [
            "/".join(segments)
            for segments in split_paths
            if segments[0] in committed_folders
        ]


@dataclass(frozen=True)
class Batch:
    """A set of table writes committed atomically. As a context manager, it commits unless the block raises."""

    store: Store
    id: str

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def folder(self, name: str) -> str:
        """Return this batch's directory for the named table or other output."""
        return f"{self.store.root}/{name}/batch={self.id}"

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to the table as part of this batch, and return the stored rows."""
        if table.schema is None:
            table = table._replace(schema=df.schema.toDDL())
        else:
            declared_schema = StructType.fromDDL(table.schema)
            df = df.selectExpr(*declared_schema.names).to(declared_schema)
        df.write.partitionBy(*table.partition_by).parquet(self.folder(table.name))
        register_owned_folder(self.folder(table.name))
        return self.store.scan(table, [f"batch={self.id}"])

    def write_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently, and return the stored DataFrames in input order."""
        return run_concurrently(
            self.store.spark,
            [partial(self.write, table, df) for table, df in tables.items()],
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table from this batch. The result is empty if the batch did not write it."""
        paths = glob_paths(self.store.spark, self.folder(table.name))
        return self.store.scan(table, [posixpath.basename(path) for path in paths])

    def write_notes(self, metadata: Mapping[str, object]) -> None:
        """Write batch metadata as JSON, so it can be read back without a Spark job."""
        write_text(
            self.store.spark, f"{self.folder('notes')}/notes.json", json.dumps(metadata)
        )
        register_owned_folder(self.folder("notes"))

    def read_notes(self) -> dict:
        """Return the metadata saved by `write_notes`, or an empty dict if there is none."""
        return json.loads(
            read_text(self.store.spark, f"{self.folder('notes')}/notes.json") or "{}"
        )

    def commit(self) -> None:
        """Make the batch visible to readers, or raise if the store has changed since the batch began."""
        if len(self.store.committed()) != _parse_commit_count(self.id):
            raise ConcurrentWriteError(
                f"{self.store.root} changed while batch {self.id} was being written"
            )
        make_folder(self.store.spark, f"{self.store.root}/_committed/{self.id}")
