"""Utilities for processing whole files one at a time on the executors and managing them on shared storage.

A row represents a file either by its `content` or by its `location`, a fully qualified path. Files referenced by
location are never loaded into Spark rows, so they can be of any size.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gateclock.runtime import resolve_output_folder, register_package_by_value

ROWS_PER_BATCH = 10_000

# Values keyed by column name: a single row, or multiple rows if any value is an Arrow array.
Columns = dict[str, Any]

# Folders that this process created and is allowed to delete.
_OWNED_FOLDERS: set[str] = set()


def _to_record_batches(columns: Columns, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert `columns` to record batches. Scalars are repeated to the array length, and missing columns are null."""
    arrays = {
        name: value
        for name, value in columns.items()
        if isinstance(value, pa.Array | pa.ChunkedArray)
    }
    num_rows = max(map(len, arrays.values()), default=1)
    for field in schema:
        if field.name not in arrays:
            arrays[field.name] = pa.repeat(
                pa.scalar(columns.get(field.name), field.type), num_rows
            )
    return pa.Table.from_pydict(arrays, schema).to_batches(ROWS_PER_BATCH)


def _iter_file_rows(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each row of a batch as a dict. `content` is a zero-copy view of the batch's memory."""
    for row_index in range(len(batch)):
        scalars = {name: batch[name][row_index] for name in batch.schema.names}
        yield {
            name: scalar.as_buffer() if name == "content" else scalar.as_py()
            for name, scalar in scalars.items()
        }


def map_files(
    files: DataFrame, read_fn: Callable[[Columns], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map `read_fn` over the rows of `files`. Each task processes one file at a time."""
    register_package_by_value()
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in _iter_file_rows(batch):
                for columns in read_fn(file):
                    yield from _to_record_batches(columns, arrow_schema)

    return files.mapInArrow(process_partition, output_schema)


def bytes_column(files: DataFrame, content_col: str) -> Column:
    """Return the column needed to open the files: `location` if present, otherwise `content_col` as `content`."""
    return (
        F.col("location")
        if "location" in files.columns
        else F.col(content_col).alias("content")
    )


def distribute_files(files: DataFrame) -> DataFrame:
    """Repartition rows with a `location` evenly across all cores, since Spark cannot estimate the work from row size."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to an Arrow file system and path, for use in Python workers."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def open_bytes(file: Columns) -> pa.NativeFile:
    """Open a file row's `location` or `content` for random-access reading."""
    if "location" not in file:
        return pa.BufferReader(file["content"] or b"")
    fs, path = _resolve_arrow_path(file["location"])
    return fs.open_input_file(path)


def read_chunks(file: Columns, chunk_bytes: int) -> Iterator[bytes]:
    """Yield the file's contents in chunks of at most `chunk_bytes`."""
    with open_bytes(file) as stream:
        for offset in range(0, stream.size(), chunk_bytes):
            yield stream.read(min(chunk_bytes, stream.size() - offset))


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming a temporary file, which makes task retries safe."""
    fs, target_path = _resolve_arrow_path(location)
    parent = posixpath.dirname(target_path)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
    fs.create_dir(parent)
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, target_path)


class Spool:
    """A task-local buffer that holds up to `memory_bytes` in memory and spills the rest to a temp file in `folder`."""

    def __init__(self, folder: str, memory_bytes: int):
        self._location = f"{folder}/gateclock-spool-{uuid.uuid4().hex}"
        self._room = memory_bytes
        self._held: list[bytes | pa.Buffer] = []
        self._written_sizes: list[int] = []
        self._file: pa.NativeFile | None = None

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()
            fs, path = _resolve_arrow_path(self._location)
            fs.delete_file(path)

    def append(self, chunk: bytes | pa.Buffer) -> None:
        self._room -= len(chunk)
        if self._room >= 0:
            self._held.append(chunk)
            return
        if self._file is None:
            fs, path = _resolve_arrow_path(self._location)
            self._file = fs.open_output_stream(path)
        self._file.write(chunk)
        self._written_sizes.append(len(chunk))

    def __iter__(self) -> Iterator[bytes | pa.Buffer]:
        """Yield the chunks in insertion order. No more chunks can be appended afterwards."""
        yield from self._held
        if self._file is not None:
            self._file.close()
            with open_bytes({"location": self._location}) as stream:
                yield from map(stream.read_buffer, self._written_sizes)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Resolve a location to a Hadoop file system and path, the same way Spark's built-in readers do."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path with its scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Cannot create {location}")
    return fs.makeQualified(path).toString()


def register_owned_folder(folder: str) -> None:
    """Register a folder created by this process so that `delete_if_owned` can delete it."""
    _OWNED_FOLDERS.add(folder)


def delete_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this process created it or one of its ancestors, and return whether it was deleted."""
    segments = folder.split("/")
    if ".." in segments or _OWNED_FOLDERS.isdisjoint(
        "/".join(segments[: end + 1]) for end in range(len(segments))
    ):
        return False
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the cluster's shared folder and delete it when the context exits."""
    folder = make_folder(spark, resolve_output_folder(spark))
    try:
        yield folder
    finally:
        # Clean up through Arrow, because a JVM failure may be the reason the context exited.
        fs, path = _resolve_arrow_path(folder)
        with suppress(OSError):
            fs.delete_dir(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    stream.write(text.encode())
    stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
