"""ZIP archive source. Each archive holds one month's flight file, which is extracted as a stream on an executor."""

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.periods import period_from_name
from gateclock.schemas import PERIOD_COLUMNS
from gateclock.sources.deliveries import BLOCK_BYTES, FileKind, UnpackError
from gateclock.sources.files import (
    Columns,
    bytes_column,
    make_folder,
    map_files,
    new_file,
    open_bytes,
)

# Exceptions that `zipfile` and its codecs raise on corrupt, encrypted or unsupported data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """Raised when a storage read fails. Fails the task so it can be retried, rather than marking the archive corrupt."""


class _ArchiveStream:
    """File-like wrapper for `zipfile` that raises `StorageError`, so read failures are not mistaken for corruption."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.seek = stream.seek
        self.tell = stream.tell
        self.seekable = stream.seekable

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._stream.size() - self.tell(), 0)
        try:
            return self._stream.read(
                remaining_bytes if size < 0 else min(size, remaining_bytes)
            )
        except OSError as error:
            raise StorageError(str(error)) from error


@contextmanager
def _open_first_csv(archive: Columns) -> Iterator[zipfile.ZipExtFile]:
    """Open the first `.csv` member. Corruption raises `UnpackError`, even if only detected at the end of the member."""
    with open_bytes(archive) as stream:
        try:
            with zipfile.ZipFile(_ArchiveStream(stream)) as zip_file:
                entry = next(
                    (
                        entry
                        for entry in zip_file.infolist()
                        if entry.filename.endswith(".csv")
                    ),
                    None,
                )
                if entry is None:
                    raise UnpackError("no_csv")
                with zip_file.open(entry) as member:
                    yield member
        except _CORRUPT_ARCHIVE_ERRORS as error:
            raise UnpackError("bad_zip") from error


def _iter_member_chunks(archive: Columns, chunk_bytes: int) -> Iterator[bytes]:
    with _open_first_csv(archive) as member:
        while chunk := member.read(chunk_bytes):
            yield chunk


def with_period(archives: DataFrame) -> DataFrame:
    """Add period columns parsed from the file name suffix. Filtering on them does not require the archive's bytes."""
    return archives.withColumns(period_from_name("file_name", "zip"))


def unpack_to_folder(archives: DataFrame, output_dir: str) -> DataFrame:
    """Lazily extract each archive's CSV to `output_dir` as `flights_YYYY_MM_<archive id>.csv`.

    Files are written when the returned DataFrame is evaluated. It has one row per archive, with a `status` of `ok`,
    `no_csv` or `bad_zip` regardless of member size. Invalid archives do not fail the job.
    """
    output_dir = make_folder(archives.sparkSession, output_dir)

    def extract_csv(archive: Columns) -> Columns:
        with _open_first_csv(archive) as member:
            name = member.name
        period = (
            "undated"
            if archive["period_year"] is None
            else "{period_year:04}_{period_month:02}".format(**archive)
        )
        digest = hashlib.sha256()
        with new_file(
            f"{output_dir}/flights_{period}_{archive['archive_id']}.csv"
        ) as output:
            for chunk in _iter_member_chunks(archive, BLOCK_BYTES):
                output.write(chunk)
                digest.update(chunk)
            return {
                "status": "ok",
                "member_name": name,
                "csv_bytes": output.tell(),
                "csv_sha256": digest.hexdigest(),
            }

    def unpack(archive: Columns) -> list[Columns]:
        try:
            return [archive | extract_csv(archive)]
        except UnpackError as error:
            return [archive | {"status": str(error)}]

    return map_files(
        with_period(archives).select(
            "archive_id", *PERIOD_COLUMNS, bytes_column(archives, "zip_bytes")
        ),
        unpack,
        "archive_id bigint, period_year int, period_month int, status string, member_name string, csv_bytes bigint, "
        "csv_sha256 string",
    )


def _as_deliveries(archives: DataFrame) -> DataFrame:
    """Map archives to the delivery schema.

    Each file is named after its archive, so a refetched archive overwrites its earlier version in the lake.
    """
    return with_period(archives).select(
        F.col("archive_id").alias("file_id"),
        F.regexp_replace("file_name", r"\.zip\z", ".csv").alias("file_name"),
        *PERIOD_COLUMNS,
        F.col("fetched_at").alias("landed_at"),
        bytes_column(archives, "zip_bytes"),
    )


def _iter_archive_chunks(archive: Columns, chunk_bytes: int) -> Iterator[bytes]:
    if archive["period_year"] is None:
        raise UnpackError("bad_name")
    return _iter_member_chunks(archive, chunk_bytes)


ARCHIVES = FileKind("archive", "archive_id", _as_deliveries, _iter_archive_chunks)
