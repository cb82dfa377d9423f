"""Process Arrow batches in Python in bounded-size chunks, regardless of the session's batch size."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gateclock.functions.columns import ColumnOrName
from gateclock.runtime import register_package_by_value

Values = TypeVar("Values", pa.Array, pa.RecordBatch)

# Processing uses tens of bytes of memory per byte of text, so each chunk needs tens of megabytes.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2048


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and malformed bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(
    batches: Iterable[Values], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Values]:
    """Split batches, in order, into chunks within `chunk_bytes` and `CHUNK_ROWS`. An oversized row is its own chunk."""
    for batch in batches:
        if len(batch) > 1 and (batch.nbytes > chunk_bytes or len(batch) > CHUNK_ROWS):
            yield from iter_chunks(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], chunk_bytes
            )
        elif len(batch):
            yield batch


def map_chunks(
    column: Column,
    transform_factory: Callable[[], Callable[[pa.Array], Any]],
    result_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to `column`. Each task calls `transform_factory` once to create its per-chunk function."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.array(transform(chunk), result_type)

    register_package_by_value()
    return F.arrow_udf(compute, from_arrow_type(result_type))(column)


def map_texts(
    text: ColumnOrName, func: Callable[[str], Any], result_type: pa.DataType
) -> Column:
    """Apply `func` to each text value, treating null as an empty string."""
    return map_chunks(
        sanitize_utf8(text),
        lambda: lambda chunk: list(map(func, chunk.to_pylist())),
        result_type,
    )


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, flushing at `CHUNK_BYTES` (as measured by `size_fn`) or `CHUNK_ROWS`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row)
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= CHUNK_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
