"""Source for delivered CSV files that tolerates schema drift but validates values strictly.

A *delivery* is a row with a `file_id` and either the file's `location` or its full `csv_text`. A single task streams
each file in bounded-size blocks and parses it into string fields. Spark then casts the fields, counts the bad values
per file and filters out the records of rejected files.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.functions.csv_text import typed
from gateclock.runtime import checkpoint_rows, get_shared_folder
from gateclock.schemas import (
    DELIVERY_COLUMNS,
    PERIOD_COLUMNS,
    RAW_COLUMNS,
    RAW_FIELDS,
    REQUIRED_HEADERS,
)
from gateclock.sources.csv_records import CsvFile
from gateclock.sources.files import (
    Columns,
    Spool,
    bytes_column,
    map_files,
    new_file,
    qualify_path,
    read_chunks,
    scratch_folder,
)

# A monthly file with fewer lines than this is most likely truncated.
MIN_DATA_LINES = 1000
BLOCK_BYTES = 8 * 2**20
# Blocks after an open quote are buffered until it closes. Beyond this limit they spill to shared storage.
BLOCKS_IN_MEMORY = 8
# Each rejected file ID takes 8 bytes. Records are shuffled only if more files than this are rejected at once.
MAX_BROADCAST_REJECTIONS = 5_000_000

_VALIDATION_SCHEMA = "status string, missing_columns string, data_lines bigint"
_FILE_METADATA_SCHEMA = "file_id bigint, file_name string, period_year int, period_month int, landed_at timestamp_ntz"
RECEIPT_TYPE = (
    f"struct<{_FILE_METADATA_SCHEMA}, {_VALIDATION_SCHEMA}, loaded_rows bigint>"
)

_TEXT_RECORD_SCHEMA = ", ".join(
    ["record_no bigint", *(f"{name} string" for name in RAW_COLUMNS)]
)
_TYPED_FIELDS = [field for field in RAW_FIELDS if field.type != "string"]


class UnpackError(Exception):
    """Raised when a delivered file contains no readable CSV. The message becomes the file's status."""


class FileKind(NamedTuple):
    """A delivery format for flight files. Each kind has its own ID space."""

    name: str
    id_column: str
    # Maps files of this kind to the delivery metadata columns plus their `location` or `content`.
    describe: Callable[[DataFrame], DataFrame]
    # Streams the CSV for one row from `describe` in chunks of the given size. May raise `UnpackError` at any point.
    csv_chunks: Callable[[Columns, int], Iterator[bytes]]


EXTRACTS = FileKind(
    "extract",
    "file_id",
    lambda files: files.select(*DELIVERY_COLUMNS, bytes_column(files, "csv_text")),
    read_chunks,
)


class _FileReader:
    """Opens files on executors, using the buffer sizes and shared folder captured on the driver."""

    def __init__(self, spark: SparkSession):
        self.block_bytes = BLOCK_BYTES
        self._memory_bytes = BLOCKS_IN_MEMORY * BLOCK_BYTES
        self._folder = qualify_path(spark, get_shared_folder(spark))

    def new_spool(self) -> Spool:
        return Spool(self._folder, self._memory_bytes)

    def open(self, file: Columns, kind: FileKind = EXTRACTS) -> CsvFile:
        return CsvFile(kind.csv_chunks(file, self.block_bytes), self.new_spool)


def required_headers() -> Column:
    """Return the required header names, in order, as an array literal."""
    return F.lit(list(REQUIRED_HEADERS))


def _missing_columns(csv: CsvFile) -> str:
    return ",".join(name for name in REQUIRED_HEADERS if name not in csv.header)


def _validate_csv(csv: CsvFile, min_lines: int) -> Columns:
    missing = _missing_columns(csv)
    line_count = csv.data_lines()
    status = (
        "missing_columns"
        if missing
        else "too_few_lines" if line_count < min_lines else "ok"
    )
    return {"status": status, "missing_columns": missing, "data_lines": line_count}


def map_csv(
    files: DataFrame,
    read_fn: Callable[[CsvFile], Iterable[Columns]],
    schema: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Apply `read_fn` to each CSV file and return its rows, declared by `schema`, with the file's `passthrough_cols`."""
    reader = _FileReader(files.sparkSession)

    def read_file(file: Columns) -> Iterator[Columns]:
        return (file | result for result in read_fn(reader.open(file)))

    input_df = files.select(*passthrough_cols, bytes_column(files, "csv_text"))
    return map_files(
        input_df,
        read_file,
        f"{files.select(*passthrough_cols).schema.toDDL()}, {schema}",
    )


def validate(files: DataFrame, min_lines: int = MIN_DATA_LINES) -> DataFrame:
    """Validate each file and return its `file_id`, `header`, `missing_columns`, `data_lines` and `status`.

    The status is `missing_columns`, `too_few_lines` or `ok`.
    """

    def validate_file(csv: CsvFile) -> Iterator[Columns]:
        yield {"header": csv.header} | _validate_csv(csv, min_lines)

    return map_csv(
        files, validate_file, f"header array<string>, {_VALIDATION_SCHEMA}", "file_id"
    )


def count_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's `passthrough_cols` and `record_count`, counting both valid and invalid records."""

    def count_file_records(csv: CsvFile) -> Iterator[Columns]:
        yield {
            "record_count": sum(map(len, csv.texts(csv.header[:1]))) + csv.is_unclosed
        }

    return map_csv(files, count_file_records, "record_count bigint", *passthrough_cols)


def _iter_text_records(csv: CsvFile) -> Iterator[Columns]:
    """Yield batches of `record_no` and string fields, or nothing if the file is missing a required column."""
    for table in () if _missing_columns(csv) else csv.texts(REQUIRED_HEADERS):
        yield {"record_no": table["record_no"]} | {
            field.name: table[field.header] for field in RAW_FIELDS
        }


def _cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the string fields and add a `bad` array with the `column_name` and `raw_value` of each failed cast."""
    typed_df = raw_df.withColumn(
        "texts", F.struct(*(field.name for field in _TYPED_FIELDS))
    ).withColumns(
        {field.name: typed(F.col(field.name), field.type) for field in _TYPED_FIELDS}
    )
    cast_checks = (
        F.struct(
            F.lit(field.header).alias("column_name"),
            F.when(F.isnull(field.name), F.col("texts")[field.name]).alias("raw_value"),
        )
        for field in _TYPED_FIELDS
    )
    return typed_df.withColumn(
        "bad",
        F.filter(F.array(*cast_checks), lambda check: check.raw_value.isNotNull()),
    ).drop("texts")


def _count_bad_values(rows: DataFrame) -> DataFrame:
    """Return each `file_id` that has bad values, with per-column counts formatted as the string `bad_counts`."""
    counts_df = (
        rows.select("file_id", F.inline("bad"))
        .groupBy("file_id", "column_name")
        .count()
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("column_name", "count")))
    messages = F.transform(
        sorted_counts,
        lambda entry: F.concat_ws(" bad in ", entry["count"], entry["column_name"]),
    )
    return counts_df.groupBy("file_id").agg(
        F.array_join(messages, ", ").alias("bad_counts")
    )


def _apply_validation(
    raw_df: DataFrame,
    result_exprs: dict[str, Column],
    is_rejected: Column,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the typed records of accepted files, plus one validation result row per file built from `result_exprs`.

    In addition to the records, `raw_df` has one summary row per file with a null `record_no`. `result_exprs` can
    reference the columns of that row and `bad_counts`.
    """
    typed_df = checkpoint_rows(_cast_fields(raw_df))
    summary_df = typed_df.filter(F.isnull("record_no")).join(
        _count_bad_values(typed_df), "file_id", "left"
    )
    results_df = checkpoint_rows(
        summary_df.select(
            "file_id", *(column.alias(name) for name, column in result_exprs.items())
        )
    )
    rejected_df = results_df.filter(is_rejected).select("file_id")
    if rejected_df.count() <= MAX_BROADCAST_REJECTIONS:
        rejected_df = F.broadcast(rejected_df)
    records_df = typed_df.filter(F.isnotnull("record_no")).select(
        "file_id", *passthrough_cols, *RAW_COLUMNS
    )
    return records_df.join(rejected_df, "file_id", "anti").unionByName(
        results_df, allowMissingColumns=True
    )


def read_flights_and_faults(files: DataFrame) -> DataFrame:
    """Read each file once and return either all its typed records or one error row with `fault` and `detail`."""

    def read_file(csv: CsvFile) -> Iterator[Columns]:
        yield from _iter_text_records(csv)
        yield {"missing": _missing_columns(csv) or None, "unclosed": csv.fault}

    raw_df = map_csv(
        files,
        read_file,
        f"{_TEXT_RECORD_SCHEMA}, missing string, unclosed string",
        "file_id",
    )
    detail = F.concat_ws(", ", "missing", "bad_counts", "unclosed")
    fault = F.when(F.isnotnull("missing"), "missing_columns").when(
        detail != "", "bad_value"
    )
    validated_df = _apply_validation(
        raw_df, {"fault": fault, "detail": detail}, F.isnotnull("fault")
    )
    return validated_df.filter(F.isnotnull("fault") | F.isnull("detail"))


def scan_flights(files: DataFrame) -> DataFrame:
    """Return the typed records, with `file_id`, of every file that has all required columns and no bad values."""
    return (
        read_flights_and_faults(files).filter(F.isnull("fault")).drop("fault", "detail")
    )


def bad_values(files: DataFrame) -> DataFrame:
    """Return one row per invalid date or numeric value in the files that have all required columns."""
    typed_df = _cast_fields(
        map_csv(files, _iter_text_records, _TEXT_RECORD_SCHEMA, "file_id")
    )
    # With plain `inline`, Spark would infer a filter for rows with bad values and evaluate the casts a second time.
    return typed_df.select("file_id", "record_no", F.inline_outer("bad")).filter(
        F.isnotnull("raw_value")
    )


def _tee_chunks(chunks: Iterable[bytes], sink: pa.NativeFile) -> Iterator[bytes]:
    for chunk in chunks:
        sink.write(chunk)
        yield chunk


@contextmanager
def set_down(
    files: DataFrame, kind: FileKind, min_lines: int = MIN_DATA_LINES
) -> Iterator[DataFrame]:
    """Unpack and validate each file in one pass, staging it in a shared folder that is deleted when the context exits.

    Yields the deliveries with their `location` and validation result. The rows are small and cheap to join downstream.
    """
    reader = _FileReader(files.sparkSession)
    with scratch_folder(files.sparkSession) as staging_folder:

        def stage_file(file: Columns) -> Iterator[Columns]:
            location = f"{staging_folder}/{file['file_id']}.csv"
            try:
                with new_file(location) as sink:
                    csv = CsvFile(
                        _tee_chunks(kind.csv_chunks(file, reader.block_bytes), sink),
                        reader.new_spool,
                    )
                    result = _validate_csv(csv, min_lines) | {"location": location}
            except UnpackError as error:
                result = {"status": str(error), "location": None}
            yield file | result

        yield checkpoint_rows(
            map_files(
                kind.describe(files),
                stage_file,
                f"{_FILE_METADATA_SCHEMA}, {_VALIDATION_SCHEMA}, location string",
            )
        )


def read_flights_and_receipts(
    deliveries_df: DataFrame, kind: FileKind, min_lines: int = MIN_DATA_LINES
) -> DataFrame:
    """Read each delivery from `kind.describe` or `set_down` once and return the records and receipts to store.

    An accepted file produces its typed records, with its `file_id` and period. Every file also produces one row that
    contains only a `receipt`, whose status is either `loaded` or the first error found.
    """
    reader = _FileReader(deliveries_df.sparkSession)

    def load_records(file: Columns, receipt: Columns) -> Iterator[Columns]:
        csv = reader.open(file, kind)
        for batch in _iter_text_records(csv):
            yield {key: file[key] for key in ("file_id", *PERIOD_COLUMNS)} | batch
        receipt |= _validate_csv(csv, min_lines)
        if receipt["status"] == "ok":
            receipt |= (
                {"status": "bad_value"}
                if csv.fault
                else {"status": "loaded", "loaded_rows": csv.record_count}
            )

    def read_file(file: Columns) -> Iterator[Columns]:
        receipt = {
            key: value
            for key, value in file.items()
            if key not in ("content", "location")
        }
        try:
            if receipt.get("status", "ok") == "ok":
                yield from load_records(file, receipt)
        except UnpackError as error:
            receipt["status"] = str(error)
        yield {"file_id": file["file_id"], "receipt": receipt}

    schema = f"file_id bigint, period_year int, period_month int, {_TEXT_RECORD_SCHEMA}, receipt {RECEIPT_TYPE}"
    receipt = F.col("receipt")
    is_loaded = F.col("receipt.status") == "loaded"
    rejected_receipt = receipt.withField("status", F.lit("bad_value")).withField(
        "loaded_rows", F.lit(None).cast("bigint")
    )
    result_exprs = {
        "receipt": F.when(
            is_loaded & F.isnotnull("bad_counts"), rejected_receipt
        ).otherwise(receipt)
    }
    validated_df = _apply_validation(
        map_files(deliveries_df, read_file, schema),
        result_exprs,
        ~is_loaded,
        *PERIOD_COLUMNS,
    )
    return validated_df.withColumn(
        "file_id", F.when(receipt.isNull(), F.col("file_id"))
    )
