"""Block-wise parsing of a single CSV file with Arrow, inside a Spark task.

Spark's CSV reader requires one schema per scan, but each delivery has its own header. Fields are returned as strings
for Spark to cast and validate. Files can be of any size; only a single record has to fit in memory.
"""

import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import csv

from gateclock.sources.files import Spool

# A field that starts with a quote is quoted up to the closing quote. Inside it, a doubled quote is an escaped quote.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_COMPLETE_RECORDS = re.compile(rf"(?:{_FIELD}(?:,{_FIELD})*+[\r\n])*+".encode())
_WITHIN_QUOTES = re.compile(_QUOTED_TEXT.encode())
_COMMA_AND_NAME = re.compile(rf',(?:"({_QUOTED_TEXT})"?)?([^,]*)')


def _read_fields(
    data: bytes,
    header: Sequence[str],
    columns: Sequence[str],
    on_invalid_row: Callable | None = None,
) -> pa.Table:
    """Read `columns` as strings from the records whose field count matches `header`."""
    return csv.read_csv(
        pa.BufferReader(data),
        csv.ReadOptions(column_names=header, block_size=len(data), use_threads=False),
        csv.ParseOptions(newlines_in_values=True, invalid_row_handler=on_invalid_row),
        csv.ConvertOptions(
            include_columns=columns,
            include_missing_columns=True,
            column_types=dict.fromkeys(columns, pa.string()),
            strings_can_be_null=True,
            null_values=[""],
        ),
    )


def _parse_block(
    block: bytes, header: list[str], columns: Sequence[str], record_offset: int
) -> tuple[pa.Table, bool]:
    """Return a block's records as a table of `columns` and `record_no`, and whether it ends in an unclosed quote.

    Empty and missing fields are null, and extra fields are dropped. The record with the unclosed quote is excluded.
    """
    ragged_by_width: dict[int, dict[int, str]] = defaultdict(dict)

    def collect_ragged_row(record: csv.InvalidRow) -> str:
        ragged_by_width[record.actual_columns][
            record_offset + record.number
        ] = record.text
        return "skip"

    # Append a sentinel row with one extra field. It parses as the last record unless an unclosed quote consumes it.
    sentinel = "," * len(header)
    regular_rows = _read_fields(
        f"\n{block.decode(errors='replace')}\n{sentinel}".encode(),
        header,
        columns,
        collect_ragged_row,
    )
    ragged_numbers = [
        number for records in ragged_by_width.values() for number in records
    ]
    last_record_no = record_offset + len(regular_rows) + len(ragged_numbers)
    has_open_quote = sentinel not in [
        records.pop(last_record_no, None) for records in ragged_by_width.values()
    ]

    regular_numbers = np.setdiff1d(
        np.arange(record_offset + 1, last_record_no), ragged_numbers, assume_unique=True
    )
    tables = [
        regular_rows[: len(regular_numbers)].append_column(
            "record_no", pa.array(regular_numbers)
        )
    ]
    for width, records in ragged_by_width.items():
        if records:
            table = _read_fields(
                "\n".join(["", *records.values()]).encode(),
                (header + [""] * width)[:width],
                columns,
            )
            tables.append(
                table.append_column("record_no", pa.array(records.keys(), pa.int64()))
            )
    return pa.concat_tables(tables).combine_chunks(), has_open_quote


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup chunks into blocks that end on line boundaries. A trailing CR is buffered, as it may start a CRLF."""
    pending = []
    for chunk in chunks:
        if end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*pending, chunk[:end]])
            pending.clear()
        pending.append(chunk[end:])
    if any(pending):
        yield b"".join(pending)


class CsvFile:
    """Single-pass CSV reader. Read the `header` first, then optionally the records, and the line count last."""

    def __init__(self, chunks: Iterable[bytes], spool_factory: Callable[[], Spool]):
        self._new_spool, self._lines = spool_factory, 0
        self.record_count, self.is_unclosed = 0, False

        blocks = map(self._counted, _iter_line_blocks(chunks))
        first_block = next(blocks, b"")
        header_end = re.match(rb"[^\r\n]*", first_block).end()
        fields = _COMMA_AND_NAME.findall(
            "," + first_block[:header_end].decode("utf-8-sig", errors="replace")
        )
        self.header = [
            quoted.replace('""', '"') + unquoted for quoted, unquoted in fields
        ]
        self._blocks = chain([first_block[header_end:]], blocks)

    def _counted(self, block: bytes) -> bytes:
        bare_cr_count = (
            block.count(b"\r") - block.count(b"\r\n") if b"\r" in block else 0
        )
        self._lines += (
            block.count(b"\n") + bare_cr_count + (not block.endswith((b"\n", b"\r")))
        )
        return block

    def data_lines(self) -> int:
        """Count physical lines after the header, including blank and quoted ones. Consumes the rest of the file."""
        deque(self._blocks, maxlen=0)
        return max(self._lines - 1, 0)

    def _through_closing_quote(self, partial_record: bytes) -> bytes | None:
        """Extend a partial record through the block that closes its quote, or return None if no block does.

        Blocks are spooled, so a quote that is never closed cannot exhaust memory.
        """
        with self._new_spool() as spool:
            for block in self._blocks:
                if not _WITHIN_QUOTES.fullmatch(block):
                    return b"".join([partial_record, *spool, block])
                spool.append(block)
        self.is_unclosed = True
        return None

    def texts(self, columns: Sequence[str]) -> Iterator[pa.Table]:
        """Yield a table of string `columns` and `record_no` per block, skipping a record whose quote never closes."""
        for block in self._blocks:
            while block:
                table, has_open_quote = _parse_block(
                    block, self.header, columns, self.record_count
                )
                self.record_count += len(table)
                yield table
                block = (
                    self._through_closing_quote(
                        block[_COMPLETE_RECORDS.match(block).end() :]
                    )
                    if has_open_quote
                    else None
                )

    @property
    def fault(self) -> str | None:
        """The parse error for the input read so far, or None if there is none."""
        return (
            f"unclosed quote in record {self.record_count + 1}"
            if self.is_unclosed
            else None
        )
