"""Pure-Python reference implementation of file ingestion, using the standard library's CSV and ZIP readers."""

import csv
import io
import re
import zipfile
import zlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from gateclock.schemas import RAW_FIELDS, REQUIRED_HEADERS
from tests.builders import BYTE_ORDER_MARK

EOF_MARKER = "end,of,file"


def parse_field(text, data_type):
    """Parse a field as the given data type, raising ValueError if it is invalid."""
    if not text or data_type == "string":
        return text or None
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d" if data_type == "date" else r"[-+]?\d+(\.\d+)?",
        text,
        re.ASCII,
    ):
        raise ValueError(text)
    if data_type == "date":
        return date.fromisoformat(text)
    return (
        float(text)
        if data_type == "double"
        else int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    )


@cache
class ReferenceFile:
    """Expected validation and load results for the text of one CSV file."""

    def __init__(self, text):
        lines = io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="").readlines()
        self.header = next(csv.reader([lines[0].rstrip("\r\n")])) if lines else []
        self.missing = [name for name in REQUIRED_HEADERS if name not in self.header]
        self.data_lines = max(len(lines) - 1, 0)
        self.validation = (
            "missing_columns"
            if self.missing
            else "too_few_lines" if self.data_lines < 1000 else "ok"
        )

        # An unclosed quoted field consumes EOF_MARKER, so the malformed record comes last instead of the marker.
        *self.records, last_record = [
            record for record in csv.reader([*lines[1:], EOF_MARKER]) if record
        ]
        self.is_unclosed = last_record != EOF_MARKER.split(",")
        self.rows, self.bad_values = [], []
        for record_number, record in enumerate(
            [] if self.missing else self.records, start=1
        ):
            raw_values = dict(reversed(list(zip(self.header, record))))
            self.rows.append({})
            for field in RAW_FIELDS:
                try:
                    self.rows[-1][field.name] = parse_field(
                        raw_values.get(field.header), field.type
                    )
                except ValueError:
                    self.bad_values.append(
                        (record_number, field.header, raw_values[field.header])
                    )

        self.is_readable = not (self.missing or self.bad_values or self.is_unclosed)
        self.status = (
            self.validation
            if self.validation != "ok"
            else "loaded" if self.is_readable else "bad_value"
        )
        self.loaded_rows = self.rows if self.status == "loaded" else []


class ReferenceArchive:
    """Expected extraction and load results for one row of the archive table."""

    def __init__(self, row):
        self.id = row["archive_id"]
        period_match = re.search(r"_(\d{4})_(\d\d?)\.zip$", row["file_name"])
        self.year, self.month = (
            map(int, period_match.groups()) if period_match else (None, None)
        )
        self.period = {"period_year": self.year, "period_month": self.month}
        self.unpacking = "no_csv"
        self.member = None
        self.content = None
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            for name in zip_file.namelist():
                if name.endswith(".csv"):
                    self.unpacking = "ok"
                    self.member = name
                    self.content = zip_file.read(name)
                    break
        except (zipfile.BadZipFile, zlib.error):
            self.unpacking = "bad_zip"

        self.status = self.unpacking if period_match else "bad_name"
        self.loaded_rows = []
        if self.status == "ok":
            csv_file = ReferenceFile(self.content.decode())
            self.status = csv_file.status
            self.loaded_rows = csv_file.loaded_rows


def sum_delays(rows):
    delays = [row["depdelay"] for row in rows if row["depdelay"] is not None]
    return sum(delays) if delays else None
