"""Test data builders. All flights, names and corrupt files here are synthetic."""

import csv
import io
import random
import uuid
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gateclock import schemas
from gateclock.schemas import RAW_COLUMNS, REQUIRED_HEADERS

TABLES = {
    table.name: table
    for table in (
        schemas.RAW_FLIGHTS,
        schemas.FLIGHT_ARCHIVES,
        schemas.FLIGHT_EXTRACTS,
        schemas.CARRIERS,
        schemas.AIRPORTS,
        schemas.LOOKUP_FILES,
        schemas.LOAD_RUNS,
    )
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
RAW_CAUSES = (
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NOON = datetime(2024, 1, 1, 12)


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in TABLES[table_name].schema.split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from `rows` with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def add_rows(folder, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **rows):
    """Write all input tables, empty unless rows are given, and return the directory path."""
    for table_name in TABLES:
        add_rows(folder, table_name, rows.get(table_name, ()))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_flight(**overrides):
    """Build a raw row for an on-time flight, with optional column overrides."""
    defaults = {
        "flightdate": date(2023, 6, 1),
        "reporting_airline": "QV",
        "tail_number": "Q1",
        "flight_number_reporting_airline": "1",
        "origin": "AAA",
        "origincityname": "Aville, PL",
        "originstate": "PL",
        "dest": "BBB",
        "crsdeptime": 800,
        "depdelay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "period_year": 2023,
        "period_month": 6,
        "run_id": 1,
        "loaded_at": NOON,
    }
    return dict.fromkeys(RAW_COLUMNS) | defaults | overrides


def flights(count, **overrides):
    """Build raw rows for `count` distinct flights."""
    return [
        make_flight(flight_number_reporting_airline=str(number), **overrides)
        for number in range(count)
    ]


def make_distinct_flights(*row_overrides):
    """Build raw rows for distinct flights, one per dictionary of overrides."""
    return [
        make_flight(flight_number_reporting_airline=str(number), **overrides)
        for number, overrides in enumerate(row_overrides)
    ]


def make_csv_text(rows, header=REQUIRED_HEADERS, **dialect):
    """Serialise raw flight rows to CSV text."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(header)
    writer.writerows([row.get(name.lower()) for name in header] for row in rows)
    return buffer.getvalue()


def extract(file_id, csv_text, file_name=None, month=6, landed_at=NOON):
    return {
        "file_id": file_id,
        "file_name": f"extract_{file_id}.csv" if file_name is None else file_name,
        "period_year": 2023,
        "period_month": month,
        "landed_at": landed_at,
        "csv_text": csv_text,
    }


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(archive_id, file_name, zip_bytes):
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "fetched_at": NOON,
        "zip_bytes": zip_bytes,
    }


def make_edge_case_flights(count=2500, seed=1):
    """Generate low-cardinality raw rows, so that duplicate keys and tied rates and times are common."""
    rng = random.Random(seed)
    airport_codes = (
        ["AAA"] * 6
        + ["BBB"] * 6
        + ["CCC", "DDD", "aaa", "\N{NO-BREAK SPACE}AAA\t", "", None]
    )
    months = [
        date(year, month, 1)
        for year in (2018, 2022, 2023, 2024, 2025)
        for month in (1, 2, 3, 5, 6, 9, 12)
    ]
    choices = {
        "flightdate": [
            month_start + timedelta(days)
            for month_start in months
            for days in (-1, 0, 1)
        ]
        + [date(2023, 6, 2)] * 15,
        "reporting_airline": [
            "QV",
            "QV",
            "QV",
            "NA",
            "7E",
            "ZZ",
            " QV\N{IDEOGRAPHIC SPACE}",
            "qv",
            " ",
            None,
        ],
        "tail_number": ["Q1", "Q1", "Q1", "Q1 ", "Q2", "", None],
        "flight_number_reporting_airline": ["1", "1", "2", "01", "1 ", "3", None],
        "origin": airport_codes,
        "origincityname": ["Aville, PL"] * 4
        + ['A "ville"\nPL', "Åville", "\N{AIRPLANE DEPARTURE}", "", None],
        "originstate": ["PL", "PL", "PL", "WE", "XX", "\N{NEXT LINE}PL", None],
        "dest": airport_codes,
        "crsdeptime": [
            0,
            5,
            30,
            31,
            800,
            800,
            830,
            831,
            1200,
            1500,
            2330,
            2359,
            2400,
            975,
            2515,
            -5,
            None,
        ],
        "depdelay": [
            -5.0,
            0.0,
            0.5,
            15.0,
            15.5,
            30.0,
            30.5,
            60.0,
            61.0,
            120.0,
            121.0,
            None,
        ],
        "arrdelay": [-10.0, 0.0, 7.5, 20.0, 90.0, None],
        "cancelled": [0.0] * 9 + [1.0, 2.0, None],
        "cancellationcode": ["A", "B", " C", "D", "E", "b", " ", None],
        "diverted": [0.0] * 12 + [1.0, 2.0, None],
        "distance": [0.0, -1.0, 250.0, 900.0, None],
    } | dict.fromkeys(RAW_CAUSES, [0.0, 0.5, 7.0, 12.5, -3.0, None, None])
    choices["flightdate"].append(None)
    loads = [
        {
            "run_id": run_id,
            "loaded_at": datetime(year, 1, 1),
            "period_year": 2023,
            "period_month": month,
        }
        for run_id, year, month in (
            (1, 2023, 6),
            (2, 2024, 6),
            (3, 2024, 1),
            (4, 2025, 12),
            (99, 2026, 6),
        )
    ]
    rows = []
    while len(rows) < count:
        if rows and rng.random() < 0.3:
            changed_columns = rng.sample(sorted(choices), rng.randrange(3))
            row = rng.choice(rows) | {
                column: rng.choice(choices[column]) for column in changed_columns
            }
        else:
            row = make_flight(
                **{column: rng.choice(values) for column, values in choices.items()}
            )
        rows.append(row | rng.choice(loads))
    return rows


def make_edge_case_csv_texts():
    """Return valid flight CSVs in several formats, followed by one invalid CSV per type of error."""
    rows = make_edge_case_flights(1000, seed=2)
    valid_csv = make_csv_text(flights(1000))
    return [
        make_csv_text(rows),
        BYTE_ORDER_MARK
        + make_csv_text(
            rows, REQUIRED_HEADERS[::-1], lineterminator="\r\n", quoting=csv.QUOTE_ALL
        ),
        make_csv_text(
            flights(1000, depdelay=40.0),
            ("Year", *REQUIRED_HEADERS, "", "Origin"),
            lineterminator="\r",
        ).rstrip(),
        make_csv_text(flights(997))
        + "2023-06-03,NA\n\n2023-05-31"
        + "," * 40
        + "surplus\n",
        make_csv_text([]) + "\n" * 1000,
        make_csv_text(flights(999)),
        valid_csv.replace("FlightDate", "flightdate").replace(",Distance", ""),
        valid_csv
        + make_csv_text(
            [make_flight(depdelay="n/a", flightdate="2023-02-30", crsdeptime="07:45")]
        ).split("\n", 1)[1],
        valid_csv + '2023-06-01,"never closed\nbad,QV\n',
        make_csv_text([]),
        "",
    ]


def make_edge_case_runs():
    run_confs = [
        '{"year": 2023, "month": 6}',
        '{"month": "06", "year": "2023", "note": "again"}',
        '{"year": 2023, "month": 13}',
        '{"year": 2023, "month": -1}',
        '{"year": 2023, "month": "-1"}',
        '{"year": 2023, "month": null}',
        '{"year": 2023.0, "month": 6}',
        '{"year": 1234567890, "month": 6}',
        '{"year": true, "month": [6]}',
        '{"year": " 2023", "month": "june"}',
        '{"Year": 2023, "Month": 6}',
        '{"year": 2023}',
        '{"inner": {"year": 2023, "month": 6}}',
        '[{"year": 2023, "month": 6}]',
        '{"year": 2023, "month": 6} and more',
        '{"year": 2023, "month": 6}] junk',
        '{"year": 2023, "month": {"a": 1, "a": 2}}',
        '{"year": 2023, "month": 6',
        "{'year': 2023, 'month': 6}",
        "null",
        "",
        None,
    ]
    return [
        {
            "run_id": run_id,
            "run_type": "manual",
            "conf": conf,
            "interval_start": datetime(2024, 1 + run_id % 2 * 2, 31),
            "started_at": NOON + timedelta(days=run_id // 2, microseconds=900_000),
            "ended_at": (
                NOON + timedelta(days=run_id // 2, seconds=run_id - 1)
                if run_id % 5
                else None
            ),
            "run_status": "success",
        }
        for run_id, conf in enumerate(run_confs, start=1)
    ]


def make_edge_case_tables():
    texts = make_edge_case_csv_texts()
    valid_zip = make_zip({"legs.csv": texts[0]})
    return {
        "raw_flights": make_edge_case_flights(),
        "carriers": [
            {
                "carrier_code": "QV",
                "carrier_name": "Quill Air",
                "carrier_group": "Value",
            },
            {"carrier_code": "NA", "carrier_name": None, "carrier_group": "Value"},
            {
                "carrier_code": "7E ",
                "carrier_name": "Padded Air",
                "carrier_group": None,
            },
        ],
        "airports": [
            {
                "airport_code": "AAA",
                "airport_name": "Aville Field",
                "latitude": 1.5,
                "longitude": -2.5,
            },
            {
                "airport_code": "BBB",
                "airport_name": "Beeton",
                "latitude": None,
                "longitude": 3.0,
            },
            {
                "airport_code": "NOP",
                "airport_name": "Unused",
                "latitude": 0.0,
                "longitude": 0.0,
            },
        ],
        "load_runs": make_edge_case_runs(),
        "flight_extracts": [
            extract(file_id, text, month=6 + file_id % 3)
            for file_id, text in enumerate(texts)
        ]
        + [
            extract(20, texts[2], "extract_0.csv"),
            extract(21, texts[3], "extract_0.csv", landed_at=NOON - timedelta(1)),
            extract(22, texts[5], "extract_0.csv", landed_at=NOON + timedelta(1)),
            extract(23, texts[4], "../_odd: ñame", month=1),
        ],
        "flight_archives": [
            archive(
                archive_id,
                f"legs_2023_{6 + archive_id % 3}.zip",
                make_zip({"notes.html": "", "legs.csv": text}),
            )
            for archive_id, text in enumerate(texts)
        ]
        + [
            archive(20, "legs_2023_1.zip", valid_zip[:-30]),
            archive(
                21, "legs_2023_1.zip", valid_zip[:200] + b"damage" + valid_zip[206:]
            ),
            archive(22, "legs_2023_1.zip", b""),
            archive(23, "legs_2023_2.zip", make_zip({"LEGS.CSV": texts[0]})),
            archive(
                24,
                "legs_2023_03.zip",
                make_zip({"z/b.csv": texts[2], "a.csv": "other"}),
            ),
            archive(25, "legs_2022_13.zip", valid_zip),
            archive(26, "legs.zip", valid_zip),
        ],
        "lookup_files": [
            {
                "edition_id": edition_id,
                "file_name": name,
                "saved_at": NOON + timedelta(days),
                "csv_text": text,
            }
            for edition_id, name, days, text in (
                (9, "airports.csv", 0, "airport_code\nOLD\n"),
                (1, "airports.csv", 1, "airport_code\nTIE\n"),
                (3, "Carriers.csv", 2, "carrier_code\nXX\n"),
                (
                    2,
                    "airports.csv",
                    1,
                    "latitude,longitude,airport_code,airport_name,city,state\r\n"
                    '1.5,-2e1,AAA,"A, ""the"" field", Aville ,NA\r\nnorth,NaN,BBB,"",,\r\nnorth,NaN,BBB,"",,\r\n',
                ),
            )
        ],
    }
