"""Input table schemas, and the keys and column names shared by all layers."""

from typing import NamedTuple


class Table(NamedTuple):
    """A Parquet table definition: name, DDL schema (None to infer it from the files) and partition columns."""

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()


class RawField(NamedTuple):
    """A required field of a flight file: header name, data type and staged column name."""

    header: str
    type: str
    staged: str | None

    @property
    def name(self) -> str:
        return self.header.lower()


# The fields that every flight file must have, in the required order.
RAW_FIELDS = (
    RawField("FlightDate", "date", "flight_date"),
    RawField("Reporting_Airline", "string", "carrier_code"),
    RawField("Tail_Number", "string", "tail_number"),
    RawField("Flight_Number_Reporting_Airline", "string", "flight_number"),
    RawField("Origin", "string", "origin_airport_code"),
    RawField("OriginCityName", "string", "origin_city"),
    RawField("OriginState", "string", "origin_state"),
    RawField("Dest", "string", "dest_airport_code"),
    RawField("DestCityName", "string", "dest_city"),
    RawField("DestState", "string", "dest_state"),
    RawField("CRSDepTime", "bigint", "scheduled_dep_time"),
    RawField("DepTime", "bigint", "actual_dep_time"),
    RawField("DepDelay", "double", "dep_delay_min"),
    RawField("DepDelayMinutes", "double", "dep_delay_min_abs"),
    RawField("CRSArrTime", "bigint", "scheduled_arr_time"),
    RawField("ArrTime", "bigint", "actual_arr_time"),
    RawField("ArrDelay", "double", "arr_delay_min"),
    RawField("ArrDelayMinutes", "double", "arr_delay_min_abs"),
    RawField("Cancelled", "double", "is_cancelled"),
    RawField("CancellationCode", "string", "cancellation_code"),
    RawField("Diverted", "double", None),
    RawField("CarrierDelay", "double", "carrier_delay_min"),
    RawField("WeatherDelay", "double", "weather_delay_min"),
    RawField("NASDelay", "double", "nas_delay_min"),
    RawField("SecurityDelay", "double", "security_delay_min"),
    RawField("LateAircraftDelay", "double", "late_aircraft_delay_min"),
    RawField("AirTime", "double", "air_time_min"),
    RawField("Distance", "double", "distance_miles"),
)
REQUIRED_HEADERS = tuple(field.header for field in RAW_FIELDS)
RAW_COLUMNS = tuple(field.name for field in RAW_FIELDS)
RAW_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in RAW_FIELDS)

# Natural key: the staged columns that uniquely identify a flight.
FLIGHT_KEY = (
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin_airport_code",
    "dest_airport_code",
    "scheduled_dep_time",
)
# The flight key without the date, in staged and raw names. Identifies a scheduled service, flown at most once a day.
SERVICE_KEY = FLIGHT_KEY[1:]
RAW_SERVICE_KEY = tuple(
    field.name for field in RAW_FIELDS if field.staged in SERVICE_KEY
)
ROUTE_KEY = ("origin_airport_code", "dest_airport_code")
# Origin attributes as reported on the flight record; one airport can have several labels.
ORIGIN_LABEL_COLUMNS = ("origin_airport_code", "origin_city", "origin_state")
# The reporting month of a file or load, which can differ from the month of its flights.
PERIOD_COLUMNS = ("period_year", "period_month")
# Metadata columns of a delivered file, excluding its content.
DELIVERY_COLUMNS = ("file_id", "file_name", *PERIOD_COLUMNS, "landed_at")

# The causes to which delay minutes are attributed; "nas" is the national air system.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"{cause}_delay_min" for cause in CAUSES)

RAW_FLIGHTS = Table(
    "raw_flights",
    f"{RAW_SCHEMA}, period_year int, period_month int, run_id bigint, loaded_at timestamp_ntz",
)
FLIGHT_ARCHIVES = Table(
    "flight_archives",
    "archive_id bigint, file_name string, fetched_at timestamp_ntz, zip_bytes binary",
)
FLIGHT_EXTRACTS = Table(
    "flight_extracts",
    "file_id bigint, file_name string, period_year int, period_month int, landed_at timestamp_ntz, csv_text string",
)
CARRIERS = Table(
    "carriers", "carrier_code string, carrier_name string, carrier_group string"
)
AIRPORTS = Table(
    "airports",
    "airport_code string, airport_name string, city string, state string, latitude double, longitude double",
)
LOOKUP_FILES = Table(
    "lookup_files",
    "edition_id bigint, file_name string, saved_at timestamp_ntz, csv_text string",
)
LOAD_RUNS = Table(
    "load_runs",
    "run_id bigint, run_type string, conf string, interval_start timestamp_ntz, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, run_status string, failed_task string",
)
