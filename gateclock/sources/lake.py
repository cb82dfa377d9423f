"""The raw data lake, which stores delivered files unmodified under `raw/year=YYYY/month=MM/`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.operators.dedup import deduplicate_by_key
from gateclock.schemas import DELIVERY_COLUMNS, PERIOD_COLUMNS, Table
from gateclock.sources.deliveries import (
    BLOCK_BYTES,
    EXTRACTS,
    MIN_DATA_LINES,
    count_records,
    set_down,
)
from gateclock.sources.files import (
    Columns,
    distribute_files,
    map_files,
    new_file,
    qualify_path,
    read_chunks,
)
from gateclock.sources.store import Store

# Maps each file in the lake to its delivery. The latest row per path is the current one.
LAKE_INDEX = Table(
    "lake_index",
    "path string, file_id bigint, file_name string, period_year int, period_month int, landed_at timestamp_ntz",
)

# File names are untrusted. Match those that could allow path traversal, be hidden from listings, collide with a
# hashed name or be invalid on a file system.
_UNSAFE_NAME = r"\A[._~]|\A\z|[/\\:\p{Cc}]|\._COPYING_\z"
_MAX_NAME_BYTES = 255


def lake_folder() -> Column:
    """Return the partition folder for a file's period, relative to the lake root."""
    return F.format_string("raw/year=%04d/month=%02d", *PERIOD_COLUMNS).alias(
        "lake_folder"
    )


def stored_path() -> Column:
    """Return a delivery's path relative to the lake root, replacing an unsafe file name with its hash."""
    name = F.col("file_name")
    is_unsafe = name.rlike(_UNSAFE_NAME) | (F.octet_length(name) > _MAX_NAME_BYTES)
    stored_name = F.when(
        is_unsafe, F.format_string("~%s.csv", F.sha2(name, 256))
    ).otherwise(name)
    return F.concat_ws("/", lake_folder(), stored_name)


def _get_latest_per_path(entries_df: DataFrame, *tie_breakers: Column) -> DataFrame:
    return deduplicate_by_key(
        entries_df, ["path"], [F.desc("landed_at"), F.desc("file_id"), *tie_breakers]
    )


@dataclass(frozen=True)
class Lake:
    """A data lake whose files and file index are stored under the same root folder."""

    spark: SparkSession
    root: str

    @property
    def _index(self) -> Store:
        return Store(self.spark, self.root)

    def land_valid(
        self, extracts_df: DataFrame, min_lines: int = MIN_DATA_LINES
    ) -> DataFrame:
        """Validate delivered CSV files and land those that pass."""
        with set_down(extracts_df, EXTRACTS, min_lines) as deliveries_df:
            return self.land(deliveries_df.filter("status = 'ok'"))

    def land(self, deliveries_df: DataFrame) -> DataFrame:
        """Copy the deliveries from their `location` into the lake and return the index rows of the written files.

        A delivery overwrites the file with the same period and name only if it landed later, so this is idempotent and
        handles out-of-order deliveries. The comparison uses metadata only.
        """
        root = qualify_path(self.spark, self.root)

        def copy_file(file: Columns) -> list[Columns]:
            with new_file(f"{root}/{file['path']}") as sink:
                sink.writelines(read_chunks(file, BLOCK_BYTES))
            return [file]

        with self._index.begin() as batch:
            incoming_df = deliveries_df.select(
                stored_path().alias("path"), *DELIVERY_COLUMNS, "location"
            )
            entries_df = incoming_df.unionByName(
                self._index.read_all(LAKE_INDEX), allowMissingColumns=True
            )
            is_incoming = F.isnotnull("location")
            upserts_df = _get_latest_per_path(entries_df, is_incoming).filter(
                is_incoming
            )
            return batch.write(
                LAKE_INDEX,
                map_files(distribute_files(upserts_df), copy_file, LAKE_INDEX.schema),
            )

    def deliveries(self) -> DataFrame:
        """Return the lake's files as deliveries with a `location`, for reprocessing."""
        location = F.concat(
            F.lit(f"{qualify_path(self.spark, self.root)}/"), "path"
        ).alias("location")
        return distribute_files(
            _get_latest_per_path(self._index.read_all(LAKE_INDEX)).select(
                *DELIVERY_COLUMNS, location
            )
        )

    def inventory(self) -> DataFrame:
        """Return each file's folder, name, `file_id` and record count. Counts come from reading the stored files."""
        return count_records(
            self.deliveries().select("*", lake_folder()),
            "lake_folder",
            "file_name",
            "file_id",
        )
