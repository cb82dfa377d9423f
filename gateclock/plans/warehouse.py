"""The warehouse directory layout and the tables that the jobs maintain in it."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gateclock.operators.dedup import deduplicate_by_key
from gateclock.schemas import LOAD_RUNS, PERIOD_COLUMNS, RAW_FLIGHTS, Table
from gateclock.sources.deliveries import RECEIPT_TYPE, FileKind
from gateclock.sources.files import glob_paths
from gateclock.sources.lake import Lake
from gateclock.sources.store import Store
from gateclock.sources.tables import read_table

# Load output. Appended rows go under `part=flights`, partitioned by period; `source` and `file_id` identify each row's
# source archive or extract. The same pass writes one audit receipt per file under `part=receipts`.
LOAD_OUTPUT = Table(
    "raw_flights",
    f"{RAW_FLIGHTS.schema}, source string, file_id bigint, receipt {RECEIPT_TYPE}, part string",
    ("part", *PERIOD_COLUMNS),
)

# One row per file and load. It is committed atomically with the file's rows, so it also tracks progress. A landed
# file has a `lake_path` with its original name, and a `stored_path`, which differs if that name was unsafe.
FILE_AUDIT = Table(
    "file_audit",
    "run_id bigint, loaded_at timestamp_ntz, source string, file_id bigint, file_name string, period_year int, "
    "period_month int, status string, missing_columns string, lake_path string, stored_path string, "
    "validated_rows bigint, loaded_rows bigint, row_difference bigint",
)

# One entry for each task start and end, including the run's state at that time.
RUN_LOG = Table(
    "run_log",
    f"{LOAD_RUNS.schema}, period_year int, period_month int, entry_no int, task_name string, task_status string, "
    "task_started_at timestamp_ntz, task_ended_at timestamp_ntz, row_count bigint, error string",
)

# Raw rows from runs that were rolled back.
WITHDRAWN_FLIGHTS = Table("withdrawn_flights", RAW_FLIGHTS.schema)


class Catalog(NamedTuple):
    """The session catalog schemas in which a warehouse exposes its staged flights and marts."""

    staging: str = "staging"
    marts: str = "marts"


def _filter_by_kind(df: DataFrame, kind: FileKind | None) -> DataFrame:
    return df if kind is None else df.filter(df["source"] == kind.name)


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage that holds all job output.

    `base_dir` is a directory of input tables that seed the warehouse. They are read in place and never copied or
    modified: the raw table is the union of base and appended rows, and a base lookup is used until it is reloaded.
    If `catalog` is set, the jobs keep the views of `catalog_views` up to date.
    """

    spark: SparkSession
    root: str
    base_dir: str | None = None
    catalog: Catalog | None = None

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, f"{self.root}/lake")

    @property
    def run_log_folder(self) -> str:
        return f"{self.root}/runs/{RUN_LOG.name}"

    def store(self, name: str) -> Store:
        """Return the named store, a group of tables that are committed together."""
        return Store(self.spark, f"{self.root}/{name}")

    def appended_flights(self, kind: FileKind | None = None) -> DataFrame:
        """Return the raw rows appended by this warehouse's loads, with `file_id`, optionally filtered by file kind."""
        return self.not_withdrawn(_filter_by_kind(self._appended(), kind))

    def file_audit(self, kind: FileKind | None = None) -> DataFrame:
        """Return one audit record per file and load, optionally filtered by file kind."""
        return _filter_by_kind(self.store("loads").read_all(FILE_AUDIT), kind)

    def raw_flights(self) -> DataFrame:
        """Return the current snapshot of the full raw table."""
        return self.not_withdrawn(
            self._after_base(RAW_FLIGHTS, self._appended().drop("source", "file_id"))
        )

    def withdrawn_runs(self) -> set[int]:
        """Return the IDs of the runs that were rolled back."""
        latest_batch = self.store("withdrawals").latest_batch()
        return set(latest_batch.read_notes()["run_ids"]) if latest_batch else set()

    def withdrawn_flights(self) -> DataFrame:
        """Return the raw rows loaded by runs that were rolled back."""
        return self.store("withdrawals").read_all(WITHDRAWN_FLIGHTS)

    def not_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose `run_id` was rolled back."""
        rolled_back_ids = self.withdrawn_runs()
        return (
            df.filter(~F.col("run_id").isin(*rolled_back_ids))
            if rolled_back_ids
            else df
        )

    def run_log(self) -> DataFrame:
        """Return all run log entries for this warehouse."""
        if not glob_paths(self.spark, self.run_log_folder):
            return self.store("runs").scan(RUN_LOG, [])
        return self.spark.read.schema(RUN_LOG.schema).parquet(self.run_log_folder)

    def load_runs(self) -> DataFrame:
        """Return the latest state of every run. A killed run stays `running`."""
        latest_entries = deduplicate_by_key(
            self.run_log(), ["run_id"], [F.desc("entry_no")]
        )
        return self._after_base(
            LOAD_RUNS, latest_entries.select(StructType.fromDDL(LOAD_RUNS.schema).names)
        )

    def lookup(self, table: Table) -> DataFrame:
        """Return the current carriers or airports lookup table."""
        return self.store("lookups").read_latest(table, default=self._base(table))

    def _appended(self) -> DataFrame:
        return (
            self.store("loads")
            .read_all(LOAD_OUTPUT)
            .filter("part = 'flights'")
            .drop("part", "receipt")
        )

    def _base(self, table: Table) -> DataFrame | None:
        return (
            None
            if self.base_dir is None
            else read_table(self.spark, self.base_dir, table)
        )

    def _after_base(self, table: Table, appended_df: DataFrame) -> DataFrame:
        base_df = self._base(table)
        return appended_df if base_df is None else base_df.unionByName(appended_df)
