"""Flight-level tables, partitioned by flight year and month.

A flight's key includes its date, so all its versions fall in the same monthly partition. Incremental updates
therefore read and write only the partitions affected by new rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.periods import Months, in_months, collect_distinct_months
from gateclock.operators.sizing import small_writing_tasks
from gateclock.schemas import Table
from gateclock.sources.store import Batch, Store

_PARTITION_COLUMNS = ("flight_year", "flight_month_no")


@dataclass(frozen=True)
class FlightTable:
    """A table whose batches overwrite the monthly partitions they write, or append to them if `appends` is set."""

    name: str
    schema: str
    date_column: str = "flight_date"
    appends: bool = False

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            f"{self.schema}, flight_year int, flight_month_no int",
            _PARTITION_COLUMNS,
        )

    def read(self, store: Store, months: Months | None = None) -> DataFrame:
        """Read the stored flights, optionally filtered to `months`."""
        flights_df = (
            store.read_all(self.table)
            if self.appends
            else store.read_latest_partitions(self.table)
        )
        if months is not None:
            flights_df = flights_df.filter(
                in_months(F.make_date(*_PARTITION_COLUMNS, F.lit(1)), months)
            )
        return flights_df.drop(*_PARTITION_COLUMNS)

    def months_to_merge(self, store: Store, incoming_df: DataFrame) -> Months:
        """Return the months whose partitions must be merged with `incoming_df`. Skips the scan if the store is empty."""
        return (
            collect_distinct_months(incoming_df, self.date_column)
            if store.committed()
            else set()
        )

    def write(self, batch: Batch, flights_df: DataFrame) -> DataFrame:
        """Write the flights to their monthly partitions and return the stored rows."""
        date_col = self.date_column
        output_df = flights_df.withColumns(
            {"flight_year": F.year(date_col), "flight_month_no": F.month(date_col)}
        )
        # Unlike a plain repartition, rebalancing splits a skewed month across multiple tasks.
        with small_writing_tasks(flights_df.sparkSession):
            return batch.write(
                self.table, output_df.hint("rebalance", *_PARTITION_COLUMNS)
            ).drop(*_PARTITION_COLUMNS)
