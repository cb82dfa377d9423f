"""Log the status of a run and its tasks as they execute.

Each task transition is written to its own small file without a Spark job, so a killed run still shows its progress
and a run whose Spark session has died can still log its error.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gateclock.functions.clock import timestamp_ntz_literal
from gateclock.functions.periods import Period
from gateclock.operators.dedup import deduplicate_by_key
from gateclock.plans.warehouse import RUN_LOG, Warehouse
from gateclock.schemas import PERIOD_COLUMNS, Table
from gateclock.sources.files import new_file, qualify_path

log = logging.getLogger(__name__)

TASKS = ("period", "download", "validate", "upload", "load", "build", "test")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class Run:
    """A run in progress. `on_task` is called with the name of each task once its start is logged."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_type: str,
        conf: dict | None = None,
        anchor: date | None = None,
        on_task: Callable[[str], object] | None = None,
    ):
        self.started_at = _utc_now()
        # Use the start time in epoch microseconds so that runs are ordered without a shared counter.
        self.run_id = (self.started_at - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        self.period: Period | None = None
        self.task: str | None = None
        # Logged when the current task ends: the number of rows processed, or the error message.
        self.row_count: int | None = None
        self.error: str | None = None
        # Tables to write when the run ends, with the run ID and final status added to each row.
        self.attachments: dict[Table, DataFrame] = {}

        self._warehouse = warehouse
        self._on_task = on_task
        self._entry_numbers = count()
        self._task_started_at = self.started_at
        self._folder = qualify_path(warehouse.spark, warehouse.run_log_folder)
        self._schema = to_arrow_schema(StructType.fromDDL(RUN_LOG.schema))
        self._description = {
            "run_id": self.run_id,
            "run_type": run_type,
            "conf": json.dumps(conf or {}),
            "interval_start": (
                datetime.combine(anchor, time()) if anchor else self.started_at
            ),
            "started_at": self.started_at,
        }

    def _entry(self, task_status: str, run_status: str) -> dict:
        return self._description | {
            "ended_at": None if run_status == "running" else _utc_now(),
            "run_status": run_status,
            "failed_task": self.task if run_status == "failed" else None,
            "period_year": self.period and self.period.year,
            "period_month": self.period and self.period.month,
            "entry_no": next(self._entry_numbers),
            "task_name": self.task,
            "task_status": task_status,
            "task_started_at": self._task_started_at,
            "task_ended_at": None if task_status == "running" else _utc_now(),
            "row_count": self.row_count if task_status == "success" else None,
            "error": self.error,
        }

    def _write(self, *entries: dict) -> None:
        with new_file(
            f"{self._folder}/{self.run_id}-{entries[-1]['entry_no']}.parquet"
        ) as file:
            pq.write_table(pa.Table.from_pylist(list(entries), self._schema), file)

    def begin(self, task: str) -> None:
        """Log the current task as successful and `task` as started. No-op if `task` is already the current task."""
        if task == self.task:
            return
        end_entries = [self._entry("success", "running")] if self.task else []
        self.task, self._task_started_at, self.row_count = task, _utc_now(), None
        self._write(*end_entries, self._entry("running", "running"))
        if self._on_task:
            self._on_task(task)

    def end(self) -> None:
        """Log the end of the current task and the run (as failed if `error` is set), then write the attachments."""
        status = "failed" if self.error else "success"
        self._write(self._entry(status, status))
        log.info(
            "Run %d ended in its %s task with status %s", self.run_id, self.task, status
        )
        if self.attachments:
            run_columns = {"run_id": F.lit(self.run_id), "run_status": F.lit(status)}
            with self._warehouse.store("runs").begin() as batch:
                batch.write_all(
                    {
                        table: df.withColumns(run_columns)
                        for table, df in self.attachments.items()
                    }
                )

    def load_columns(self) -> dict[str, Column]:
        """Return the audit columns that mark a row as loaded by this run."""
        return {
            "run_id": F.lit(self.run_id),
            "loaded_at": timestamp_ntz_literal(self.started_at),
        }


@contextmanager
def recorded_run(
    warehouse: Warehouse, run_type: str, first_task: str = "download", **options
) -> Iterator[Run]:
    """Yield a `Run`, logging its start on entry and its end on exit, even if the block raises."""
    run = Run(warehouse, run_type, **options)
    run.begin(first_task)
    try:
        yield run
    except (Exception, KeyboardInterrupt) as error:
        try:
            run.error = f"{type(error).__name__}: {error}"
            run.end()
        except Exception:
            log.exception("The failure of run %d could not be recorded", run.run_id)
        raise
    run.end()


def task_log(warehouse: Warehouse) -> DataFrame:
    """Return each task's timestamps, result and status (`success`, `failed`, `running` or `not_started`) per run."""
    entries = warehouse.run_log()
    latest_first = [F.desc("entry_no")]
    runs = deduplicate_by_key(entries, ["run_id"], latest_first).select(
        "run_id", *PERIOD_COLUMNS, "run_status"
    )
    tasks = deduplicate_by_key(entries, ["run_id", "task_name"], latest_first).select(
        "run_id",
        "task_name",
        "task_status",
        "task_started_at",
        "task_ended_at",
        "row_count",
        "error",
    )
    expected_tasks = runs.withColumn("task_name", F.explode(F.lit(list(TASKS))))
    return expected_tasks.join(tasks, ["run_id", "task_name"], "left").fillna(
        "not_started", "task_status"
    )
