"""Spark runtime utilities: session setup, shared scratch storage, checkpointing and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import gateclock

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Job results do not depend on these settings. They only reduce noise, improve performance and enable cleanup.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of a column operation takes several times as long as the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default codegen cache holds, and most are reused across steps.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Tasks that write at most this many month partitions can skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(
    app_name: str = "gateclock", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS`. Master and resources come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting. It gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="gateclock-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = f"file://{temp_dir}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/gateclock-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` with `checkpoint_rows` and return the result and its row count."""
    checkpointed_df = checkpoint_rows(df)
    return checkpointed_df, checkpointed_df.count()


def register_package_by_value() -> None:
    """Register the package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(gateclock)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
