"""Partition sizing for stages that sort flight-level rows.

Spark sizes scan partitions by bytes on disk and shuffle partitions by configuration. A flight takes about 20 bytes in
Parquet but over 300 in a sort, so these partitions exceed task memory as the table grows. This module keeps the
partition size fixed and scales the partition count instead.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
# Inputs smaller than this on disk fit in one partition, so counting their rows is not worth a Spark job.
MIN_LARGE_BYTES = 8 * 2**20
# Sampling this many rows per partition is accurate enough to choose a plan.
_SAMPLES_PER_PARTITION = 500
# A partition with this multiple of `ROWS_PER_TASK` still holds fewer flights than a full input split.
_MAX_SKEW_FACTOR = 16

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_WRITING_TASK_SIZE = "16m"


@contextmanager
def small_writing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce scan and rebalance partition sizes so that the sort in a partitioned write fits in memory."""
    original_conf = {key: spark.conf.get(key, None) for key in _PARTITION_SIZE_SETTINGS}
    try:
        for key in original_conf:
            spark.conf.set(key, _WRITING_TASK_SIZE)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_large(rows: DataFrame) -> bool:
    """Check whether the sources total at least `MIN_LARGE_BYTES`, using plan statistics instead of running a job."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(sizes) >= MIN_LARGE_BYTES


class ShuffleEstimate(NamedTuple):
    """The required partition count (None if one is enough) and a predicate matching rows with skewed keys, if any."""

    tasks: int | None = None
    is_crowded: Column | None = None


def estimate_shuffle(rows: DataFrame, keys: Sequence[str]) -> ShuffleEstimate:
    """Estimate the partition count and skew of a shuffle by `keys`, targeting `ROWS_PER_TASK` rows per partition.

    Large inputs trigger an eager scan of the key columns. The estimate affects only query plans, never results.
    """
    if not _is_large(rows):
        return ShuffleEstimate()
    sample_fraction = min(1.0, _SAMPLES_PER_PARTITION / ROWS_PER_TASK)
    samples_per_partition = sample_fraction * ROWS_PER_TASK
    key_hash = F.xxhash64(*keys)
    key_counts = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    # Safe to collect: each skewed key exceeds one partition, so there are fewer skewed keys than partitions.
    skewed_keys_expr = F.collect_list(
        F.when(F.col("count") > samples_per_partition, F.col("key"))
    )
    skewed_keys, total_samples = key_counts.agg(
        skewed_keys_expr, F.zeroifnull(F.sum("count"))
    ).first()
    if total_samples <= samples_per_partition:
        return ShuffleEstimate()
    num_partitions = max(
        math.ceil(total_samples / samples_per_partition),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return ShuffleEstimate(
        num_partitions, key_hash.isin(skewed_keys) if skewed_keys else None
    )


def estimate_partition_count(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the partition count from `estimate_shuffle`, or None if one partition is enough or any key is skewed."""
    num_partitions, is_skewed = estimate_shuffle(rows, keys)
    return num_partitions if is_skewed is None else None


def cap_scan_partitions(spark: SparkSession, tasks: int | None) -> int | None:
    """Cap `tasks`, the partition count of a shuffle that follows a scan, at the bypass merge threshold where possible.

    Up to that threshold, Spark streams rows to the shuffle files. Above it, each scan task first buffers its entire
    input split in memory. The cap therefore applies as long as the larger partitions use less memory than a split.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        tasks is None
        or tasks > bypass_threshold * _MAX_SKEW_FACTOR
        or bypass_threshold < spark.sparkContext.defaultParallelism
    ):
        return tasks
    return min(tasks, bypass_threshold)


def repartition_if_needed(
    rows: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, if set. Windows and aggregations within a key reuse this shuffle."""
    return rows if tasks is None else rows.repartition(tasks, *keys)
