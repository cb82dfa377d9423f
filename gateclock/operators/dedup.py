"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.operators.sizing import (
    repartition_if_needed,
    cap_scan_partitions,
    estimate_shuffle,
)


def window_by(keys: Sequence[str], cluster_by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by `keys` that sorts efficiently when the keys are nearly unique.

    Spark compares a cached prefix of the first sort key before comparing full rows. A date or code would cause frequent
    prefix ties, so a hash of the keys goes first. Its upper 32 bits come from the `cluster_by` columns, which
    co-locates rows with equal values in the shuffle files and greatly improves compression.
    """
    sort_prefix = F.xxhash64(*keys)
    if cluster_by:
        sort_prefix = F.shiftleft(F.xxhash64(*cluster_by), 32).bitwiseOR(
            F.shiftrightunsigned(sort_prefix, 32)
        )
    return Window.partitionBy(sort_prefix, *keys)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Null keys compare equal; `cluster_by` is a subset of `keys`.

    Spark applies the window group limit before and after the shuffle, so a hot key sends only one row per map task.
    """
    row_number = F.row_number().over(window_by(keys, cluster_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _deduplicate_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    num_partitions: int,
) -> DataFrame:
    """Salt the rows across `num_partitions` partitions and keep the first row per key in each partition.

    Exact duplicates from one input partition get the same salt and are dropped as they stream in, before the sort. The
    salt does not depend on row order, so the partitioning is deterministic across task retries.
    """
    salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(num_partitions)
    ).cast("int")
    salted_df = (
        df.withColumn("_task", salt).repartitionById(num_partitions, "_task").distinct()
    )
    return deduplicate_by_key(salted_df, [*keys, "_task"], order_by).drop("_task")


def keep_first_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    deal_by: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Run `deduplicate_by_key` on partitions of bounded size.

    `df` is evaluated more than once, so it should come directly from a scan. Rows are repartitioned by `deal_by`, a
    subset of `keys`. If any group is too large for one partition, the skewed groups are partially deduplicated first,
    and all rows are then repartitioned by the full key.
    """
    required_partitions, is_skewed = estimate_shuffle(df, deal_by)
    num_partitions = cap_scan_partitions(df.sparkSession, required_partitions)
    if is_skewed is None:
        return deduplicate_by_key(
            repartition_if_needed(df, num_partitions, deal_by),
            keys,
            order_by,
            cluster_by,
        )
    candidates = df.filter(~is_skewed).unionByName(
        _deduplicate_within_partitions(
            df.filter(is_skewed), keys, order_by, num_partitions
        )
    )
    return deduplicate_by_key(
        repartition_if_needed(candidates, num_partitions, keys),
        keys,
        order_by,
        cluster_by,
    )
