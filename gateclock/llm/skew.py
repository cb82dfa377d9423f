"""Skew-resistant joins and cumulative sums that distribute hot keys across many tasks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.llm.rows import document_key, shuffle_partitions, unique_column_name
from gateclock.runtime import checkpoint_rows

# Lookup tables have fixed-width rows of at most about 120 bytes, so a broadcast stays below 25 MB.
MAX_BROADCAST_ROWS = 200_000
# A task with fewer documents than this finishes quickly regardless of skew.
MIN_DOCUMENTS_PER_TASK = 10_000


def checkpoint_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique `row` id and checkpoint, so that even identical rows can be salted differently."""
    return checkpoint_rows(rows.withColumn("row", F.monotonically_increasing_id()))


def salted_left_join(
    rows: DataFrame, lookup_table: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join `lookup_table`, which must be unique on `key`, using a salt to distribute hot keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, which avoids inflating rare keys.
    """
    salt_col = unique_column_name(rows, "salt")
    salted = rows.withColumn(
        salt_col,
        F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(rows.sparkSession))),
    )
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup_table, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    max_lookup_rows: int,
    key: str,
    salt_by: Column,
) -> DataFrame:
    """Left-join a narrow table of at most `max_lookup_rows` rows, using a broadcast if small and salting otherwise."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_table), key, "left")
    return salted_left_join(rows, lookup_table, key, salt_by)


def _find_skewed_buckets(rows: DataFrame, bucket: Column, tasks: int) -> dict[int, int]:
    """Map each bucket large enough to fill multiple tasks to its task count. The counts sum to at most `tasks`."""
    sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_task = max(MIN_DOCUMENTS_PER_TASK, math.ceil(sum(sizes.values()) / tasks))
    return {
        bucket_id: size // rows_per_task
        for bucket_id, size in sizes.items()
        if size >= 2 * rows_per_task
    }


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Set column `name` to the array in `findings` for each `document` key, defaulting to an empty array.

    Rows duplicated often enough to cause skew are salted by input partition id. Counting by id alone usually rules out
    skew, so texts are read for a second count only when it does not.
    """
    key_col = unique_column_name(docs, "document")
    salt_col = unique_column_name(docs, "salt")
    tasks = shuffle_partitions(docs.sparkSession)
    keyed_docs = docs.drop(name).withColumn(key_col, document_key())
    keyed_findings = findings.select(F.col("document").alias(key_col), name)
    join_keys = [key_col]

    id_bucket, key_bucket = (
        F.pmod(F.xxhash64(column), F.lit(tasks)).cast("int")
        for column in ("doc_id", key_col)
    )
    if skewed := _find_skewed_buckets(docs, id_bucket, tasks) and _find_skewed_buckets(
        keyed_docs, key_bucket, tasks
    ):
        num_salts = F.coalesce(
            F.map_from_arrays(F.lit(list(skewed)), F.lit(list(skewed.values())))[
                key_bucket
            ],
            F.lit(1),
        )
        keyed_docs = keyed_docs.withColumn(
            salt_col, F.pmod(F.hash(F.spark_partition_id()), num_salts)
        )
        keyed_findings = keyed_findings.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [key_col, salt_col]
    joined = keyed_docs.join(keyed_findings, join_keys, "left").drop(*join_keys)
    return joined.withColumn(name, F.coalesce(name, F.array()))


def with_preceding_size(
    rows: DataFrame, groups: DataFrame, key: str, order: str, needed: str = "true"
) -> DataFrame:
    """Add `before`, the exclusive cumulative sum of `size` within each `key`, and join the matching row of `groups`.

    `order` must be unique within a key. Rows are range-partitioned into slices, so large groups are summed in parallel
    and only slice totals are combined. `needed` is a SQL predicate that filters slices on their group's columns and
    `offset`, the total size of the preceding slices.
    """
    sliced = checkpoint_rows(
        rows.repartitionByRange(key, order).withColumn("slice", F.spark_partition_id())
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, "slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(key, "slice")
        .agg(F.zeroifnull(F.sum(F.sum("size")).over(preceding_slices)).alias("offset"))
        .join(groups, key)
        .filter(needed)
    )
    preceding_size = F.col("offset") + F.zeroifnull(F.sum("size").over(preceding_rows))
    return sliced.join(offsets, [key, "slice"]).withColumn("before", preceding_size)
