"""Uniform random shuffle into shards of exact sizes, using only built-in functions (based on Gustedt, 2008).

Each input partition is permuted locally. A communication matrix, sampled from the hypergeometric distribution, gives
the exact number of rows each partition sends to each destination. The rows are exchanged once and permuted again.
Each shard consists of several destination partitions, called runs, so that no task has to hold a whole shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.llm.hypergeometric import sample_contingency_table
from gateclock.llm.rows import shuffle_partitions, unique_column_name
from gateclock.runtime import checkpoint_rows

NUM_SHARDS = 16
# Larger matrices (8 bytes per cell) use a shuffle hash join instead of a broadcast join.
MAX_BROADCAST_CELLS = 8_000_000

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition id in the high bits.
_ROW_OFFSET_BITS = 33


def _partition_id(row_id_col: str) -> Column:
    return F.shiftright(row_id_col, _ROW_OFFSET_BITS).cast("int")


def _even_split_range(
    total: Column, parts: int, index: Column
) -> tuple[Column, Column]:
    """Return the start and size of part `index` of an even split. Any remainder adds one to each of the first parts."""
    remainder = total % parts
    size = F.call_function("div", total, F.lit(parts))
    return index * size + F.least(index, remainder), size + (index < remainder).cast(
        "int"
    )


def _run_extent(
    run: Column, total_rows: int, shards: int, runs_per_shard: int
) -> tuple[Column, Column, Column]:
    """Return a run's shard, its first slot in that shard, and its row count."""
    shard = F.floor(run / runs_per_shard).cast("int")
    _, shard_rows = _even_split_range(F.lit(total_rows).cast("bigint"), shards, shard)
    return shard, *_even_split_range(shard_rows, runs_per_shard, run % runs_per_shard)


def _compute_run_boundaries(
    sizes: DataFrame, num_partitions: int, run_sizes: Column, num_runs: int, seed: int
) -> DataFrame:
    """Sample the communication matrix and return each partition's row as cumulative sums."""
    partition_ids = sizes.sparkSession.range(num_partitions, numPartitions=1).select(
        F.col("id").cast("int").alias("partition")
    )
    sorted_sizes = F.sort_array(
        F.collect_list(F.struct("partition", F.zeroifnull("count").alias("count")))
    )
    margins = partition_ids.join(sizes, "partition", "left").agg(
        sorted_sizes["count"].alias("row_sums")
    )
    matrix = sample_contingency_table(
        margins.withColumn("column_sums", run_sizes), num_partitions, num_runs, seed
    )
    cells = matrix.select("row", F.posexplode("cells").alias("run", "count"))
    end_offsets = cells.withColumn(
        "end", F.sum("count").over(Window.partitionBy("row").orderBy("run"))
    )
    return end_offsets.groupBy("row").agg(
        F.sort_array(F.collect_list("end")).alias("ends")
    )


def _with_run(
    rows: DataFrame, row_id_col: str, ends_col: str, run_col: str, num_runs: int
) -> DataFrame:
    """Assign each row to a run by binary-searching the run boundaries for its offset within the partition."""
    row_offset = F.col(row_id_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    rows = rows.withColumn(run_col, F.lit(0))
    for power in reversed(range((num_runs - 1).bit_length())):
        probe = F.col(run_col) + 2**power
        rows = rows.withColumn(
            run_col,
            F.when(F.get(ends_col, probe - 1) <= row_offset, probe).otherwise(
                F.col(run_col)
            ),
        )
    return rows


def shuffle_into_shards(
    rows: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Randomly assign each row one `shard` and a `slot`, its contiguous zero-based index within the shard.

    Shard sizes differ by at most one row, and every permutation is equally likely. Assignment ignores column values, so
    nulls, long texts and duplicate rows need no special handling, and key skew cannot occur. Existing `shard` and
    `slot` columns are overwritten. The result is deterministic for the same seed and input partitions. Empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    row_id_col, partition_col, ends_col, run_col = (
        unique_column_name(rows, name)
        for name in ("position", "partition", "ends", "run")
    )
    runs_per_shard = math.ceil(shuffle_partitions(rows.sparkSession) / shards)
    num_runs = shards * runs_per_shard

    # Checkpoint to keep row ids stable, so a retried task sends each row to the same destination.
    permuted = checkpoint_rows(
        rows.withColumn(row_id_col, F.monotonically_increasing_id())
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("send"), row_id_col))
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    sizes = checkpoint_rows(
        permuted.groupBy(_partition_id(row_id_col).alias("partition")).count()
    )
    total_rows, max_partition = sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("partition"))
    ).first()

    def get_extent(run: Column) -> tuple[Column, Column, Column]:
        return _run_extent(run, total_rows, shards, runs_per_shard)

    run_sizes = F.transform(
        F.sequence(F.lit(0), F.lit(num_runs - 1)), lambda run: get_extent(run)[2]
    )
    boundaries = checkpoint_rows(
        _compute_run_boundaries(
            sizes, max_partition + 1, run_sizes, num_runs, seed
        ).toDF(partition_col, ends_col)
    )
    join_hint = (
        "broadcast"
        if (max_partition + 1) * num_runs <= MAX_BROADCAST_CELLS
        else "shuffle_hash"
    )
    joined = permuted.withColumn(partition_col, _partition_id(row_id_col)).join(
        boundaries.hint(join_hint), partition_col
    )
    shuffled = (
        _with_run(joined, row_id_col, ends_col, run_col, num_runs)
        .drop(partition_col, ends_col)
        .repartitionById(num_runs, run_col)
    )

    shard, first_slot, _ = get_extent(F.col(run_col))
    run_window = Window.partitionBy(run_col).orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), row_id_col)
    )
    slot = first_slot + F.row_number().over(run_window) - 1
    return shuffled.withColumns({"shard": shard, "slot": slot}).drop(
        row_id_col, run_col
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write `shuffle_into_shards` output to a new folder, partitioned by `shard`. Each file holds consecutive slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
