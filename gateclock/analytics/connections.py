"""Count each carrier's scheduled connections and those broken by delays or cancellations.

Connections are counted without materializing flight pairs. Time is bucketed into blocks, each indexed by a segment
tree. A departure maps to the eight ranges containing its minute, and an arrival to the disjoint ranges covering its
transfer window, so every connection matches in exactly one range. Within a range, a running sum ordered by actual time
counts the departures each arrival missed. Flights back to the origin are counted the same way and subtracted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.clock import MINUTES_PER_DAY, minute_of_day
from gateclock.functions.columns import all_of
from gateclock.functions.numbers import percent
from gateclock.functions.text import has_text
from gateclock.operators.sizing import repartition_if_needed, estimate_partition_count
from gateclock.operators.staging import OUTCOME_COLUMNS, clean, exclude_diverted
from gateclock.operators.totals import sum_by_keys
from gateclock.schemas import ROUTE_KEY

MIN_TRANSFER_MIN = 30
MAX_TRANSFER_MIN = 180

_TREE_DEPTH = 8
# Longer than a transfer window, so a window overlaps at most two blocks and never covers a whole block.
_BLOCK_MINUTES = 2**_TREE_DEPTH
_AIRPORT_CARRIER_KEYS = ("airport_code", "carrier_code")
_ROUTE_BLOCK_KEYS = (*_AIRPORT_CARRIER_KEYS, "other_end", "block")
_BLOCK_KEYS = (*_AIRPORT_CARRIER_KEYS, "block")


def _build_flight_intervals(flights: DataFrame) -> DataFrame:
    """Emit two [`start`, `end`) intervals per flight, each with a `delay`: its departure minute and transfer window."""
    origin, dest = map(F.col, ROUTE_KEY)
    day_start = F.unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY
    overnight_offset = F.when(
        F.col("scheduled_arr_time") < F.col("scheduled_dep_time"), MINUTES_PER_DAY
    ).otherwise(0)
    scheduled_flights = (
        flights.filter(all_of(map(has_text, ("carrier_code", *ROUTE_KEY))))
        .withColumn("leaves", day_start + minute_of_day("scheduled_dep_time"))
        .withColumn(
            "lands", day_start + overnight_offset + minute_of_day("scheduled_arr_time")
        )
        .dropna(subset=["leaves", "lands"])
    )

    def build_interval(*values: Column) -> Column:
        names = ("is_departure", "airport_code", "other_end", "start", "end", "delay")
        return F.struct(*(value.alias(name) for name, value in zip(names, values)))

    departure_minute = F.col("leaves")
    transfer_start = F.col("lands") + MIN_TRANSFER_MIN
    transfer_end = F.col("lands") + MAX_TRANSFER_MIN + 1
    intervals = F.array(
        build_interval(
            F.lit(True),
            origin,
            dest,
            departure_minute,
            departure_minute + 1,
            F.zeroifnull("dep_delay_min"),
        ),
        build_interval(
            F.lit(False),
            dest,
            origin,
            transfer_start,
            transfer_end,
            F.zeroifnull("arr_delay_min"),
        ),
    )
    return scheduled_flights.select("carrier_code", "is_cancelled", F.inline(intervals))


def _explode_time_blocks(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per `block` it overlaps."""
    blocks = F.sequence(
        F.shiftright("start", _TREE_DEPTH), F.shiftright(F.col("end") - 1, _TREE_DEPTH)
    )
    return intervals.withColumn("block", F.explode(blocks))


def _aggregate_by_block(intervals: DataFrame, num_partitions: int | None) -> DataFrame:
    """Aggregate identical intervals in each block into a `flights` count, both with and without `other_end`."""
    block_intervals = repartition_if_needed(
        _explode_time_blocks(intervals), num_partitions, _BLOCK_KEYS
    )
    block_intervals = block_intervals.withColumn(
        "other_end", F.explode(F.array("other_end", F.lit(None)))
    )
    relative_intervals = block_intervals.withColumns(
        {
            name: F.col(name) - F.col("block") * _BLOCK_MINUTES
            for name in ("start", "end")
        }
    )
    block_window = Window.partitionBy(*_ROUTE_BLOCK_KEYS)
    return (
        relative_intervals.groupBy(*relative_intervals.columns)
        .agg(F.count("*").alias("flights"))
        .withColumn(
            "has_both",
            F.min("is_departure").over(block_window)
            != F.max("is_departure").over(block_window),
        )
        .filter("has_both")
    )


def _explode_tree_ranges(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per segment tree `range`. The root is 1, and n has children 2n and 2n + 1."""
    leaf_bounds = {
        "first_leaf": F.greatest("start", F.lit(0)),
        "end_leaf": F.least("end", F.lit(_BLOCK_MINUTES)),
    }
    clipped = intervals.withColumns(
        {
            name: (minute + _BLOCK_MINUTES).cast("int")
            for name, minute in leaf_bounds.items()
        }
    )
    start, end = map(F.col, leaf_bounds)
    ancestor_nodes, covering_nodes = [], []
    for level in range(_TREE_DEPTH):
        ancestor_nodes.append(F.shiftright(start, level))
        left = F.shiftright(start - 1, level) + 1
        right = F.shiftright(end, level)
        # Of the nodes inside the transfer window, only the boundary nodes can have a sibling that is not.
        covering_nodes.append(F.when((left < right) & (left.bitwiseAND(1) == 1), left))
        covering_nodes.append(
            F.when((left < right) & (right.bitwiseAND(1) == 1), right - 1)
        )
    ranges = F.when(F.col("is_departure"), F.array(*ancestor_nodes)).otherwise(
        F.array(*covering_nodes)
    )
    return clipped.withColumn("range", F.explode(ranges)).filter(F.isnotnull("range"))


def estimate_connection_partitions(raw: DataFrame) -> int | None:
    """Return the partition count for `count_broken_connections`, or None if the input is small or a block is skewed."""
    return estimate_partition_count(
        _explode_time_blocks(
            _build_flight_intervals(clean(exclude_diverted(raw), OUTCOME_COLUMNS))
        ),
        _BLOCK_KEYS,
    )


def count_broken_connections(
    flights: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Count total, cancelled and missed connections per airport and carrier, with the percentage cancelled or missed.

    A connection is a pair of same-carrier flights where the second is scheduled to depart 30 to 180 minutes after the
    first arrives at that airport and does not return to its origin. It is missed if delays leave less than 30 minutes.

    With `num_partitions`, intervals are shuffled once, before exploding `other_end`, and each task processes whole
    blocks. Otherwise, identical intervals are pre-aggregated in a separate shuffle, which shrinks skewed blocks.
    """
    tree_ranges = _explode_tree_ranges(
        _aggregate_by_block(_build_flight_intervals(flights), num_partitions)
    )
    time_window = Window.partitionBy(*_ROUTE_BLOCK_KEYS, "range").orderBy(
        F.col("start") + F.col("delay"), "is_departure"
    )
    not_cancelled = ~F.col("is_cancelled")

    def count_pairs(condition: Column, frame_end: int) -> Column:
        """Count an arrival's pairs with departures up to `frame_end`, where both satisfy `condition`."""
        departures = F.sum(F.when(F.col("is_departure") & condition, F.col("flights")))
        sign = F.nvl2("other_end", F.lit(-1), F.lit(1))
        frame = time_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.when(
            ~F.col("is_departure") & condition,
            sign * F.col("flights") * departures.over(frame),
        )

    counts = {
        "connections": count_pairs(F.lit(True), Window.unboundedFollowing),
        "flown": count_pairs(not_cancelled, Window.unboundedFollowing),
        "missed_connections": count_pairs(not_cancelled, Window.currentRow),
    }
    totals = sum_by_keys(
        _AIRPORT_CARRIER_KEYS,
        tree_ranges.withColumns(counts).select(*_AIRPORT_CARRIER_KEYS, *counts),
    )
    cancelled = F.col("connections") - F.col("flown")
    return totals.filter("connections > 0").select(
        *_AIRPORT_CARRIER_KEYS,
        "connections",
        cancelled.alias("cancelled_connections"),
        "missed_connections",
        percent(cancelled + F.col("missed_connections"), "connections").alias(
            "broken_pct"
        ),
    )
