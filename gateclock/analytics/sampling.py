"""Stratified random sampling of flights by carrier, with an exact sample size per stratum.

Each flight gets a seeded hash of its key (`ticket`), and the flights with the lowest hashes per carrier are sampled.
Sorting a carrier's hashes would put all its flights in one task, so they are bucketed by their leading bits (`lot`).
Bucket counts determine which buckets are fully included, leaving only one cutoff bucket per carrier to truncate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.flights import is_on_time
from gateclock.functions.numbers import percent
from gateclock.operators.staging import (
    clean,
    stage_flights,
    deduplicate_flights,
    exclude_diverted,
    with_delay_flags,
)
from gateclock.schemas import FLIGHT_KEY

BUCKET_BITS = 16


def _with_sampling_hash(flights: DataFrame, seed: int) -> DataFrame:
    sampling_hash = F.xxhash64(F.lit(seed).cast("bigint"), *FLIGHT_KEY)
    return flights.withColumn("ticket", sampling_hash).withColumn(
        "lot", F.shiftright("ticket", 64 - BUCKET_BITS)
    )


def plan_strata(raw: DataFrame, downsample_factor: int, seed: int) -> DataFrame:
    """Return each carrier's flight count, sample size, cutoff bucket (`last_lot`) and its row quota (`places`)."""
    carrier_window = Window.partitionBy("carrier_code")
    return (
        _with_sampling_hash(stage_flights(raw, details=()), seed)
        .groupBy("carrier_code", "lot")
        .agg(F.count("*").alias("in_lot"))
        .withColumn(
            "in_lower_lots",
            F.sum("in_lot").over(carrier_window.orderBy("lot")) - F.col("in_lot"),
        )
        .withColumn("total_flights", F.sum("in_lot").over(carrier_window))
        .withColumn("sample_size", F.ceil(F.col("total_flights") / downsample_factor))
        .withColumn("places", F.col("sample_size") - F.col("in_lower_lots"))
        .filter("places BETWEEN 1 AND in_lot")
        .select("carrier_code", "total_flights", "sample_size", "lot", "places")
        .withColumnsRenamed({"carrier_code": "stratum", "lot": "last_lot"})
    )


def draw_sample(raw: DataFrame, strata: DataFrame, seed: int) -> DataFrame:
    """Return the sampled staged flights, each with its carrier's `total_flights` and its sampling `weight`.

    All versions of a flight share a hash, so buckets above the cutoff are dropped before the deduplication shuffle.
    """
    versions = _with_sampling_hash(clean(exclude_diverted(raw)), seed)
    candidates = versions.join(strata, F.equal_null("carrier_code", "stratum")).filter(
        "lot <= last_lot"
    )
    bucket_window = Window.partitionBy("carrier_code", "lot").orderBy(
        "ticket", *FLIGHT_KEY
    )
    return (
        with_delay_flags(deduplicate_flights(candidates))
        .withColumn("place", F.row_number().over(bucket_window))
        .filter("lot < last_lot OR place <= places")
        .withColumn("weight", F.col("total_flights") / F.col("sample_size"))
        .drop("ticket", "lot", "stratum", "sample_size", "last_lot", "places", "place")
    )


def estimate_on_time_rate(sample: DataFrame) -> DataFrame:
    """Estimate each carrier's on-time rate from the sample."""
    return sample.groupBy("carrier_code", "total_flights").agg(
        F.count("*").alias("sampled_flights"),
        percent(F.count_if(is_on_time()), F.count("*")).alias("on_time_pct_estimate"),
    )
