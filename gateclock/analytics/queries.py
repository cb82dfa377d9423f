"""Entry points that run the analyses on a directory of input tables.

Queries that persist intermediate tables write to `output_dir`, or to a new folder in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gateclock.analytics import (
    anomalies,
    congestion,
    connections,
    estimates,
    influence,
    knock_on,
    revisions,
    root_causes,
    rotations,
    sampling,
)
from gateclock.operators.inputs import read_facts, read_flights
from gateclock.operators.staging import (
    DEPARTURE_COLUMNS,
    OUTCOME_COLUMNS,
    OUTCOME_AND_CAUSE_COLUMNS,
)
from gateclock.runtime import resolve_output_folder
from gateclock.schemas import RAW_FLIGHTS, Table
from gateclock.sources.store import Store
from gateclock.sources.tables import read_table

SAMPLE_STRATA = Table("sample_strata")
SAMPLED_FLIGHTS = Table("sampled_flights")


def _read_linked_legs(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    return rotations.stage_and_link_legs(
        read_table(spark, data_dir, RAW_FLIGHTS), num_partitions
    )


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with its aircraft's previous leg that day, showing how arrival delays propagate to departures."""
    return rotations.with_inbound_leg(_read_linked_legs(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight that started a chain of knock-on delays, with the chain's size."""
    raw = read_table(spark, data_dir, RAW_FLIGHTS)
    slices = rotations.estimate_skew_slices(raw)
    legs = rotations.link_legs(
        read_flights(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS),
        slices,
        rotations.estimate_link_partitions(raw),
    )
    return knock_on.build_delay_chains(
        legs, knock_on.LEGS_PER_BLOCK if slices else None
    )


def root_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delay minutes, with late-aircraft minutes reallocated to their root causes."""
    num_partitions = rotations.estimate_link_partitions(
        read_table(spark, data_dir, RAW_FLIGHTS)
    )
    return root_causes.attribute_delay_to_root_causes(
        _read_linked_legs(spark, data_dir, num_partitions), tasks=num_partitions
    )


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's delay rate by the number of other departures within 30 minutes of a flight."""
    return congestion.delay_rate_by_congestion(
        read_flights(spark, data_dir, OUTCOME_COLUMNS)
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections broken by delays or cancellations, per airport and carrier."""
    num_partitions = connections.estimate_connection_partitions(
        read_table(spark, data_dir, RAW_FLIGHTS)
    )
    return connections.count_broken_connections(
        read_flights(spark, data_dir, OUTCOME_COLUMNS), num_partitions
    )


def volume_punctuality_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each airport's monthly on-time rate with its departure volume.

    A negative correlation means quieter months were more punctual. Airports with fewer than 12 months are excluded.
    """
    return congestion.correlate_on_time_rate_with_volume(read_facts(spark, data_dir))


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their direct and indirect contribution to network delay."""
    return influence.compute_delay_influence(
        read_flights(spark, data_dir, DEPARTURE_COLUMNS)
    )


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a carrier's on-time rate was abnormally low compared with its own history.

    A month is an outlier if it is more than 2.5 standard deviations below the mean of the carrier's monthly rates.
    """
    return anomalies.detect_monthly_anomalies(read_facts(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days on which most of a carrier's flights were late or cancelled.

    An episode can be a single day, and a day without flights ends it.
    """
    return anomalies.find_low_on_time_streaks(
        read_flights(spark, data_dir, OUTCOME_COLUMNS)
    )


def on_time_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight month's volume and on-time rate as of every load date that revised them."""
    return revisions.metrics_by_load_date(read_table(spark, data_dir, RAW_FLIGHTS))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of departure delay per airport and year."""
    return estimates.delay_percentiles(read_flights(spark, data_dir, OUTCOME_COLUMNS))


def approx_fleet_and_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per carrier and month, then estimate yearly distinct aircraft and routes from the sketches."""
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/sketches")
    sketches = estimates.fleet_sketches(read_flights(spark, data_dir, OUTCOME_COLUMNS))
    return estimates.estimate_fleet_by_year(
        store.save(estimates.FLEET_SKETCHES, sketches)
    )


def frequent_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all delayed flights."""
    return estimates.find_frequent_delayed_routes(
        read_flights(spark, data_dir, DEPARTURE_COLUMNS)
    )


def sampled_on_time_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a 1-in-`downsample_factor` sample with weights, stratified by carrier, and estimate on-time rates from it.

    Sample sizes are exact and rounded up, so no carrier is missed. The same input and `seed` give the same sample.
    """
    raw = read_table(spark, data_dir, RAW_FLIGHTS)
    with Store(
        spark, f"{resolve_output_folder(spark, output_dir)}/sample"
    ).begin() as batch:
        strata = batch.write(
            SAMPLE_STRATA, sampling.plan_strata(raw, downsample_factor, seed)
        )
        sample = batch.write(SAMPLED_FLIGHTS, sampling.draw_sample(raw, strata, seed))
    return sampling.estimate_on_time_rate(sample)
