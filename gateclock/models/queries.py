"""Entry points that fit a model on a directory of input tables and return the persisted results.

Each one commits its results and an evaluation table to its own store under `output_dir`, which defaults to a new
directory in the cluster's shared directory.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gateclock.models import arrival_delay, cause_clusters, delay_risk, forecast
from gateclock.models.training import split_by_year
from gateclock.operators.inputs import read_facts, read_flights
from gateclock.operators.staging import OUTCOME_COLUMNS, OUTCOME_AND_CAUSE_COLUMNS
from gateclock.runtime import resolve_output_folder
from gateclock.schemas import Table
from gateclock.sources.store import Batch, Store

log = logging.getLogger(__name__)

# Models are trained on flights before this year and evaluated on the rest.
HELD_OUT_YEAR = 2025

SCORES = Table("scores")
QUALITY = Table("quality")
CLUSTER_PROFILES = Table("cluster_profiles")


def _begin_batch(spark: SparkSession, output_dir: str | None, store_name: str) -> Batch:
    return Store(
        spark, f"{resolve_output_folder(spark, output_dir)}/{store_name}"
    ).begin()


def _publish(
    batch: Batch, scores: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with batch:
        stored_scores = batch.write(SCORES, scores)
        metrics = batch.write(QUALITY, evaluate(stored_scores))
    log.info("Quality of %s: %s", batch.store.root, metrics.first().asDict())
    return stored_scores


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train on flights before `year` and predict the departure delay probability of flights from `year` onward."""
    train_df, test_df = split_by_year(
        delay_risk.labelled(read_flights(spark, data_dir, OUTCOME_COLUMNS)), year
    )
    batch = _begin_batch(spark, output_dir, "delay_risk")
    model = delay_risk.train(train_df, batch.folder("model"))
    return _publish(batch, delay_risk.score(model, test_df), delay_risk.quality)


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train on flights before `year` and predict the arrival delay of flights from `year` onward."""
    train_df, test_df = split_by_year(
        arrival_delay.get_labelled_flights(read_flights(spark, data_dir)), year
    )
    batch = _begin_batch(spark, output_dir, "arrival_delay")
    model = arrival_delay.train(train_df, batch.folder("model"))
    return _publish(batch, arrival_delay.score(model, test_df), arrival_delay.quality)


def on_time_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Return the forecast and actual monthly on-time rates in `year` for each carrier with enough history."""
    monthly_forecast = forecast.forecast_year(read_facts(spark, data_dir), year)
    return _publish(
        _begin_batch(spark, output_dir, "on_time_forecast"),
        monthly_forecast,
        forecast.quality,
    )


def airport_cause_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each airport's delay cause shares and cluster. Also persist each cluster's size and mean shares."""
    cause_shares = cause_clusters.compute_cause_shares(
        read_flights(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS)
    )
    with _begin_batch(spark, output_dir, "cause_clusters") as batch:
        clustered = batch.write(
            SCORES, cause_clusters.cluster_cause_shares(cause_shares)
        )
        batch.write(CLUSTER_PROFILES, cause_clusters.cluster_profiles(clustered))
    return clustered
