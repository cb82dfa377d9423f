"""Shared training utilities for the two flight-level models: categorical features and weighted fitting.

Flights with identical features are aggregated into one weighted sample, so the cost of each optimiser pass scales
with the number of distinct feature combinations rather than the number of flights. Feature hashing needs no
vocabulary, and null or unseen codes have no effect.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.runtime import checkpoint_rows

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 20


def split_by_year(flights: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split at the start of `year`, dropping null dates. Filter pushdown ensures each flight is staged only once."""
    is_before_cutoff = F.col("flight_date") < date(year, 1, 1)
    return flights.filter(is_before_cutoff), flights.filter(~is_before_cutoff)


def with_categorical_features(
    flights: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add each feature as a string column so that `FeatureHasher` treats it as categorical."""
    return flights.withColumns(
        {name: value.cast("string") for name, value in features.items()}
    )


def fit_and_save(
    weighted_samples: DataFrame,
    features: Iterable[str],
    estimator: LogisticRegression | LinearRegression,
    path: str,
    *,
    prior_labels: Sequence[float],
    ridge: float,
) -> PipelineModel:
    """Fit `estimator` on samples with `label` and `weight` columns, save the model to `path`, and return it reloaded.

    Each of `prior_labels` adds one featureless pseudo-observation, so the fit is defined on empty or single-class data.
    `ridge` is the L2 penalty on the summed loss, so it regularises rare categories and matters less as the data grows.
    If the fit reaches `MAX_ITERATIONS`, a warning logs the loss before and after the final iteration.
    """
    prior_samples = weighted_samples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label"), F.lit(1).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    hashed_df = hasher.transform(
        weighted_samples.unionByName(prior_samples, allowMissingColumns=True)
    )
    train_df = checkpoint_rows(hashed_df.select("features", "label", "weight"))
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    estimator.setParams(
        weightCol="weight",
        regParam=ridge / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        *_, prev_loss, final_loss = model.summary.objectiveHistory
        log.warning(
            "The fit stopped before converging; its last step took the loss from %g to %g",
            prev_loss,
            final_loss,
        )
    PipelineModel([hasher, model]).save(path)
    return PipelineModel.load(path)
