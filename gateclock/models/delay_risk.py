"""Predict the probability of a departure delay with logistic regression on schedule features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.clock import hour_of_day
from gateclock.functions.numbers import weighted_mean
from gateclock.models.training import fit_and_save, with_categorical_features
from gateclock.schemas import FLIGHT_KEY

RIDGE_PENALTY = 10.0
PROBABILITY_BINS = 10_000


def _features() -> dict[str, Column]:
    """Return the feature expressions, which use only data available at scheduling time."""
    return {
        "carrier": F.col("carrier_code"),
        "origin": F.col("origin_airport_code"),
        "month": F.month("flight_date"),
        "weekday": F.weekday("flight_date"),
        "hour": hour_of_day("scheduled_dep_time"),
    }


def labelled(flights: DataFrame) -> DataFrame:
    """Filter to non-cancelled flights with a non-null departure delay."""
    return flights.filter("NOT is_cancelled AND dep_delay_min IS NOT NULL")


def train(flights: DataFrame, path: str) -> PipelineModel:
    """Train on labelled flights, save the model to `path`, and return the reloaded model."""
    features = _features()
    weighted_samples = (
        with_categorical_features(flights, features)
        .groupBy(*features, F.col("is_delayed").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    return fit_and_save(
        weighted_samples,
        features,
        LogisticRegression(),
        path,
        prior_labels=[0.0, 1.0],
        ridge=RIDGE_PENALTY,
    )


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Return each flight's key, label and predicted `delay_probability`."""
    predictions = model.transform(with_categorical_features(flights, _features()))
    return predictions.select(
        *FLIGHT_KEY,
        "is_delayed",
        vector_to_array("probability")[1].alias("delay_probability"),
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of metrics: flight count, ROC AUC, mean probability, observed delay rate and Brier score.

    The ROC curve is computed over a fixed number of probability bins to avoid sorting the scored flights.
    """
    probability = F.col("delay_probability")
    is_delayed = F.col("is_delayed")
    bins = scores.groupBy(F.floor(probability * PROBABILITY_BINS).alias("bin")).agg(
        F.count("*").alias("flights"),
        F.count_if(is_delayed).alias("delayed"),
        F.count_if(~is_delayed).alias("others"),
        F.avg(probability).alias("probability"),
        F.avg((probability - is_delayed.cast("int")) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - F.col("others") / 2
    return bins.withColumn("others_below", negatives_below).agg(
        F.zeroifnull(F.sum("flights")).alias("scored_flights"),
        F.try_divide(weighted_mean("others_below", "delayed"), F.sum("others")).alias(
            "area_under_roc"
        ),
        weighted_mean("probability", "flights").alias("mean_probability"),
        F.try_divide(F.sum("delayed"), F.sum("flights")).alias("delayed_share"),
        weighted_mean("squared_error", "flights").alias("brier_score"),
    )
