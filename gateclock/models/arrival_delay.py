"""Arrival delay prediction after gate departure: the departure delay plus a learned en-route adjustment."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.numbers import clamp
from gateclock.models.training import fit_and_save, with_categorical_features
from gateclock.schemas import FLIGHT_KEY

RIDGE_PENALTY = 5000.0

# Clamp the delay change to this many minutes, so outliers such as long holds do not distort the least-squares fit.
MAX_DELAY_CHANGE_MIN = 20


def _features() -> dict[str, Column]:
    """Return the features that capture schedule padding, taxi times and the incentive to make up time."""
    return {
        "carrier": F.col("carrier_code"),
        "origin": F.col("origin_airport_code"),
        "dest": F.col("dest_airport_code"),
        "distance_band": F.floor(F.log2("distance_miles")),
        "departure_band": F.col("delay_category"),
    }


def get_labelled_flights(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights with non-null departure and arrival delays."""
    return flights.filter(
        "NOT is_cancelled AND dep_delay_min IS NOT NULL AND arr_delay_min IS NOT NULL"
    )


def train(flights: DataFrame, path: str) -> PipelineModel:
    """Train on labelled flights, save the model to `path`, and return the saved copy."""
    features = _features()
    delay_change = clamp(
        F.col("arr_delay_min") - F.col("dep_delay_min"),
        -MAX_DELAY_CHANGE_MIN,
        MAX_DELAY_CHANGE_MIN,
    )
    training_data = (
        with_categorical_features(flights, features)
        .groupBy(*features)
        .agg(F.avg(delay_change).alias("label"), F.count("*").alias("weight"))
    )
    return fit_and_save(
        training_data,
        features,
        LinearRegression(),
        path,
        prior_labels=[0.0],
        ridge=RIDGE_PENALTY,
    )


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Return each flight's key, actual delays and `predicted_arr_delay_min`."""
    predicted_delay = (F.col("dep_delay_min") + F.col("prediction")).alias(
        "predicted_arr_delay_min"
    )
    scored = model.transform(with_categorical_features(flights, _features()))
    return scored.select(*FLIGHT_KEY, "dep_delay_min", "arr_delay_min", predicted_delay)


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline that predicts the departure delay."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("arr_delay_min")))

    return scores.agg(
        F.count("*").alias("scored_flights"),
        mean_absolute_error("predicted_arr_delay_min").alias("model_error_min"),
        mean_absolute_error("dep_delay_min").alias("baseline_error_min"),
    )
