"""Forecast each carrier's monthly on-time rate a year ahead as annual level + seasonal effect + carrier effect.

Seasonality is pooled across carriers because a single carrier's monthly rates are too noisy. The annual level is the
median annual rate, so that outlier years do not distort the forecast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.numbers import clamp, weighted_mean
from gateclock.operators.facts import aggregate_carrier_months, pooled_on_time_pct
from gateclock.runtime import checkpoint_rows


def _decompose_rates(carrier_months: DataFrame) -> DataFrame:
    """Decompose each rate into the all-carrier annual rate, a seasonal effect (`season`) and a residual (`edge`)."""
    year_window = Window.partitionBy(F.year("flight_month"))
    season_window = Window.partitionBy("month_no")
    detrended_pct = F.col("on_time_pct") - F.col("year_pct")
    return (
        carrier_months.withColumn("month_no", F.month("flight_month"))
        .withColumn(
            "year_pct", weighted_mean("on_time_pct", "total_flights", over=year_window)
        )
        .withColumn(
            "season", weighted_mean(detrended_pct, "total_flights", over=season_window)
        )
        .withColumn("edge", detrended_pct - F.col("season"))
    )


def forecast_year(facts: DataFrame, year: int, min_months: int = 24) -> DataFrame:
    """Return the monthly forecast, baseline and actuals for `year` for each carrier with enough prior history."""
    carrier_months = checkpoint_rows(aggregate_carrier_months(facts))
    history = _decompose_rates(carrier_months.filter(F.year("flight_month") < year))
    seasonal_effects = history.groupBy("month_no").agg(F.max("season").alias("season"))
    carrier_stats = history.groupBy("carrier_code").agg(
        F.count("*").alias("months"),
        F.median("year_pct").alias("typical_year_pct"),
        weighted_mean("edge", "total_flights").alias("edge"),
        pooled_on_time_pct().alias("baseline_on_time_pct"),
    )
    forecast = F.col("typical_year_pct") + F.zeroifnull("season") + F.col("edge")
    return (
        carrier_stats.filter(F.col("months") >= min_months)
        .withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(seasonal_effects, "month_no", "left")
        .withColumn("flight_month", F.make_date(F.lit(year), "month_no", F.lit(1)))
        .join(carrier_months, ["carrier_code", "flight_month"], "left")
        .select(
            "carrier_code",
            "flight_month",
            clamp(forecast, 0, 100).alias("forecast_on_time_pct"),
            "baseline_on_time_pct",
            F.zeroifnull("total_flights").alias("actual_flights"),
            F.col("on_time_pct").alias("actual_on_time_pct"),
        )
    )


def quality(forecast: DataFrame) -> DataFrame:
    """Return one row with the flight-weighted mean absolute error of forecast and baseline, in percentage points."""

    def weighted_mae(prediction_column: str) -> Column:
        return weighted_mean(
            F.abs(F.col(prediction_column) - F.col("actual_on_time_pct")),
            "actual_flights",
        )

    return forecast.agg(
        F.zeroifnull(F.sum("actual_flights")).alias("scored_flights"),
        weighted_mae("forecast_on_time_pct").alias("model_error_points"),
        weighted_mae("baseline_on_time_pct").alias("baseline_error_points"),
    )
