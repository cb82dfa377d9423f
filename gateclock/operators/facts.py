"""Additive measures, from which all marts and reports are derived.

*Facts* are rows with these measures at any grain, from a single flight to an aggregate, so a report runs unchanged on
staged flights or on the stored monthly facts. Rates are always ratios of sums, never averages of rates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, built_once, sums
from gateclock.functions.flights import is_on_time
from gateclock.functions.numbers import percent
from gateclock.functions.periods import flight_month
from gateclock.schemas import CAUSE_COLUMNS, ORIGIN_LABEL_COLUMNS

# The coarsest grain from which all three marts and the report pages can be rolled up.
MONTHLY_GRAIN = ("flight_month", "carrier_code", *ORIGIN_LABEL_COLUMNS)

COUNT_MEASURES = (
    "total_flights",
    "cancelled_flights",
    "delayed_flights",
    "on_time_flights",
)
# Delay minutes by cause for all flights, plus departure delay and minutes by cause for delayed flights only.
MINUTE_MEASURES = (
    *CAUSE_COLUMNS,
    *(f"delayed_{column}" for column in ("dep_delay_min", *CAUSE_COLUMNS)),
)


@built_once
def _measures_by_source() -> dict[str, dict[str, Column]]:
    """Return the per-flight measure expressions, keyed by the staged column they require."""
    is_delayed = F.col("is_delayed")
    return {
        "flight_date": {"total_flights": F.lit(1).cast("bigint")},
        "is_delayed": {"delayed_flights": is_delayed.cast("bigint")},
        "is_cancelled": {
            "cancelled_flights": F.col("is_cancelled").cast("bigint"),
            "on_time_flights": is_on_time().cast("bigint"),
        },
        **{
            name: {f"delayed_{name}": F.when(is_delayed, F.col(name))}
            for name in ("dep_delay_min", *CAUSE_COLUMNS)
        },
    }


@built_once
def _measure_sums() -> dict[str, Column]:
    return dict(
        zip(
            (*COUNT_MEASURES, *MINUTE_MEASURES), sums(*COUNT_MEASURES, *MINUTE_MEASURES)
        )
    )


def build_flight_facts(flights: DataFrame) -> DataFrame:
    """Add `flight_month` to staged flights, along with every measure whose source column is present."""
    staged_columns = flights.columns
    fact_columns = {"flight_month": flight_month()}
    for source_column, measures in _measures_by_source().items():
        if source_column in staged_columns:
            fact_columns |= measures
    return flights.withColumns(fact_columns)


def sum_measures(facts: DataFrame) -> list[Column]:
    """Return a sum expression for each measure in `facts`. Spark prunes those that a query does not use."""
    available_columns = facts.columns
    return [
        sum_expr
        for name, sum_expr in _measure_sums().items()
        if name in available_columns
    ]


def roll_up(facts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum the measures by `keys`. Map-side partial aggregation keeps hot keys from causing skew."""
    return facts.groupBy(*keys).agg(*sum_measures(facts))


def monthly_facts(flights: DataFrame) -> DataFrame:
    """Aggregate staged flights by month, carrier and origin label."""
    return roll_up(build_flight_facts(flights), *MONTHLY_GRAIN)


def aggregate_carrier_months(facts: DataFrame) -> DataFrame:
    """Aggregate facts by carrier and month, dropping null keys, and add the unrounded `on_time_pct`."""
    keys = ["carrier_code", "flight_month"]
    return roll_up(facts.dropna(subset=keys), *keys).select("*", on_time_pct())


def on_time_pct() -> Column:
    """Return on-time flights as a percentage of all flights, including cancelled ones."""
    return percent("on_time_flights", "total_flights").alias("on_time_pct")


def on_time_rank() -> Column:
    """Rank all rows by descending on-time rate in a single partition. Ties share a rank."""
    return (
        F.rank()
        .over(Window.orderBy(F.desc(on_time_pct())))
        .cast("bigint")
        .alias("on_time_rank")
    )


def pooled_on_time_pct() -> Column:
    """Return an aggregate expression for a group's flight-weighted on-time rate."""
    return percent(F.sum("on_time_flights"), F.sum("total_flights"))


def cancellation_pct() -> Column:
    """Return cancelled flights as a percentage of all flights."""
    return percent("cancelled_flights", "total_flights").alias("cancellation_pct")


def delay_rate_pct() -> Column:
    """Return delayed flights as a percentage of all flights, including cancelled ones."""
    return percent("delayed_flights", "total_flights").alias("delay_rate_pct")


def avg_delay_min() -> Column:
    """Return the mean departure delay of delayed flights, or null if there are none."""
    return F.try_divide("delayed_dep_delay_min", "delayed_flights").alias(
        "avg_delay_min"
    )
