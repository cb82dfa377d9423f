"""Headline KPIs, overall or filtered by the carrier and state slicers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import added
from gateclock.functions.numbers import percent
from gateclock.operators.facts import (
    avg_delay_min,
    cancellation_pct,
    on_time_pct,
    roll_up,
    sum_measures,
)
from gateclock.schemas import CAUSES

SLICER_COLUMNS = ("carrier_code", "origin_state")
# Grouping levels of a cube over the slicer columns, indexed by grouping ID.
SLICE_LEVELS = ("carrier_state", "carrier", "state", "all")


def _kpi_columns() -> list[Column]:
    return [
        F.zeroifnull("total_flights").alias("total_flights"),
        on_time_pct(),
        avg_delay_min(),
        cancellation_pct(),
    ]


def apply_slicers(
    df: DataFrame, carriers: Collection[str] = (), states: Collection[str] = ()
) -> DataFrame:
    """Filter flights or facts by carrier and origin state before reporting. An empty selection applies no filter."""
    for column, selected_values in zip(SLICER_COLUMNS, (carriers, states)):
        if selected_values:
            df = df.filter(F.col(column).isin(*selected_values))
    return df


def compute_kpis(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute flight count, on-time rate, mean delay and cancellation rate by `keys`, or as one row without keys."""
    return roll_up(facts, *keys).select(*keys, *_kpi_columns())


def compute_kpis_by_slicer(facts: DataFrame) -> DataFrame:
    """Compute the headline KPIs by carrier and state, by each alone, and overall."""
    slice_level = F.lit(list(SLICE_LEVELS))[F.grouping_id()].alias("slice_level")
    # Pre-aggregate the facts, because a cube replicates its input once per grouping level.
    cube = (
        roll_up(facts, *SLICER_COLUMNS)
        .cube(*SLICER_COLUMNS)
        .agg(slice_level, *sum_measures(facts))
    )
    return cube.select("slice_level", *SLICER_COLUMNS, *_kpi_columns())


def cause_shares(cause_mart: DataFrame) -> DataFrame:
    """Return one row for each of the five causes, with its delay minutes and share across the whole cause mart."""
    return (
        cause_mart.agg(*(F.sum(f"{cause}_delay_min").alias(cause) for cause in CAUSES))
        .withColumn("all_causes", added(map(F.zeroifnull, CAUSES)))
        .unpivot("all_causes", CAUSES, "cause", "delay_min")
        .select(
            "cause", "delay_min", percent("delay_min", "all_causes").alias("share_pct")
        )
    )
