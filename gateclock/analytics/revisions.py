"""Track how late-arriving rows and corrections revised the published monthly metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.flights import is_on_time
from gateclock.functions.periods import flight_month
from gateclock.operators.dedup import keep_first_partitioned, window_by
from gateclock.operators.facts import on_time_pct
from gateclock.operators.staging import (
    OUTCOME_COLUMNS,
    clean,
    exclude_diverted,
    version_order,
    with_delay_flags,
)
from gateclock.schemas import FLIGHT_KEY, ROUTE_KEY, SERVICE_KEY


def _build_version_history(raw: DataFrame) -> DataFrame:
    """Return every flight version that was once current in staging, valid from `loaded_on` until `displaced_on`.

    Versions are first deduplicated to the top-ranked one per load date, so a flight's window has at most one row a day.
    """
    versions = clean(
        exclude_diverted(raw), OUTCOME_COLUMNS, also=["loaded_at"]
    ).withColumn("loaded_on", F.to_date("loaded_at"))
    order = version_order(versions)
    higher_ranked_window = (
        window_by(FLIGHT_KEY)
        .orderBy(*order, "loaded_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keep_first_partitioned(
            versions,
            [*FLIGHT_KEY, "loaded_on"],
            order,
            deal_by=SERVICE_KEY,
            cluster_by=ROUTE_KEY,
        )
        .withColumn("displaced_on", F.min("loaded_on").over(higher_ranked_window))
        .filter("displaced_on IS NULL OR loaded_on < displaced_on")
    )


def metrics_by_load_date(raw: DataFrame) -> DataFrame:
    """Return each flight month's flight count and on-time rate as of every load date that changed them.

    Equivalent to rebuilding the marts as of each day, but in a single pass: a version's counts are added on its load
    date and subtracted on the date it is superseded.
    """
    sign = F.when(F.col("event") == "loaded_on", 1).otherwise(-1)
    running_window = Window.partitionBy("flight_month").orderBy("changed_on")
    return (
        with_delay_flags(_build_version_history(raw))
        .unpivot(
            [flight_month(), is_on_time().alias("on_time")],
            ["loaded_on", "displaced_on"],
            "event",
            "changed_on",
        )
        .filter(F.isnotnull("changed_on"))
        .groupBy("flight_month", "changed_on")
        .agg(
            F.sum(sign).alias("added_flights"),
            F.sum(sign * F.col("on_time").cast("int")).alias("added_on_time"),
        )
        .filter("added_flights <> 0 OR added_on_time <> 0")
        .withColumn("total_flights", F.sum("added_flights").over(running_window))
        .withColumn("on_time_flights", F.sum("added_on_time").over(running_window))
        .select(
            "flight_month",
            "changed_on",
            "added_flights",
            "total_flights",
            on_time_pct(),
        )
        .withColumn(
            "revision_points",
            F.col("on_time_pct") - F.lag("on_time_pct").over(running_window),
        )
    )
