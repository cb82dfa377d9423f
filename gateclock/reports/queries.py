"""Entry points for individual reports, each computed directly from a directory of input tables.

Reports on the executive, airline and airport pages accept the `carriers` and origin `states` slicers, and cover all
flights by default. To write all report pages from a single build of the marts, use `gateclock.plans.reporting`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.functions.periods import FIRST_PERIOD, LAST_PERIOD, Period
from gateclock.functions.text import trimmed
from gateclock.operators import marts
from gateclock.operators.facts import build_flight_facts
from gateclock.operators.inputs import read_facts, read_flights
from gateclock.operators.staging import (
    DEPARTURE_COLUMNS,
    OUTCOME_COLUMNS,
    OUTCOME_AND_CAUSE_COLUMNS,
    stage_flights,
)
from gateclock.reports import airlines, headline, monitoring, network, trends
from gateclock.reports.headline import apply_slicers
from gateclock.schemas import AIRPORTS, CARRIERS, LOAD_RUNS, RAW_FLIGHTS
from gateclock.sources.tables import read_table

Codes = Collection[str]


def _build_airline_mart(facts: DataFrame, data_dir: str) -> DataFrame:
    return marts.build_airline_mart(
        facts, read_table(facts.sparkSession, data_dir, CARRIERS)
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return the overall flight count, on-time rate, mean delay and cancellation rate."""
    return headline.compute_kpis(
        apply_slicers(read_facts(spark, data_dir), carriers, states)
    )


def slice_carrier_state(
    spark: SparkSession,
    data_dir: str,
    carriers: Codes = ("QV", "NA", "7E"),
    states: Codes = ("PL", "WE", "OS"),
) -> DataFrame:
    """Return the monthly headline KPIs for the selected carriers and origin states."""
    return headline.compute_kpis(
        apply_slicers(read_facts(spark, data_dir), carriers, states), "flight_month"
    )


def slicer_kpi_totals(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return the headline KPIs for each combination of carrier and state, with subtotals."""
    return headline.compute_kpis_by_slicer(
        apply_slicers(read_facts(spark, data_dir), carriers, states)
    )


def cause_share(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return each cause's delay minutes and share across all months.

    The minutes come from the cause mart, so they cover delayed flights only.
    """
    facts = apply_slicers(
        read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS), carriers, states
    )
    return headline.cause_shares(marts.build_cause_mart(facts))


def on_time_trend(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
    carriers: Codes = (),
    states: Codes = (),
) -> DataFrame:
    """Return each carrier's monthly on-time rate for a range of months. The date filter is pushed down to the scan."""
    day = F.col("flight_date")
    facts = read_facts(spark, data_dir).filter(
        (day >= first.first_day()) & (day < last.plus(1).first_day())
    )
    return airlines.monthly_trend(
        _build_airline_mart(apply_slicers(facts, carriers, states), data_dir),
        first,
        last,
    )


def carrier_ranking(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Rank carriers by on-time rate across all months.

    Ties share a rank. There is no minimum volume, and flights without a carrier code are excluded.
    """
    facts = apply_slicers(read_facts(spark, data_dir), carriers, states)
    return airlines.rank_carriers(facts, read_table(spark, data_dir, CARRIERS))


def carrier_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's on-time rate with that of its competitors at the same origins in the same months."""
    return airlines.compare_with_competitors(
        read_facts(spark, data_dir), read_table(spark, data_dir, CARRIERS)
    )


def carrier_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: Period | None = None,
    carriers: Codes = (),
    states: Codes = (),
) -> DataFrame:
    """Return each carrier's metrics for its latest month, with the month-over-month change in on-time rate."""
    return airlines.scorecard(
        _build_airline_mart(
            apply_slicers(read_facts(spark, data_dir), carriers, states), data_dir
        ),
        as_of,
    )


def delay_minutes_by_carrier_cause(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return delay minutes by carrier and cause in long format."""
    facts = apply_slicers(
        read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS), carriers, states
    )
    return airlines.minutes_by_cause(_build_airline_mart(facts, data_dir))


def carrier_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's worst on-time month with its overall rate."""
    return airlines.worst_months(
        read_facts(spark, data_dir), read_table(spark, data_dir, CARRIERS)
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's monthly cancellations by reason."""
    return airlines.cancellations_by_reason(
        read_flights(spark, data_dir, ["is_cancelled", "cancellation_code"])
    )


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier group's monthly distribution of flights across the six delay categories."""
    return airlines.category_mix(
        read_flights(spark, data_dir, OUTCOME_COLUMNS),
        read_table(spark, data_dir, CARRIERS),
    )


def airport_map_points(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return the coordinates and delay rate of each geocoded airport. Other origins are dropped before the shuffle."""
    airports = read_table(spark, data_dir, AIRPORTS)
    raw = network.filter_geocoded_origins(
        read_table(spark, data_dir, RAW_FLIGHTS), trimmed("origin"), airports
    )
    return network.map_points(
        apply_slicers(
            build_flight_facts(stage_flights(raw, DEPARTURE_COLUMNS)), carriers, states
        ),
        airports,
    )


def worst_airports(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    carriers: Codes = (),
    states: Codes = (),
) -> DataFrame:
    """Return the `k` airports with the highest departure delay rate.

    There is no minimum volume, so interpret the rate alongside the departure count.
    """
    facts = apply_slicers(
        read_facts(spark, data_dir, DEPARTURE_COLUMNS), carriers, states
    )
    return network.most_delayed_origins(facts, read_table(spark, data_dir, AIRPORTS), k)


def airport_summary(
    spark: SparkSession, data_dir: str, carriers: Codes = (), states: Codes = ()
) -> DataFrame:
    """Return each airport's departure metrics and dominant delay cause across all months."""
    facts = apply_slicers(
        read_facts(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS), carriers, states
    )
    return network.origin_summary(facts, read_table(spark, data_dir, AIRPORTS))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, carrier count and on-time performance per route, with origin and destination coordinates."""
    flights = read_flights(spark, data_dir, [*OUTCOME_COLUMNS, "arr_delay_min"])
    return network.route_summary(flights, read_table(spark, data_dir, AIRPORTS))


def volume_change_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in volume and on-time rate for each month."""
    return trends.year_over_year(read_facts(spark, data_dir))


def yearly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and on-time rate per year, ranked by on-time rate."""
    return trends.rank_years(read_facts(spark, data_dir))


def consistent_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the carriers in any year's top `k` by on-time rate and the airports in its top `k` by mean delay."""
    return trends.count_years_in_top_k(read_facts(spark, data_dir), k)


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate and the late-aircraft share of delay minutes by scheduled departure hour."""
    return trends.hourly_delay_propagation(
        read_flights(spark, data_dir, OUTCOME_AND_CAUSE_COLUMNS)
    )


def data_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months loaded, flight count, on-time rate and latest month."""
    return monitoring.coverage_kpis(read_facts(spark, data_dir))


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows loaded for each month, showing reloads and late-arriving rows."""
    return monitoring.rows_per_period(
        monitoring.load_totals(read_table(spark, data_dir, RAW_FLIGHTS))
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load runs with their status, duration and row count, ranked newest first."""
    runs = read_table(spark, data_dir, LOAD_RUNS)
    raw = read_table(spark, data_dir, RAW_FLIGHTS)
    return monitoring.rank_runs_newest_first(runs, monitoring.load_totals(raw))


def period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's target period, with the raw table's row count and flight date range for that period.

    `period_source` is `conf` if the run's config sets both year and month, `invalid` if it sets both but either is not
    a valid integer, and `anchor` if the period was derived from the run's schedule instead.
    """
    runs = read_table(spark, data_dir, LOAD_RUNS)
    raw = read_table(spark, data_dir, RAW_FLIGHTS)
    return monitoring.count_rows_per_run_period(runs, raw)
