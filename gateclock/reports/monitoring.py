"""Load monitoring reports: data coverage, run history and each run's target period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import any_null, first_match, sums
from gateclock.functions.periods import is_reported_late
from gateclock.operators.facts import pooled_on_time_pct, roll_up
from gateclock.schemas import PERIOD_COLUMNS


def coverage_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with the month count, flight count, on-time rate and latest flight month."""
    return roll_up(facts, "flight_month").agg(
        F.count("flight_month").alias("months_loaded"),
        F.zeroifnull(F.sum("total_flights")).alias("total_rows"),
        pooled_on_time_pct().alias("on_time_pct"),
        F.max("flight_month").alias("last_updated"),
    )


def load_totals(raw: DataFrame) -> DataFrame:
    """Count total, late-arriving and undated raw rows per load and period."""
    return raw.groupBy("run_id", "loaded_at", *PERIOD_COLUMNS).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_reported_late()).alias("late_rows"),
        F.count_if(F.isnull("flightdate")).alias("undated_rows"),
    )


def rows_per_period(loads: DataFrame) -> DataFrame:
    """Aggregate `load_totals` output by period into counts of loads and of total, late-arriving and undated rows."""
    return loads.groupBy(*PERIOD_COLUMNS).agg(
        *sums("raw_rows"),
        F.count_distinct("run_id").alias("loads"),
        *sums("late_rows", "undated_rows"),
    )


def rank_runs_newest_first(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Rank runs newest first, with each run's duration and its appended row count from `load_totals`.

    The ranking window processes only one row per run.
    """
    recency_window = Window.orderBy(F.desc("started_at"), F.desc("run_id"))
    return runs.join(
        loads.groupBy("run_id").agg(*sums("raw_rows")), "run_id", "left"
    ).select(
        "run_id",
        "run_type",
        "run_status",
        "failed_task",
        "started_at",
        (F.col("ended_at") - F.col("started_at"))
        .cast("bigint")
        .alias("duration_seconds"),
        F.zeroifnull("raw_rows").alias("rows_loaded"),
        F.row_number().over(recency_window).cast("bigint").alias("sort_rank"),
    )


def _parse_json(text: Column, schema: str) -> Column:
    return F.from_json(
        text, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )


def _is_single_json_object(conf: Column) -> Column:
    """Check whether the entire string is a single JSON object. The result is never null.

    The JSON parser ignores anything after the first value. To detect trailing content, wrap the string in an array
    with a sentinel that must parse as the second element. The sentinel is the string's own hash, so the input cannot
    contain it.
    """
    sentinel = F.sha2(conf, 256)
    entries = _parse_json(F.format_string('[%s,"%s"]', conf, sentinel), "array<string>")
    return F.equal_null(
        conf.rlike(r"\A\s*\{")
        & (F.size(entries) == 2)
        & (F.get(entries, 1) == sentinel),
        F.lit(True),
    )


def _extract_json_int(conf: Column, key: str) -> Column:
    """Extract `key` as an int if it is a JSON integer or digit string of up to nine digits, otherwise return null."""
    text, integer = (
        _parse_json(conf, f"{key} {data_type}")[key]
        for data_type in ("string", "bigint")
    )
    is_valid_int = text.rlike(r"\A[0-9]{1,9}\z") | (
        text.rlike(r"\A-[0-9]{1,9}\z") & integer.isNotNull()
    )
    return F.when(is_valid_int, text.try_cast("int"))


def resolve_run_periods(runs: DataFrame) -> DataFrame:
    """Resolve each run's period from `conf` if it sets year and month, else use the month before `interval_start`."""
    conf, keys = F.col("conf"), ["year", "month"]
    has_period = _is_single_json_object(conf) & (
        F.size(F.array_intersect(F.json_object_keys(conf), F.lit(keys))) == 2
    )
    source_conditions = {"anchor": ~has_period, "invalid": any_null(keys)}
    period_source = F.col("period_source")
    previous_month = F.add_months("interval_start", -1)

    def select_by_source(conf_column: str, anchor_value: Column) -> Column:
        return F.when(period_source == "conf", F.col(conf_column)).when(
            period_source == "anchor", anchor_value
        )

    return (
        runs.withColumns({key: _extract_json_int(conf, key) for key in keys})
        .withColumn("period_source", first_match(source_conditions, otherwise="conf"))
        .select(
            "run_id",
            "period_source",
            select_by_source("year", F.year(previous_month)).alias("period_year"),
            select_by_source("month", F.month(previous_month)).alias("period_month"),
        )
    )


def count_rows_per_run_period(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each run's period, with the count and flight date range of all raw rows stored for that period."""
    period_stats = raw.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("raw_rows"),
        F.min("flightdate").alias("first_flight_date"),
        F.max("flightdate").alias("last_flight_date"),
    )
    return (
        resolve_run_periods(runs)
        .join(period_stats, list(PERIOD_COLUMNS), "left")
        .select("run_id", "period_source", *period_stats.columns)
        .fillna(0, "raw_rows")
    )
