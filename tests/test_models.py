"""Test model accuracy on a holdout year and check for data leakage from that year."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from gateclock.models import queries
from gateclock.models.cause_clusters import SHARE_COLUMNS
from gateclock.schemas import CAUSE_COLUMNS, FLIGHT_KEY
from gateclock.sources.store import Store
from tests.builders import make_flight, write_tables
from tests.comparing import (
    assert_same_rows,
    defined_rows,
    group_rows,
    collect_dicts,
    without,
)

HOLDOUT_START_DATE = date(2025, 1, 1)


def read_quality_metrics(spark, model_dir):
    return Store(spark, str(model_dir)).read_latest(queries.QUALITY).first()


def held_out(data_dir, *columns):
    """Return the flight key and `columns` for non-cancelled holdout flights (2025 onward).

    Exclude rows where the departure delay or any of `columns` is null.
    """
    return [
        {column: row[column] for column in (*FLIGHT_KEY, *columns)}
        for row in defined_rows("flights", data_dir)
        if all(
            row[column] is not None
            for column in ("flight_date", "dep_delay_min", *columns)
        )
        and row["flight_date"] >= HOLDOUT_START_DATE
        and not row["is_cancelled"]
    ]


def test_delay_risk_meets_auc_and_calibration_thresholds(spark, large_dir, tmp_path):
    scores = (
        queries.delay_risk_model(spark, large_dir, str(tmp_path)).toArrow().to_pandas()
    )
    positive_count = scores.is_delayed.sum()
    negative_count = (~scores.is_delayed).sum()
    auc = (
        scores.delay_probability.rank()[scores.is_delayed].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.6
    assert scores.delay_probability.mean() == pytest.approx(
        scores.is_delayed.mean(), abs=0.03
    )
    metrics = read_quality_metrics(spark, tmp_path / "delay_risk")
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert metrics.brier_score == pytest.approx(
        ((scores.delay_probability - scores.is_delayed) ** 2).mean()
    )
    (model_path,) = tmp_path.glob("delay_risk/model/batch=*")
    assert len(PipelineModel.load(str(model_path)).stages) == 2


def test_arrival_delay_model_beats_departure_delay_baseline(
    spark, sample_dir, tmp_path
):
    scores = (
        queries.arrival_delay_model(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    prediction_columns = ("predicted_arr_delay_min", "dep_delay_min")
    mae, baseline_mae = (
        (scores[column] - scores.arr_delay_min).abs().mean()
        for column in prediction_columns
    )
    assert mae <= 0.92 * baseline_mae
    assert read_quality_metrics(spark, tmp_path / "arrival_delay") == pytest.approx(
        (len(scores), mae, baseline_mae)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_holdout_flight_is_scored_regardless_of_codes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    risk_scores = collect_dicts(queries.delay_risk_model(spark, data_dir))
    assert_same_rows(
        without(risk_scores, "delay_probability"), held_out(data_dir, "is_delayed")
    )
    assert all(0 <= row["delay_probability"] <= 1 for row in risk_scores)
    arrivals = collect_dicts(queries.arrival_delay_model(spark, data_dir))
    assert_same_rows(
        without(arrivals, "predicted_arr_delay_min"),
        held_out(data_dir, "dep_delay_min", "arr_delay_min"),
    )
    assert np.isfinite([row["predicted_arr_delay_min"] for row in arrivals]).all()


@pytest.mark.parametrize(
    ("model", "outcome", "columns"),
    [
        (queries.delay_risk_model, "depdelay", [*FLIGHT_KEY, "delay_probability"]),
        (
            queries.arrival_delay_model,
            "arrdelay",
            [*FLIGHT_KEY, "predicted_arr_delay_min"],
        ),
        (
            queries.on_time_forecast,
            "depdelay",
            ["flight_month", "forecast_on_time_pct", "baseline_on_time_pct"],
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, outcome, columns
):
    days = [
        date(year, month, day)
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
        for day in (1, 2, 3)
    ]
    rows = [
        make_flight(
            flightdate=day,
            depdelay=float(day.month * day.day),
            arrdelay=float(day.month),
        )
        for day in days
    ]
    perturbed_rows = [
        row | {outcome: 500.0} if row["flightdate"] >= HOLDOUT_START_DATE else row
        for row in rows
    ]
    predictions, perturbed_predictions = (
        collect_dicts(
            model(spark, write_tables(tmp_path / name, raw_flights=raw_rows)).select(
                columns
            )
        )
        for name, raw_rows in (("reported", rows), ("changed", perturbed_rows))
    )
    assert predictions
    assert_same_rows(predictions, perturbed_predictions)


def test_forecast_beats_carrier_average_baseline(spark, large_dir, tmp_path):
    forecast = (
        queries.on_time_forecast(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    mae, baseline_mae = (
        np.average(
            (forecast[column] - forecast.actual_on_time_pct).abs(),
            weights=forecast.actual_flights,
        )
        for column in ("forecast_on_time_pct", "baseline_on_time_pct")
    )
    assert mae <= 0.8 * baseline_mae
    metrics = read_quality_metrics(spark, tmp_path / "on_time_forecast")
    assert metrics == pytest.approx((forecast.actual_flights.sum(), mae, baseline_mae))


def test_forecast_covers_carriers_with_enough_history_and_includes_actuals(
    spark, data_dir
):
    def compute_on_time_pct(rows):
        return (
            100 * sum(row["is_on_time"] for row in rows) / len(rows) if rows else None
        )

    valid_rows = [
        row
        for row in defined_rows("flights", data_dir)
        if row["flight_date"] and row["carrier_code"] is not None
    ]
    expected = []
    for carrier, rows in group_rows(
        valid_rows, lambda row: row["carrier_code"]
    ).items():
        rows_by_month = group_rows(rows, lambda row: row["flight_month"])
        if sum(month < HOLDOUT_START_DATE for month in rows_by_month) >= 24:
            baseline = compute_on_time_pct(
                [row for row in rows if row["flight_date"] < HOLDOUT_START_DATE]
            )
            expected += [
                {
                    "carrier_code": carrier,
                    "flight_month": month,
                    "baseline_on_time_pct": baseline,
                    "actual_flights": len(rows_by_month.get(month, ())),
                    "actual_on_time_pct": compute_on_time_pct(rows_by_month.get(month)),
                }
                for month in (
                    date(2025, month_number, 1) for month_number in range(1, 13)
                )
            ]
    forecast = collect_dicts(queries.on_time_forecast(spark, data_dir))
    assert_same_rows(without(forecast, "forecast_on_time_pct"), expected)
    assert all(0 <= row["forecast_on_time_pct"] <= 100 for row in forecast)


def test_clusters_have_low_variance_and_profiles_are_stored(
    spark, sample_dir, tmp_path
):
    airports = (
        queries.airport_cause_clusters(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    shares = airports[list(SHARE_COLUMNS)]
    clusters = airports.groupby("cluster_id")[list(SHARE_COLUMNS)]
    assert set(airports.cluster_id) == {0, 1, 2, 3}
    within_sse, total_sse = (
        ((shares - mean) ** 2).sum().sum()
        for mean in (clusters.transform("mean"), shares.mean())
    )
    assert within_sse <= 0.6 * total_sse
    profiles_df = Store(spark, f"{tmp_path}/cause_clusters").read_latest(
        queries.CLUSTER_PROFILES
    )
    assert_same_rows(
        profiles_df,
        clusters.mean()
        .assign(airports=clusters.size())
        .reset_index()
        .to_dict("records"),
    )


def test_cause_shares_use_only_positive_delay_minutes(spark, awkward_dir, empty_dir):
    staged = pd.DataFrame(defined_rows("flights", awkward_dir))
    minutes = (
        staged[list(CAUSE_COLUMNS)]
        .clip(lower=0)
        .groupby(staged.origin_airport_code)
        .sum()
    )
    expected = (
        minutes.div(minutes.sum(axis=1), axis=0)
        .set_axis(SHARE_COLUMNS, axis=1)
        .reset_index()
        .to_dict("records")
    )
    assert_same_rows(
        queries.airport_cause_clusters(spark, awkward_dir).drop("cluster_id"), expected
    )
    assert queries.airport_cause_clusters(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("rare_mixes", [0, 3])
def test_identical_cause_shares_cluster_together_and_outliers_separately(
    spark, tmp_path, rare_mixes
):
    rows = [make_flight(origin=f"A{i}", carrierdelay=1.0 + i) for i in range(200)]
    rows += [
        make_flight(origin=f"B{i}", carrierdelay=10.0**i, nasdelay=1.0)
        for i in range(rare_mixes)
    ]
    airports_df = queries.airport_cause_clusters(
        spark, write_tables(tmp_path, raw_flights=rows)
    )
    cluster_sizes = sorted(
        size for _, size in airports_df.groupBy("cluster_id").count().collect()
    )
    assert cluster_sizes == [1] * rare_mixes + [200]
