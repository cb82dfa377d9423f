"""Test persisted marts: full builds, incremental refreshes, the quality gate and downstream report tables."""

from datetime import date, datetime

import pytest

from gateclock.functions.periods import Period
from gateclock.plans import building, loading, queries, reporting
from gateclock.plans.warehouse import Warehouse
from gateclock.quality.gates import DataCheckError
from gateclock.reports import queries as reports
from tests.builders import NOON, make_flight, make_dataframe, write_tables
from tests.comparing import assert_same_rows, defined_rows, collect_dicts, without


def assert_matches_full_build(warehouse):
    marts = building.read_published_marts(warehouse)
    stored = {
        "airline_performance": marts.airline,
        "airport_delays": marts.airport,
        "delay_causes": marts.cause,
    }
    for name, df in stored.items():
        assert_same_rows(
            df, without(defined_rows(name, warehouse.base_dir), "sort_rank")
        )


def test_build_replaces_previous_build(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    with pytest.raises(FileNotFoundError):
        building.read_published_marts(warehouse)
    building.build_marts(warehouse, warehouse.raw_flights().filter("run_id = 1"))
    building.build_marts(warehouse)
    assert_matches_full_build(warehouse)


def test_refresh_rebuilds_only_affected_months_and_matches_full_build(spark, tmp_path):
    second_run = {"run_id": 2, "loaded_at": datetime(2025, 2, 1)}
    rows = [
        *(
            make_flight(flightdate=date(2023, month, 1), depdelay=40.0)
            for month in (1, 2, 3)
        ),
        # This correction leaves January with no delayed flights, which changes February's month-over-month metric.
        make_flight(flightdate=date(2023, 1, 1), depdelay=0.0, **second_run),
        make_flight(flightdate=date(2023, 3, 2), diverted=1.0, **second_run),
        make_flight(flightdate=None, **second_run),
    ]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "tables", raw_flights=rows),
    )
    building.build_marts(warehouse, warehouse.raw_flights().filter("run_id = 1"))
    assert building.refresh_marts(warehouse) == {Period(2023, 1), None}
    assert_matches_full_build(warehouse)

    builds = warehouse.store("marts").committed()
    assert building.refresh_marts(warehouse) == set()
    assert warehouse.store("marts").committed() == builds


def test_initial_refresh_runs_full_build(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    building.refresh_marts(warehouse)
    assert_matches_full_build(warehouse)


def test_quality_gate_quarantines_flights_and_keeps_previous_marts_on_failure(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_flight(),
        make_flight(flightdate=None, dest=None),
        make_flight(flightdate=None, dest=None),
        make_flight(origin=""),
    ]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "tables", raw_flights=rows),
    )
    marts, quarantined_df = building.publish_tested_marts(warehouse)
    assert [row.failed_columns for row in quarantined_df.collect()] == [
        ["flight_date", "dest_airport_code"]
    ]
    assert [row.total_flights for row in marts.airline.collect()] == [2]

    monkeypatch.setattr(building, "complete_rows", lambda raw_df: raw_df)
    with pytest.raises(DataCheckError, match="airline_performance.flight_month"):
        building.publish_tested_marts(warehouse)
    assert_same_rows(building.read_published_marts(warehouse).airline, marts.airline)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_stored_report_tables_match_standalone_queries(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    manifest = collect_dicts(queries.report_refresh(spark, data_dir, str(tmp_path)))
    assert len({entry["page"] for entry in manifest}) == 4
    stored = reporting.read_stored_reports(Warehouse(spark, str(tmp_path)))
    for entry in manifest:
        expected = defined_rows(entry["table_name"], data_dir)
        assert entry["row_count"] == len(expected)
        assert_same_rows(stored[entry["table_name"]], expected)


def reload_carriers(warehouse, *names):
    text = "\n".join(["carrier_code,carrier_name", *(f"QV,{name}" for name in names)])
    lookup_file = {
        "edition_id": 1,
        "file_name": "carriers.csv",
        "saved_at": NOON,
        "csv_text": text,
    }
    loading.replace_lookups(
        warehouse, make_dataframe(warehouse.spark, "lookup_files", [lookup_file])
    )


def append(warehouse, *rows):
    loading.append_rows(warehouse, make_dataframe(warehouse.spark, "raw_flights", rows))


def published(warehouse, *columns):
    return sorted(
        map(
            tuple,
            building.read_published_marts(warehouse).airline.select(*columns).collect(),
        ),
        key=str,
    )


def test_quality_gate_persists_across_reports_refreshes_and_builds_until_disabled(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    append(warehouse, make_flight(), make_flight(flightdate=None))
    building.publish_tested_marts(warehouse)
    reporting.refresh_reports(warehouse)
    assert len(warehouse.store("marts").committed()) == 1
    assert (
        reporting.read_stored_reports(warehouse)["executive_kpis"].first().total_flights
        == 1
    )

    july = {
        "flightdate": date(2023, 7, 1),
        "run_id": 2,
        "loaded_at": datetime(2025, 1, 1),
    }
    append(warehouse, make_flight(**july), make_flight(reporting_airline=None, **july))
    for build in (building.refresh_marts, building.build_marts):
        build(warehouse)
        assert published(warehouse, "flight_month", "carrier_code") == [
            (date(2023, m, 1), "QV") for m in (6, 7)
        ]
        assert (
            building.get_published_build(warehouse)
            .read(building.QUARANTINED_FLIGHTS)
            .count()
            == 2
        )
    assert all(
        result.passed for result in building.check_published(warehouse).collect()
    )

    building.build_marts(warehouse, gated=False)
    assert len(published(warehouse, "flight_month")) == 4


def test_refresh_applies_reloaded_lookup_to_all_months_and_rejects_duplicate_codes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    reload_carriers(warehouse, "Old")
    append(warehouse, make_flight())
    building.build_marts(warehouse)
    append(
        warehouse,
        make_flight(
            flightdate=date(2023, 7, 1), run_id=2, loaded_at=datetime(2025, 1, 1)
        ),
    )
    for name, affected_months in (("New", {Period(2023, 7)}), ("Newer", set())):
        reload_carriers(warehouse, name)
        assert building.refresh_marts(warehouse) == affected_months
        assert published(warehouse, "carrier_name", "total_flights") == [(name, 1)] * 2

    reload_carriers(warehouse, "Once", "Twice")
    for build in (
        building.refresh_marts,
        building.build_marts,
        building.publish_tested_marts,
    ):
        with pytest.raises(DataCheckError, match='"QV" in carriers'):
            build(warehouse)
    assert published(warehouse, "carrier_name", "total_flights") == [("Newer", 1)] * 2


def test_refresh_includes_late_arriving_rows_with_old_timestamps(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    append(warehouse, make_flight())
    building.build_marts(warehouse)
    append(warehouse, make_flight(dest="CCC", run_id=2, loaded_at=datetime(2000, 1, 1)))
    building.refresh_marts(warehouse)
    assert published(warehouse, "total_flights") == [(2,)]


def test_stored_report_tables_can_be_filtered(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    filters = {"carriers": ["QV", "NA"], "states": ["WE"]}
    reporting.refresh_reports(warehouse, **filters)
    stored = reporting.read_stored_reports(warehouse)
    for name in stored.keys() - {"data_quality_kpis", "rows_per_month", "run_history"}:
        assert_same_rows(
            stored[name], getattr(reports, name)(spark, awkward_dir, **filters)
        )
    assert_same_rows(
        stored["data_quality_kpis"], defined_rows("data_quality_kpis", awkward_dir)
    )
