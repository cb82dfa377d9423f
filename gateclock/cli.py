"""Load flight files into a warehouse, build and test its marts, and run single queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gateclock.catalog import discover_queries
from gateclock.functions.periods import Period, resolve_period
from gateclock.operators.facts import build_flight_facts
from gateclock.operators.staging import stage_flights
from gateclock.plans import building, housekeeping, loading, monthly, reporting
from gateclock.plans.views import register_views
from gateclock.plans.warehouse import Catalog, Warehouse
from gateclock.quality import gates
from gateclock.quality.checks import run_label_tests
from gateclock.runtime import build_session
from gateclock.sources import downloads, folders
from gateclock.sources.archives import ARCHIVES
from gateclock.sources.deliveries import MIN_DATA_LINES
from gateclock.sources.lake import Lake

log = logging.getLogger(__name__)

_BUILD_MODES = {
    "full": building.build_marts,
    "incremental": building.refresh_marts,
    "gated": building.publish_tested_marts,
    "ungated": partial(building.build_marts, gated=False),
}


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.base, Catalog() if args.catalog else None
    )


def _check_build_result(result: monthly.RunResult) -> None:
    result.periods.orderBy("period_year", "period_month").show(result.periods.count())
    gates.require_tests_passed(result.findings)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the archives of a range of months, by default of last month."""
    first = args.first or resolve_period()
    months = downloads.fetch_archives(
        spark, args.url, first, args.last or first, args.folder
    )
    gates.require_files_present(months)


def _monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one month's archives, then rebuild and test the marts."""
    warehouse = _warehouse(spark, args)
    archives = folders.read_archive_folder(spark, args.folder)
    month = (args.year, args.month, args.anchor)
    _check_build_result(
        monthly.run_month(warehouse, archives, *month, args.min_lines, args.incremental)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archives of a range of months, then rebuild and test the marts."""
    warehouse = _warehouse(spark, args)
    archives = folders.read_archive_folder(spark, args.folder)
    _check_build_result(
        monthly.backfill(
            warehouse, archives, args.first, args.last, args.min_lines, args.incremental
        )
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every archive that is not loaded yet. Safe to stop and start again."""
    warehouse = _warehouse(spark, args)
    archives = folders.read_archive_folder(spark, args.folder)
    loading.load_history(
        warehouse, archives, args.steps, args.stop_after, args.min_lines
    )
    warehouse.file_audit(ARCHIVES).groupBy("status").count().show()


def _extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every CSV file that is not loaded yet."""
    extracts = folders.read_extract_folder(spark, args.folder)
    audit = loading.load_new_extracts(
        _warehouse(spark, args), extracts, "manual", args.min_lines
    )
    audit.groupBy("status").count().show()


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a new warehouse's raw table from the files in a lake."""
    loading.restore_from_lake(_warehouse(spark, args), Lake(spark, args.lake)).groupBy(
        "status"
    ).count().show()


def _lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the lookups from carriers.csv and airports.csv."""
    loading.replace_lookups(
        _warehouse(spark, args), folders.read_lookup_folder(spark, args.folder)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the marts in full or where new loads touch them, or put all builds behind the data tests, or end that."""
    _BUILD_MODES[args.mode](_warehouse(spark, args))


def _test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data tests on the staged flights and the published marts."""
    warehouse = _warehouse(spark, args)
    raw = building.filter_published_rows(warehouse)
    marts = building.read_published_marts(warehouse)
    findings = building.check_marts(raw, marts)
    findings.show(truncate=False)
    gates.require_tests_passed(findings)
    if args.labels:
        gates.require_accepted_values(
            run_label_tests(build_flight_facts(stage_flights(raw)), marts.airport)
        )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the marts up to date and store the tables of all report pages."""
    reporting.refresh_reports(
        _warehouse(spark, args), carriers=args.carriers, states=args.states
    ).show(truncate=False)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw the raw rows of some runs into a holding table, and repair the marts."""
    housekeeping.roll_back(_warehouse(spark, args), args.run_ids)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded and abandoned batches, which are safe to delete."""
    for folder in housekeeping.find_expired_folders(_warehouse(spark, args)):
        print(folder)


def _show_or_save(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.rows, truncate=40)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over views of the warehouse's raw, staged and enriched flights, marts and audits."""
    register_views(_warehouse(spark, args))
    _show_or_save(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a folder of input tables."""
    query = discover_queries()[args.name]
    stores_tables = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": args.output_dir} if stores_tables else {}
    _show_or_save(query(spark, args.data_dir, **options), args)


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    """The options for a warehouse, a folder of files, a rebuild and a result, which several commands take."""
    warehouse, files, rebuild, result = groups = [
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    ]
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="folder on shared storage that the jobs write to",
    )
    warehouse.add_argument(
        "--base", help="folder of input tables that the warehouse starts from"
    )
    warehouse.add_argument(
        "--catalog",
        action="store_true",
        help="keep the views in staging and marts current",
    )
    files.add_argument(
        "folder",
        help="folder of files whose names end in _YEAR_MONTH and the extension",
    )
    files.add_argument(
        "--min-lines",
        type=int,
        default=MIN_DATA_LINES,
        help="fewest data lines of a valid file",
    )
    rebuild.add_argument(
        "--incremental",
        action="store_true",
        help="rebuild only the months that new loads touch",
    )
    result.add_argument("--rows", type=int, default=20, help="number of rows to show")
    result.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    result.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="format to save in",
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gateclock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse, files, rebuild, result = _build_parent_parsers()

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        options.set_defaults(command=command)
        return options

    fetch = add(_fetch)
    fetch.add_argument(
        "url", help="address of a month's archive, with the fields {year} and {month}"
    )
    fetch.add_argument(
        "folder", help="folder on shared storage to save the archives in"
    )
    fetch.add_argument("--first", type=Period.parse, metavar="YYYY-MM")
    fetch.add_argument("--last", type=Period.parse, metavar="YYYY-MM")

    one_month = add(_monthly, warehouse, files, rebuild)
    one_month.add_argument("--year", type=int)
    one_month.add_argument("--month", type=int, choices=range(1, 13), metavar="MONTH")
    one_month.add_argument(
        "--anchor",
        type=date.fromisoformat,
        help="without year and month, load the month before",
    )

    backfill = add(_backfill, warehouse, files, rebuild)
    backfill.add_argument(
        "--first", type=Period.parse, required=True, metavar="YYYY-MM"
    )
    backfill.add_argument("--last", type=Period.parse, required=True, metavar="YYYY-MM")

    history = add(_history, warehouse, files)
    history.add_argument(
        "--steps",
        type=int,
        default=1,
        help="number of commits to divide the pending archives into",
    )
    history.add_argument("--stop-after", type=int, help="end after this many commits")

    add(_extracts, warehouse, files)
    add(_restore, warehouse).add_argument(
        "lake", help="the lake folder of another warehouse"
    )
    add(_lookups, warehouse).add_argument(
        "folder", help="folder that holds the two files"
    )
    add(_build, warehouse).add_argument("--mode", choices=_BUILD_MODES, default="full")
    add(_test, warehouse).add_argument(
        "--labels", action="store_true", help="also check the values of label columns"
    )
    add(_rollback, warehouse).add_argument(
        "run_ids", type=int, nargs="+", metavar="RUN_ID"
    )
    add(_expired, warehouse)
    add(_sql, warehouse, result).add_argument("statement")

    reports = add(_reports, warehouse)
    reports.add_argument(
        "--carriers",
        nargs="+",
        default=(),
        metavar="CODE",
        help="narrow the pages to these carriers",
    )
    reports.add_argument(
        "--states",
        nargs="+",
        default=(),
        metavar="CODE",
        help="narrow them to these origin states",
    )

    query = add(_query, result)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="folder of input tables")
    query.add_argument(
        "--output-dir",
        help="where a query that stores tables keeps them and its progress",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if data is missing or fails a check, so a scheduler can retry or alert."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gateclock").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (gates.DataCheckError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
