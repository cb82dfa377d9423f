"""Download the monthly archives from their publisher on the executors."""

from collections.abc import Iterator
from http import HTTPStatus
from shutil import copyfileobj
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from gateclock.functions.periods import Period, period_range
from gateclock.runtime import checkpoint_rows
from gateclock.sources.files import Columns, make_folder, map_files, new_file

TIMEOUT_SECONDS = 180


def _download(url: str, location: str) -> bool:
    """Download `url` to `location` and return whether it was found. Other errors fail the task, which Spark retries."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response, new_file(
            location
        ) as sink:
            copyfileobj(response, sink)
        return True
    except URLError as error:
        not_found = isinstance(error, HTTPError) and error.code == HTTPStatus.NOT_FOUND
        if not_found or isinstance(error.reason, FileNotFoundError):
            return False
        raise


def fetch_archives(
    spark: SparkSession,
    url_template: str,
    start_period: Period,
    end_period: Period,
    folder: str,
    max_connections: int = 4,
) -> DataFrame:
    """Download each month's archive to `folder` as `flights_YEAR_MONTH.zip` and return an `is_present` flag per month.

    `url_template` has `{year}` and `{month}` placeholders. At most `max_connections` downloads run concurrently.
    """
    folder = make_folder(spark, folder)

    def fetch_month(period: Columns) -> Iterator[Columns]:
        year = period["period_year"]
        month = period["period_month"]
        url = url_template.format(year=year, month=month)
        yield period | {
            "is_present": _download(url, f"{folder}/flights_{year}_{month}.zip")
        }

    months_df = period_range(spark, start_period, end_period).repartition(
        max_connections
    )
    return checkpoint_rows(
        map_files(
            months_df,
            fetch_month,
            "period_year int, period_month int, is_present boolean",
        )
    )
