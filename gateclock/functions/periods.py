"""Calendar month helpers for resolving a run's period and building pushdown predicates."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, any_of, as_column


@dataclass(frozen=True, order=True)
class Period:
    """A calendar month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"A month lies between 1 and 12, not at {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in YYYY-MM format."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    @property
    def index(self) -> int:
        """The number of months since January of year 0."""
        return self.year * 12 + self.month - 1

    def plus(self, months: int) -> "Period":
        """Return this period offset by `months`, which may be negative."""
        year, month = divmod(self.index + months, 12)
        return Period(year, month + 1)

    def first_day(self) -> Column:
        """Return the first day of the month as a constant column."""
        return F.make_date(F.lit(self.year), F.lit(self.month), F.lit(1))


# A collection of months, where None represents rows with a null date.
Months = Collection[Period | None]

# Default period range for reports.
FIRST_PERIOD = Period(2019, 1)
LAST_PERIOD = Period(2025, 12)

# Above this many date ranges, the cost of evaluating them per row outweighs the benefit of predicate pushdown.
MAX_PUSHDOWN_RANGES = 50


def resolve_period(
    year: int | str | None = None,
    month: int | str | None = None,
    anchor: date | None = None,
) -> Period:
    """Return the period for `year` and `month` if both are set, else the month before `anchor` (default: today)."""
    if year is not None and month is not None:
        return Period(int(year), int(month))
    anchor = anchor or datetime.now(UTC)
    return Period(anchor.year, anchor.month).plus(-1)


def flight_month(date_col: ColumnOrName = "flight_date") -> Column:
    """Truncate the date to the first day of its month, aliased as `flight_month`."""
    return F.trunc(date_col, "month").alias("flight_month")


def _month_index(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def is_reported_late() -> Column:
    """Return true for late-arriving raw rows, whose flight date precedes their load period."""
    return (
        _month_index("flightdate")
        < F.col("period_year").cast("bigint") * 12 + F.col("period_month") - 1
    )


def period_from_name(file_name: ColumnOrName, extension: str) -> dict[str, Column]:
    """Extract the period columns from a file name ending in `_YEAR_MONTH.<extension>`; null for any other name."""
    suffix_pattern = rf"_([0-9]{{4}})_([0-9]{{1,2}})\.{extension}\z"
    return {
        "period_year": F.regexp_extract(file_name, suffix_pattern, 1).try_cast("int"),
        "period_month": F.regexp_extract(file_name, suffix_pattern, 2).try_cast("int"),
    }


def period_range(spark: SparkSession, first: Period, last: Period) -> DataFrame:
    """Return one row of `period_year` and `period_month` for each month from `first` to `last`, inclusive."""
    months = spark.range(first.index, last.index + 1, numPartitions=1)
    return months.selectExpr(
        "int(id DIV 12) AS period_year", "int(id % 12 + 1) AS period_month"
    )


def period_between(first: Period, last: Period) -> Column:
    """Return true for valid periods from `first` to `last`, inclusive. Supports partition and row group pruning."""
    year = F.col("period_year")
    month = F.col("period_month")
    from_first = (year > first.year) | ((year == first.year) & (month >= first.month))
    through_last = (year < last.year) | ((year == last.year) & (month <= last.month))
    return month.between(1, 12) & from_first & through_last


def _contiguous_ranges(months: list[Period]) -> Iterator[tuple[Period, Period]]:
    """Yield the first and last month of each contiguous range in a sorted list of months."""
    for _, group in groupby(
        enumerate(months), key=lambda item: item[1].index - item[0]
    ):
        consecutive_months = [month for _, month in group]
        yield consecutive_months[0], consecutive_months[-1]


def in_months(date_col: ColumnOrName, months: Months) -> Column:
    """Return true where `date_col` falls in one of `months`; never null.

    Consecutive months are merged into date ranges, which Parquet can check against its row group statistics.
    """
    date_col = as_column(date_col)
    sorted_months = sorted(set(months) - {None})
    ranges = list(_contiguous_ranges(sorted_months))
    if 0 < len(ranges) <= MAX_PUSHDOWN_RANGES:
        matches = any_of(
            (date_col >= first.first_day()) & (date_col < last.plus(1).first_day())
            for first, last in ranges
        )
    else:
        matches = _month_index(date_col).isin([month.index for month in sorted_months])
    return (
        date_col.isNull() | matches
        if None in months
        else date_col.isNotNull() & matches
    )


def collect_distinct_months(
    df: DataFrame, date_col: ColumnOrName
) -> set[Period | None]:
    """Collect the distinct months of `date_col`, with None for null dates. The driver gets only one row per month."""
    months = df.select(F.year(date_col), F.month(date_col)).distinct().collect()
    return {None if year is None else Period(year, month) for year, month in months}
