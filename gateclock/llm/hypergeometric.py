"""Random tables with given row and column sums, drawn by built-in functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.llm.rows import deterministic_uniform

# After this many halvings of the rows, the parts are dealt out again so that more tasks share the drawing.
_HALVINGS_PER_STAGE = 5

# The width of a hat over any hypergeometric histogram is this multiple of its deviation, plus this margin.
HAT_SCALE = 2 * math.sqrt(2 / math.e)
HAT_MARGIN = 3 - 2 * math.sqrt(3 / math.e)
# Over a fifth of all attempts succeed, so this many fail together less often than once in 10**19 draws.
_MAX_ATTEMPTS = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a `value` that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _array_sum(numbers: Column, number_type: str = "bigint") -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast(number_type), lambda total, number: total + number
    )


def _bisection_steps(length: int) -> list[int]:
    """The powers of two by which a range of that length is halved down to single places."""
    return [2**power for power in reversed(range((length - 1).bit_length()))]


def _stirling_error(x: Column) -> Column:
    """What Stirling's formula lacks of log Gamma(x), for whole x: exactly while factorials fit, else by its series."""
    exact = (
        F.log(F.factorial(x - 1)) - (x - 0.5) * F.log(x) + x - math.log(2 * math.pi) / 2
    )
    return F.when(x <= 21, exact).otherwise((1 / 12 - 1 / 360 / x / x) / x)


def _log_gamma_ratio(x: Column, y: Column) -> Column:
    """log(Gamma(x) / Gamma(y)), in a form that keeps its digits when both are in the billions."""
    return (
        (y - 0.5) * F.log1p((x - y) / y)
        + (x - y) * (F.log(x) - 1)
        + _stirling_error(x)
        - _stirling_error(y)
    )


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """How many of `draws` balls taken without replacement are good ones.

    The ratio of two uniforms proposes outcomes, which are accepted by their exact probability (Stadlober, 1990). That
    takes a few attempts, however many balls there are.
    """
    low = F.greatest(F.lit(0), draws - bad)
    high = F.least(good, draws)
    total = good + bad
    mean = good / total * draws
    mode = F.floor((good + 1) / (total + 2) * (draws + 1))
    width = (
        HAT_SCALE * F.sqrt(mean * bad / total * (total - draws) / (total - 1) + 0.5)
        + HAT_MARGIN
    )

    def gamma_arguments(outcome: Column) -> Column:
        return F.array(
            outcome + 1,
            good - outcome + 1,
            draws - outcome + 1,
            bad - draws + outcome + 1,
        )

    def attempt(found: Column, number: Column) -> Column:
        height = deterministic_uniform(seed, number)
        offset = deterministic_uniform(seed, -number) - 0.5

        def if_accepted(outcome: Column) -> Column:
            ratios = _let(
                mode,
                lambda mode: F.zip_with(
                    *map(gamma_arguments, (mode, outcome)), _log_gamma_ratio
                ),
            )
            return F.when(
                outcome.between(low, high),
                F.when(2 * F.log(height) <= _array_sum(ratios, "double"), outcome),
            )

        return F.coalesce(
            found, _let(F.floor(mean + 0.5 + width * offset / height), if_accepted)
        )

    drawn = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)), F.lit(None).cast("bigint"), attempt
    )
    return F.when(low == high, low).otherwise(F.coalesce(drawn, mode))


def multivariate_hypergeometric(
    counts: Column, colours: int, draws: Column, seed: Column
) -> Column:
    """How many of `draws` balls have each of the `colours`, given their `counts`. The colours are halved repeatedly."""

    def halve(ranges: Column, half: Column) -> Column:
        def split(drawn: Column, index: Column) -> Column:
            good, bad = (
                _array_sum(F.slice(counts, (2 * index + side) * half + 1, half))
                for side in (0, 1)
            )
            urn = F.array(good, bad, F.xxhash64(seed, half, index))
            first = _let(urn, lambda urn: hypergeometric(urn[0], urn[1], drawn, urn[2]))
            return _let(first, lambda first: F.array(first, drawn - first))

        return F.flatten(F.transform(ranges, split))

    return F.slice(
        F.aggregate(
            F.lit(_bisection_steps(colours)).cast("array<int>"), F.array(draws), halve
        ),
        1,
        colours,
    )


def sample_contingency_table(
    margins: DataFrame, rows: int, columns: int, seed: int
) -> DataFrame:
    """Each `row` number with its `cells`, for one record of the arrays `row_sums` and `column_sums`.

    The table is distributed like the counts of items that go from each row to each column under a uniform permutation.
    The upper half of the rows draws its share of every column, the lower half gets the rest, and both halves go on.
    """
    parts = margins.select(
        F.lit(0).alias("row"), "row_sums", F.col("column_sums").alias("cells")
    )
    row, half = F.col("row"), F.col("half")
    upper = F.slice("row_sums", 1, half)
    lower = F.slice("row_sums", half + 1, half)
    drawn = multivariate_hypergeometric(
        F.col("cells"), columns, _array_sum(upper), F.xxhash64(F.lit(seed), row, half)
    )
    rest = F.zip_with("cells", "drawn", lambda whole, taken: whole - taken)
    halves = F.array(
        F.struct(row, upper.alias("row_sums"), F.col("drawn").alias("cells")),
        F.struct(
            (row + half).alias("row"), lower.alias("row_sums"), rest.alias("cells")
        ),
    )
    for step, size in enumerate(_bisection_steps(rows)):
        if step and step % _HALVINGS_PER_STAGE == 0:
            parts = parts.repartition(
                min(2**step, margins.sparkSession.sparkContext.defaultParallelism)
            )
        parts = parts.withColumn("half", F.lit(size)).withColumn("drawn", drawn)
        parts = parts.select(F.inline(halves)).filter(row < rows)
    return parts.select("row", "cells")
