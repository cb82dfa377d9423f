"""Rounding, percentages and weighted means."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, as_column


def round_half_away_from_zero(value: Column, decimals: int) -> Column:
    """Scale `value` by a power of ten, round with ties away from zero, and scale back.

    Spark's `round(x, n)` uses the double's shortest decimal representation, so it rounds 1.005 up even though the
    double is below the midpoint. Scaling first matches engines that round the binary value.
    """
    scale = 10**decimals
    return F.round(value * scale) / scale


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [`lower`, `upper`]. The value must not be null."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0. Dividing first affects how some ties round."""
    return F.try_divide(part, total) * 100


def percent_of_group(count_col: str, *keys: str) -> Column:
    """Return `count_col` as a percentage of its total over rows with the same `keys`. Intended for aggregated rows."""
    return percent(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))


def weighted_mean(
    value: ColumnOrName, weight: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Return the weighted mean of `value`, as an aggregate or `over` a window; null if the weights sum to 0."""
    total = F.sum(as_column(value) * as_column(weight))
    weight_sum = F.sum(weight)
    return (
        F.try_divide(total, weight_sum)
        if over is None
        else F.try_divide(total.over(over), weight_sum.over(over))
    )
