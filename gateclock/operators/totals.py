"""Control totals across tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_column(name: str) -> Column:
    """Return a literal 1 column, which `sum_by_keys` sums into a row count."""
    return F.lit(1).cast("bigint").alias(name)


def sum_by_keys(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Sum the non-key columns of all tables, returning one row for each key found in any table.

    A single aggregation over the union replaces full outer joins and matches null keys like any other value.
    When a table has no rows for a key, its counts (bigint columns) are 0 and its other sums are null.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    sum_exprs = [
        (F.zeroifnull(F.sum(name)) if column_type == "bigint" else F.sum(name)).alias(
            name
        )
        for name, column_type in union_df.dtypes
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*sum_exprs)
