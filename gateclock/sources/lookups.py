"""Source for the manually edited CSV editions of the carrier and airport lookup tables."""

import math
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gateclock.quality.gates import require_readable_editions
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import Table
from gateclock.sources.csv_records import CsvFile
from gateclock.sources.deliveries import map_csv
from gateclock.sources.files import Columns


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType != DoubleType():
        return raw_value
    number = raw_value.try_cast("double")
    # The cast alone would also accept special values such as NaN and Java literals such as 12f.
    is_number = raw_value.rlike(r"\A[\s0-9eE.+-]+\z") & (F.abs(number) < math.inf)
    return F.when(is_number, number).alias(field.name)


def _parse_edition(edition_df: DataFrame, lookup: Table) -> DataFrame:
    """Parse a lookup edition, matching columns by header name. Non-numeric coordinates become null."""
    schema = StructType.fromDDL(lookup.schema)
    columns = schema.names

    def read_file(csv: CsvFile) -> Iterator[Columns]:
        for table in csv.texts(columns):
            yield {name: table[name] for name in columns}
        if columns[0] not in csv.header:
            yield {"fault": f"no column {columns[0]}"}
        elif csv.fault:
            yield {"fault": csv.fault}

    raw_schema = ", ".join(f"{name} string" for name in [*columns, "fault"])
    raw_df = checkpoint_rows(
        map_csv(edition_df, read_file, raw_schema, "file_name", "edition_id")
    )
    require_readable_editions(raw_df)
    return raw_df.select(*map(_cast_field, schema))


def read_latest_editions(
    editions_df: DataFrame, lookups: Collection[Table]
) -> dict[Table, DataFrame]:
    """Read the most recently saved edition of each lookup that has editions named `<lookup>.csv`.

    Raises `DataCheckError` if that edition is missing its code column or has an unclosed quote that would drop rows.
    """
    lookup_by_file = {f"{lookup.name}.csv": lookup for lookup in lookups}
    latest_df = (
        editions_df.filter(F.col("file_name").isin(*lookup_by_file))
        .groupBy("file_name")
        .agg(F.max_by("edition_id", F.struct("saved_at", "edition_id")))
    )
    return {
        lookup_by_file[name]: _parse_edition(
            editions_df.filter(F.col("edition_id") == edition_id), lookup_by_file[name]
        )
        for name, edition_id in latest_df.collect()
    }
