"""Ingest files: validate them, land them in the lake and append their records to the raw table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.operators.sizing import small_writing_tasks
from gateclock.plans.catalog_views import refresh_staging_view
from gateclock.plans.runs import Run, recorded_run
from gateclock.plans.warehouse import FILE_AUDIT, LOAD_OUTPUT, Warehouse
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import AIRPORTS, CARRIERS, PERIOD_COLUMNS, RAW_SERVICE_KEY
from gateclock.sources.archives import ARCHIVES
from gateclock.sources.deliveries import (
    EXTRACTS,
    MIN_DATA_LINES,
    FileKind,
    read_flights_and_receipts,
    set_down,
)
from gateclock.sources.lake import Lake, lake_folder, stored_path
from gateclock.sources.lookups import read_latest_editions

# Each ID is 8 bytes. The join to the files only shuffles if both the new and known ID counts exceed this limit.
MAX_BROADCAST_IDS = 5_000_000


def _build_audit_rows(receipts: DataFrame, run: Run, is_landed: bool) -> DataFrame:
    passed_validation = F.col("status").isin("loaded", "bad_value")
    in_lake = passed_validation & F.lit(is_landed)
    return receipts.withColumns(
        {
            **run.load_columns(),
            "lake_path": F.when(in_lake, F.concat_ws("/", lake_folder(), "file_name")),
            "stored_path": F.when(in_lake, stored_path()),
            "validated_rows": F.when(passed_validation, F.col("data_lines")),
            "row_difference": F.col("data_lines") - F.col("loaded_rows"),
        }
    )


def _commit_load(
    warehouse: Warehouse, output: DataFrame, kind: FileKind, run: Run, is_landed: bool
) -> DataFrame:
    """Commit the flights and audit derived from `read_flights_and_receipts` output, and return the audit rows."""
    part = F.when(F.isnull("receipt"), "flights").otherwise("receipts")
    with_metadata = output.withColumns(
        {**run.load_columns(), "source": F.lit(kind.name), "part": part}
    )
    with warehouse.store("loads").begin() as batch:
        receipts = (
            batch.write(LOAD_OUTPUT, with_metadata)
            .filter("part = 'receipts'")
            .select("source", "receipt.*")
        )
        audit = batch.write(FILE_AUDIT, _build_audit_rows(receipts, run, is_landed))
    refresh_staging_view(warehouse)
    return audit


def get_first_task(land: bool) -> str:
    """Return the name of the first task that `load_files` runs."""
    return "download" if land else "load"


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    kind: FileKind,
    run: Run,
    min_lines: int = MIN_DATA_LINES,
    land: bool = True,
) -> DataFrame:
    """Append the records of all valid files and audit every file in one commit. Returns the new audit rows.

    Each file loads atomically, without deduplication, and is extracted and parsed only once. With `land`, valid files
    are written to the lake before their rows become visible. The run then advances through `download`, `validate`,
    `upload` and `load`, stopping at the last task that any file reaches.
    """
    run.begin(get_first_task(land))
    if not land:
        return _commit_load(
            warehouse,
            read_flights_and_receipts(kind.describe(files), kind, min_lines),
            kind,
            run,
            False,
        )
    with set_down(files, kind, min_lines) as deliveries:
        is_valid = F.col("status") == "ok"
        line_count = F.col("data_lines")
        extracted_count, valid_line_count = deliveries.agg(
            F.count("location"), F.sum(F.when(is_valid, line_count))
        ).first()
        if extracted_count:
            run.begin("validate")
        if valid_line_count is not None:
            run.row_count = valid_line_count
            run.begin("upload")
            warehouse.lake.land(deliveries.filter(is_valid))
            run.begin("load")
        return _commit_load(
            warehouse,
            read_flights_and_receipts(deliveries, EXTRACTS, min_lines),
            kind,
            run,
            True,
        )


def append_rows(warehouse: Warehouse, raw: DataFrame) -> None:
    """Append typed rows that already have load metadata, such as rows from another raw table, in one commit.

    Writing partitioned by period sorts each task's rows, so input splits are kept small. The sort also clusters rows
    by service key, which improves compression in later shuffles of the table.
    """
    metadata_columns = {
        "source": F.lit("table"),
        "file_id": F.lit(None),
        "receipt": F.lit(None),
        "part": F.lit("flights"),
    }
    with small_writing_tasks(raw.sparkSession):
        warehouse.store("loads").save(
            LOAD_OUTPUT,
            raw.sortWithinPartitions(*PERIOD_COLUMNS, *RAW_SERVICE_KEY).withColumns(
                metadata_columns
            ),
        )
    refresh_staging_view(warehouse)


def find_pending_files(
    warehouse: Warehouse, files: DataFrame, kind: FileKind
) -> DataFrame:
    """Return the files that no committed load has processed, ignoring rolled-back loads.

    Only file IDs are joined to the audit. The smaller ID set, new or known, then filters the files with a semi or anti
    join. It is broadcast when small enough, to avoid shuffling the files.
    """
    if not warehouse.store("loads").committed():
        return files
    join_key = kind.id_column
    audited_ids = (
        warehouse.not_withdrawn(warehouse.file_audit(kind))
        .select(F.col("file_id").alias(join_key))
        .distinct()
    )
    file_ids = checkpoint_rows(
        files.select(join_key).join(
            audited_ids.withColumn("mark", F.lit(True)), join_key, "left"
        )
    )
    is_new = F.isnull("mark")
    new_count, known_count = file_ids.agg(F.count_if(is_new), F.count("mark")).first()
    filter_ids = file_ids.filter(is_new == (new_count < known_count)).select(join_key)
    if min(new_count, known_count) <= MAX_BROADCAST_IDS:
        filter_ids = F.broadcast(filter_ids)
    return files.join(
        filter_ids, join_key, "semi" if new_count < known_count else "anti"
    )


def load_new_extracts(
    warehouse: Warehouse,
    extracts: DataFrame,
    run_type: str,
    min_lines: int = MIN_DATA_LINES,
    land: bool = True,
) -> DataFrame:
    """Load the pending extracts in one recorded run, and return their audit rows."""
    with recorded_run(warehouse, run_type, get_first_task(land)) as run:
        return load_files(
            warehouse,
            find_pending_files(warehouse, extracts, EXTRACTS),
            EXTRACTS,
            run,
            min_lines,
            land,
        )


def restore_from_lake(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Populate a new warehouse's raw table using only the lake, and return the audit rows.

    The lake holds only the latest delivery of each file, so rows from superseded deliveries are not restored.
    """
    return load_new_extracts(
        warehouse, lake.deliveries(), "backfill", min_lines=0, land=False
    )


def _split_id_ranges(archives: DataFrame, max_ranges: int) -> list[tuple[int, int]]:
    """Split the archive IDs into at most `max_ranges` inclusive ranges with roughly equal archive counts."""
    quantiles = F.percentile_approx(
        "archive_id", [(i + 1) / max_ranges for i in range(max_ranges)]
    )
    min_id, max_id, quantiles = archives.agg(
        F.min("archive_id"), F.max("archive_id"), quantiles
    ).first()
    if min_id is None:
        return []
    # Clamp the quantiles: they are computed as doubles, so for very large IDs they can fall just outside the ID range.
    upper_bounds = sorted(
        {*(min(max(quantile, min_id), max_id) for quantile in quantiles[:-1]), max_id}
    )
    return [
        (previous_end + 1, end)
        for previous_end, end in pairwise([min_id - 1, *upper_bounds])
    ]


def load_history(
    warehouse: Warehouse,
    archives: DataFrame,
    steps: int = 1,
    stop_after: int | None = None,
    min_lines: int = MIN_DATA_LINES,
    land: bool = True,
) -> None:
    """Load the pending archives in `steps` commits of similar size, optionally stopping after `stop_after` commits.

    If the job is interrupted, only the in-progress step must be rerun, and none of its rows are visible to readers.
    Each step covers a range of archive IDs, so it scans only that part of a table stored in ID order.
    """
    pending_archives = find_pending_files(warehouse, archives, ARCHIVES)
    for first_id, last_id in _split_id_ranges(pending_archives, steps)[:stop_after]:
        with recorded_run(warehouse, "backfill", get_first_task(land)) as run:
            step_archives = pending_archives.filter(
                F.col("archive_id").between(first_id, last_id)
            )
            load_files(warehouse, step_archives, ARCHIVES, run, min_lines, land)


def replace_lookups(warehouse: Warehouse, editions: DataFrame) -> None:
    """Atomically overwrite both lookups with their latest editions. A lookup with no edition is left unchanged.

    If either edition cannot be fully read, raises `DataCheckError` with the reason and leaves both lookups unchanged.
    """
    with warehouse.store("lookups").begin() as batch:
        batch.write_all(read_latest_editions(editions, (CARRIERS, AIRPORTS)))
