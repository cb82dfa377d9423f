"""Quality gates: each takes the findings of a check and fails the job if they include a failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of failures listed in an error message; the rest are counted. The error's `findings` holds them all.
MAX_REPORTED_FAILURES = 120


class DataCheckError(ValueError):
    """Raised when a data check fails. `findings`, if set, has one row per failure."""

    def __init__(self, message: str, findings: DataFrame | None = None):
        super().__init__(message)
        self.findings = findings


def _raise_on_failures(
    failures: DataFrame, message_prefix: str, description: Column
) -> None:
    """Raise `DataCheckError` if `failures` is not empty, listing the failures by their `description`."""
    descriptions = failures.select(description.alias("description")).orderBy(
        "description"
    )
    messages = [row.description for row in descriptions.take(MAX_REPORTED_FAILURES + 1)]
    if len(messages) > MAX_REPORTED_FAILURES:
        messages[-1] = f"and {failures.count() - MAX_REPORTED_FAILURES} more"
    if messages:
        raise DataCheckError(f"{message_prefix}: {'; '.join(messages)}", failures)


def require_valid_files(validated_files: DataFrame) -> None:
    """Fail if validation rejected any file, reporting the reason."""
    missing_columns_msg = F.format_string(
        "file %d lacks %s", "file_id", "missing_columns"
    )
    too_few_lines_msg = F.format_string(
        "file %d has only %d data lines", "file_id", "data_lines"
    )
    reason = F.when(
        F.col("status") == "missing_columns", missing_columns_msg
    ).otherwise(too_few_lines_msg)
    _raise_on_failures(
        validated_files.filter("status <> 'ok'"), "Rejected files", reason
    )


def require_files_present(periods: DataFrame) -> None:
    """Fail if any expected month has no file, listing the missing months."""
    description = F.format_string("%04d-%02d", "period_year", "period_month")
    _raise_on_failures(
        periods.filter("NOT is_present"), "Months without a file", description
    )


def require_tests_passed(findings: DataFrame) -> None:
    """Fail if any not-null or uniqueness test did not pass."""
    description = F.format_string(
        "%s on %s.%s (%d)", "check_name", "table_name", "column_name", "failures"
    )
    _raise_on_failures(findings.filter("NOT passed"), "Failed data tests", description)


def require_accepted_values(values: DataFrame) -> None:
    """Fail if a label column contains a value outside its accepted values."""
    description = F.format_string(
        '"%s" in %s.%s (%d)', "found_value", "table_name", "column_name", "row_count"
    )
    _raise_on_failures(
        values.filter("NOT accepted"), "Values not accepted", description
    )


def require_readable_editions(entries: DataFrame) -> None:
    """Fail if any lookup version has a read error in its `fault` column."""
    description = F.format_string(
        "%s (edition %d): %s", "file_name", "edition_id", "fault"
    )
    _raise_on_failures(
        entries.filter(F.isnotnull("fault")), "Unreadable lookups", description
    )


def require_unique_codes(code_counts: DataFrame) -> None:
    """Fail if a lookup has multiple `entries` for a code, which would duplicate flights in the join."""
    description = F.format_string(
        '"%s" in %s (%d times)', "entry_code", "lookup_name", "entries"
    )
    _raise_on_failures(
        code_counts.filter("entries > 1"), "Repeated lookup codes", description
    )
