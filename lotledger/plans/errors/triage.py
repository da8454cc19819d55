"""Build the English triage report of logical duplicates, perfect duplicates and missing lots."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from lotledger.functions.columns import quoted
from lotledger.functions.dates import format_report_date, parse_iso_date
from lotledger.functions.wording import build_triage_descriptions
from lotledger.operators.cleaning import require_columns
from lotledger.operators.reshape import MAX_WIDTH
from lotledger.plans.errors import sections
from lotledger.plans.errors.kpis import write_kpi_records
from lotledger.rules import errors as rules
from lotledger.sinks.versions import Report, VersionedFolder, generate_label
from lotledger.workspace import run_concurrently

REQUIRED_COLUMNS = (
    "row_id",
    "source_file",
    "trace_id",
    "trace_type",
    "manufacturer",
    "created_at",
    "error_message",
)


def build_identity_columns() -> dict[str, Column]:
    """Build the type and number columns of the data-quality record raised for a rejected record."""
    return {
        "trace_type": concat(lit(rules.TRIAGE_TYPE_PREFIX), "trace_type"),
        "trace_number": col("trace_number"),
    }


def build_status_columns() -> dict[str, Column]:
    """Build the trailing class, status and date columns of a triage row."""
    return {
        "data_quality_type": col("data_quality_type"),
        "error_status": lit(rules.OPEN_STATUS),
        "time_since_error": format_report_date(parse_iso_date("created_at")),
    }


def _build_triage_columns(log: DataFrame) -> list[Column | str]:
    """Build the report columns for classified log rows. Columns with no rule are passed through."""
    excluded_columns = ("error_message", *rules.LOG_HELPER_COLUMNS)
    passthrough_columns = {
        rules.LOG_PARENT_COLUMNS.get(name, name): col(quoted(name))
        for name in sections.get_data_columns(log)
        if name not in excluded_columns
    }
    columns = {
        **(build_identity_columns() if "trace_number" in log.columns else {}),
        **passthrough_columns,
        "error_type": col("error_type"),
        **build_status_columns(),
        "wording": build_triage_descriptions(col("error_message")),
    }
    return [
        *sections.LEADING_COLUMNS,
        *(column.alias(name) for name, column in columns.items()),
    ]


def _get_derived_columns(log_columns: list[str]) -> list[str]:
    """Return the report columns derived from `log_columns`.

    The identity columns require both of their inputs, so both are returned if either is listed.
    """
    identity_columns = list(build_identity_columns())
    passthrough_columns = [
        rules.LOG_PARENT_COLUMNS.get(name, name) for name in log_columns
    ]
    return (
        passthrough_columns + identity_columns
        if set(identity_columns) & set(log_columns)
        else passthrough_columns
    )


def run_error_triage(
    log: DataFrame,
    output_folder: str,
    run_date: date,
    max_relationships: int = MAX_WIDTH,
) -> Report:
    """Write the three sections, the KPIs and the unclassified rows to a new report folder.

    Each relationship becomes a column. The job fails rather than truncating if there are more than
    `max_relationships`.
    """
    require_columns(log, REQUIRED_COLUMNS, "the error log")
    spark = log.sparkSession
    columns = _build_triage_columns(log)
    with VersionedFolder(spark, output_folder).new_version(
        generate_label(run_date)
    ) as folder:
        report_df, _ = run_concurrently(
            spark,
            partial(
                sections.write_sections,
                log,
                columns,
                folder,
                max_relationships,
                _get_derived_columns,
            ),
            partial(write_kpi_records, log, f"{folder}/{rules.KPI_REPORT}"),
        )
    return Report(folder, report_df)
