"""Build the French lineage gap report of duplicates and missing upstream or downstream lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.functions.columns import quoted
from lotledger.functions.wording import build_lineage_descriptions, rewrite_link_fields
from lotledger.operators.cleaning import require_columns
from lotledger.operators.reshape import MAX_WIDTH
from lotledger.plans.errors import sections
from lotledger.plans.errors.missing_lots import explode_links
from lotledger.sinks.versions import Report, VersionedFolder, generate_label

REQUIRED_COLUMNS = ("row_id", "source_file", "trace_id", "trace_type", "error_message")


def rewrite_links(log: DataFrame) -> DataFrame:
    """Return one row per link, with its `fields` renamed to match those of the missing record."""
    fields = rewrite_link_fields(col("link"), col("trace_type"))
    links_df = explode_links(log, "row_id", "trace_type")
    return links_df.select("row_id", "link_no", "relationship", fields.alias("fields"))


def run_lineage_gap_report(
    log: DataFrame, output_folder: str, max_relationships: int = MAX_WIDTH
) -> Report:
    """Write the three sections and the unclassified rows to a new report folder.

    Report rows include every data column except the raw message, plus one column per relationship.
    The job fails rather than truncating if there are more than `max_relationships`.
    """
    require_columns(log, REQUIRED_COLUMNS, "the brewery log")
    passthrough_columns = (
        quoted(name)
        for name in sections.get_data_columns(log)
        if name != "error_message"
    )
    descriptions = build_lineage_descriptions(
        col("error_message"), col("trace_type")
    ).alias("wording")
    columns = [
        *sections.LEADING_COLUMNS,
        *passthrough_columns,
        "error_type",
        descriptions,
    ]
    with VersionedFolder(log.sparkSession, output_folder).new_version(
        generate_label()
    ) as folder:
        report_df = sections.write_sections(log, columns, folder, max_relationships)
    return Report(folder, report_df)
