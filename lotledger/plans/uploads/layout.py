"""Build triage and lineage report lines for many uploads at once.

Each upload has different columns, so there is no common schema. Records are kept as arrays of
cells, and each upload carries the indexes of the cells to display. This lets a single query plan
process all uploads instead of running one job per file.

Each line has the `ORIGIN_COLUMNS`, then `report`, `position` and `cells`. Headers have position 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lotledger.functions import links
from lotledger.functions.columns import evaluate_once, recode, string_array_literal
from lotledger.functions.wording import (
    build_lineage_descriptions,
    build_triage_descriptions,
)
from lotledger.operators.dedupe import IS_DUPLICATE
from lotledger.plans.errors.classification import classify
from lotledger.plans.errors.kpis import KPI_KEYS, format_kpi_records, count_errors
from lotledger.plans.errors.triage import build_identity_columns, build_status_columns
from lotledger.plans.uploads.contents import triage_name
from lotledger.rules import uploads as rules
from lotledger.rules.errors import KPI_REPORT, MISSING, SECTION_REPORTS, UNCLASSIFIED
from lotledger.sources.records import extract_named_columns

# Columns that identify a line's source upload and report part.
ORIGIN_COLUMNS = ("upload_id", "file_name", "part")
# Upload-level metadata needed to format a record as a report line.
LAYOUT_COLUMNS = ("has_identity", "indexes", "spared", "relationships")


@dataclass(frozen=True)
class ReportStyle:
    """Formatting configuration for one report type.

    `shown_name` maps an input header to its display name, or to null to exclude it. `leading`
    and `trailing` map the headers before and after the input columns to their values.
    """

    shown_name: Callable[[Column], Column]
    wording: Column
    never_blanked: tuple[str, ...]
    leading: Mapping[str, Column] = field(default_factory=dict)
    trailing: Mapping[str, Column] = field(default_factory=dict)


def triage_style() -> ReportStyle:
    """Return the triage style, which uses English descriptions.

    Each rejected record is reported as the parent of a data-quality record.
    """
    return ReportStyle(
        shown_name=triage_name,
        wording=build_triage_descriptions(col("error_message")),
        never_blanked=("TraceType",),
        leading={
            rules.REPORT_HEADERS[name]: value
            for name, value in build_identity_columns().items()
        },
        trailing={
            rules.REPORT_HEADERS[name]: value
            for name, value in build_status_columns().items()
        },
    )


def lineage_style() -> ReportStyle:
    """Return the lineage style, which uses French descriptions and the original column names."""
    return ReportStyle(
        shown_name=lambda header: when(header != rules.MESSAGE_HEADER, header),
        wording=build_lineage_descriptions(col("error_message"), col("trace_type")),
        never_blanked=("TraceType", "TraceNumber"),
    )


REPORT_STYLES = {rules.TRIAGE: triage_style, rules.LINEAGE: lineage_style}


def _to_string_array(values: Iterable[Column]) -> Column:
    return array(*(value.cast("string") for value in values)).cast("array<string>")


def _order_section_columns(
    leading: Column,
    input_columns: Column,
    error_type: Column,
    trailing: Column,
    relationships: Column,
) -> Column:
    """Concatenate a section's header names or cell values in output order."""
    is_missing_section = col("section") == MISSING
    empty_array = string_array_literal([])
    return concat(
        when(col("has_identity"), leading).otherwise(empty_array),
        input_columns,
        when(is_missing_section, empty_array).otherwise(array(error_type)),
        trailing,
        coalesce(when(is_missing_section, relationships), empty_array),
    )


def with_display_columns(uploads_df: DataFrame, style: ReportStyle) -> DataFrame:
    """Add metadata for the input columns to display, derived from `header` and `are_filled`.

    Adds their `names`, `indexes` and `spared` flags (exempt from blanking on duplicate records),
    plus `has_identity` (both TraceType and TraceNumber are displayed).
    """

    def build_column_metadata(header: Column, index: Column) -> Column:
        is_blanking_exempt = (
            header.isin(*style.never_blanked)
            | header.startswith(rules.COMPONENT_PREFIX)
            | header.contains(links.ARROW)
        )
        name = when(get("are_filled", index), style.shown_name(header))
        return struct(
            index.alias("index"),
            name.alias("name"),
            is_blanking_exempt.alias("is_spared"),
        )

    def is_identity_column(column: Column) -> Column:
        return get("header", column["index"]).isin("TraceType", "TraceNumber")

    display_columns = F.filter(
        transform("header", build_column_metadata),
        lambda column: column["name"].isNotNull(),
    )
    layout_columns = {
        "names": col("shown.name"),
        "indexes": col("shown.index"),
        "spared": col("shown.is_spared"),
        "has_identity": size(F.filter("shown", is_identity_column)) == 2,
    }
    return (
        uploads_df.withColumn("shown", display_columns)
        .withColumns(layout_columns)
        .drop("shown")
    )


def _build_lines(
    df: DataFrame, report: Column, position: Column, cells: Column
) -> DataFrame:
    lines_df = df.select(*ORIGIN_COLUMNS, report, position.cast("bigint"), cells)
    return lines_df.toDF(*ORIGIN_COLUMNS, "report", "position", "cells")


def explode_sections(uploads_df: DataFrame) -> DataFrame:
    """Explode each input row into one row per report `section`."""
    return uploads_df.withColumn(
        "section", explode(string_array_literal(SECTION_REPORTS))
    )


def build_header_lines(sections_df: DataFrame, style: ReportStyle) -> DataFrame:
    """Build one header line per row from its `section`, display columns and `relationships`."""
    header_names = _order_section_columns(
        string_array_literal(style.leading),
        col("names"),
        lit("ErrorType"),
        string_array_literal(style.trailing),
        col("relationships"),
    )
    return _build_lines(
        sections_df, recode(col("section"), SECTION_REPORTS), lit(0), header_names
    )


def build_record_lines(records_df: DataFrame, style: ReportStyle) -> DataFrame:
    """Build one line per record assigned to a section, using `record_no` as its position.

    Records must already be classified and include `cells`, `IS_DUPLICATE` and their upload's
    `LAYOUT_COLUMNS`.
    """
    is_first_occurrence = ~col(IS_DUPLICATE)

    def get_input_cell(index: Column, is_blanking_exempt: Column) -> Column:
        return when(is_first_occurrence | is_blanking_exempt, get("cells", index))

    cells = _order_section_columns(
        _to_string_array(style.leading.values()),
        zip_with("indexes", "spared", get_input_cell),
        col("error_type"),
        _to_string_array(
            when(is_first_occurrence, value) for value in style.trailing.values()
        ),
        transform("relationships", lambda name: try_element_at("wording", name)),
    )
    classified_df = records_df.filter(col("section") != UNCLASSIFIED)
    described_df = classified_df.withColumn("wording", evaluate_once(style.wording))
    return _build_lines(
        described_df, recode(col("section"), SECTION_REPORTS), col("record_no"), cells
    )


def build_kpi_lines(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build one KPI header line per row of `files_df` and one data line per KPI record."""
    report = lit(KPI_REPORT)
    cells = _to_string_array(map(col, rules.KPI_HEADERS.values()))
    headers_df = _build_lines(
        files_df, report, lit(0), string_array_literal(rules.KPI_HEADERS)
    )
    return headers_df.union(
        _build_lines(records_df, report, col("trace_number"), cells)
    )


def profile_uploads(inspected_df: DataFrame) -> DataFrame:
    """Add `are_filled` (whether each column has values) and the ordered, distinct `relationships`.

    Both are computed within each row, without aggregating across rows.
    """

    def column_has_values(_: Column, index: Column) -> Column:
        return exists("records", lambda cells: get(cells, index).isNotNull())

    def extract_relationships(cells: Column) -> Column:
        message = get(
            cells, array_position("header", rules.MESSAGE_HEADER).cast("int") - 1
        )
        return transform(links.links_of(message), links.relationship_of)

    relationship_names = flatten(
        array_compact(transform("records", extract_relationships))
    )
    return inspected_df.withColumns(
        {
            "are_filled": transform("header", column_has_values),
            "relationships": array_distinct(relationship_names),
        }
    )


def build_upload_section_lines(profiled_df: DataFrame, style: ReportStyle) -> DataFrame:
    """Build the lines of the three report sections for each accepted upload.

    Uploads are small, so each window partition fits in one task. No shuffle is needed if the
    input is already partitioned by upload ID.
    """
    uploads_df = with_display_columns(profiled_df, style).withColumn("part", lit(1))
    records_df = extract_named_columns(
        uploads_df, "header", rules.LOG_COLUMNS, [*ORIGIN_COLUMNS, *LAYOUT_COLUMNS]
    )
    is_missing_link = links.is_missing_link_message(col("error_message"))
    running_window = Window.partitionBy("upload_id", "trace_id").orderBy("record_no")
    flagged_df = records_df.withColumn(
        IS_DUPLICATE,
        is_missing_link & (count_if(is_missing_link).over(running_window) > 1),
    )
    headers_df = build_header_lines(explode_sections(uploads_df), style)
    return headers_df.union(build_record_lines(classify(flagged_df), style))


def build_upload_kpi_lines(accepted_df: DataFrame) -> DataFrame:
    """Build the KPI report lines for each accepted upload.

    No shuffle is needed if the input is already partitioned by upload ID.
    """
    uploads_df = accepted_df.withColumn("part", lit(1))
    counts_df = count_errors(
        extract_named_columns(uploads_df, "header", rules.LOG_COLUMNS, ORIGIN_COLUMNS),
        *ORIGIN_COLUMNS,
    )
    row_number = F.row_number().over(Window.partitionBy("upload_id").orderBy(*KPI_KEYS))
    return build_kpi_lines(
        uploads_df,
        format_kpi_records(
            counts_df.withColumn("trace_number", row_number), *ORIGIN_COLUMNS
        ),
    )
