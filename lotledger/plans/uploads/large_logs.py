"""Write client report files for logs of any size: one set per upload, using the client's headers.

Output lines come from `layout.py`, but here an upload spans many rows of a log table and may be
heavily skewed. The metadata its records need is therefore aggregated per block of consecutive rows,
and the log is shuffled twice: to join to those blocks, and to write. Regardless of size, each
report is a folder `<upload digest>/<report name>/` of sequentially numbered part files.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring_index,
)

from lotledger.functions.columns import quoted, string_array_literal
from lotledger.functions.file_names import name_digest, part_name, stored_report_name
from lotledger.functions.links import is_missing_link_message
from lotledger.operators.cleaning import columns_have_values, require_columns
from lotledger.operators.dedupe import (
    BLOCK,
    IS_DUPLICATE,
    position_block,
    find_first_positions,
    is_first_occurrence,
)
from lotledger.operators.joins import SizedTable, lookup_join, measure
from lotledger.operators.ordering import add_running_totals
from lotledger.plans.errors import triage
from lotledger.plans.errors.classification import classify
from lotledger.plans.errors.kpis import build_kpi_records
from lotledger.plans.errors.missing_lots import explode_links
from lotledger.plans.errors.sections import get_data_columns
from lotledger.plans.lineage import gap_report
from lotledger.plans.uploads import layout
from lotledger.plans.uploads.reports import FILES_FOLDER, store_listing, write_lines
from lotledger.rules.errors import UNCLASSIFIED
from lotledger.rules.uploads import CLIENT_HEADERS, LINEAGE, LOG_COLUMNS, TRIAGE
from lotledger.sinks.files import require_reachable
from lotledger.sinks.versions import Report, VersionedFolder, generate_label
from lotledger.workspace import materialize, run_concurrently

ROWS_PER_PART = 500_000

_REQUIRED_COLUMNS = {
    TRIAGE: triage.REQUIRED_COLUMNS,
    LINEAGE: gap_report.REQUIRED_COLUMNS,
}


def _compute_part_number(row_offset: Column, rows_per_part: int) -> Column:
    return (floor(row_offset / rows_per_part) + 1).cast("int")


def _build_upload_layouts(
    log: DataFrame, columns: list[str], style: layout.ReportStyle
) -> SizedTable:
    """Return one row per upload with its report layout."""
    header = string_array_literal(CLIENT_HEADERS.get(name, name) for name in columns)
    sorted_relationships = sort_array(
        collect_list(struct("first_seen", "relationship"))
    )
    relationships = (
        explode_links(log, "upload_id", "row_id")
        .groupBy("upload_id", "relationship")
        .agg(F.min(struct("row_id", "link_no")).alias("first_seen"))
        .groupBy("upload_id")
        .agg(sorted_relationships["relationship"].alias("relationships"))
    )
    uploads = log.groupBy("upload_id", col("source_file").alias("file_name")).agg(
        columns_have_values(columns).alias("are_filled"), header.alias("header")
    )
    layouts = layout.with_display_columns(
        uploads.join(relationships, "upload_id", "left"), style
    )
    return measure(
        layouts.select("upload_id", "file_name", "names", *layout.LAYOUT_COLUMNS)
    )


def _assign_blocks_to_parts(log: DataFrame, rows_per_part: int) -> DataFrame:
    """Assign an output `part` number to each (upload, section, block)."""
    report_keys = ["upload_id", "section"]
    classified = classify(log).filter(col("section") != UNCLASSIFIED)
    counts = classified.groupBy(*report_keys, position_block("row_id")).count()
    totals = add_running_totals(counts, {"so_far": col("count")}, [BLOCK], report_keys)
    part = _compute_part_number(col("so_far") - col("count"), rows_per_part)
    return materialize(totals.select(*report_keys, BLOCK, part.alias("part")))


def _build_section_lines(
    log: DataFrame,
    columns: list[str],
    uploads: SizedTable,
    parts: DataFrame,
    style: layout.ReportStyle,
) -> DataFrame:
    block_keys = ["upload_id", BLOCK]
    is_missing_link = is_missing_link_message(col("error_message"))
    part_by_section = map_from_entries(collect_list(struct("section", "part"))).alias(
        "parts"
    )
    first_positions = find_first_positions(
        log.filter(is_missing_link), "upload_id", "trace_id", "row_id"
    )
    blocks = lookup_join(
        parts.groupBy(*block_keys).agg(part_by_section),
        uploads,
        ["upload_id"],
        spread_by=BLOCK,
    )
    missing_columns = dict.fromkeys(
        set(LOG_COLUMNS.values()) - set(columns), lit(None).cast("string")
    )
    records = log.withColumns(missing_columns).select(
        "upload_id",
        position_block("row_id"),
        col("row_id").alias("record_no"),
        array(*map(quoted, columns)).alias("cells"),
        *LOG_COLUMNS.values(),
    )
    enriched = classify(
        records.join(blocks.join(first_positions, block_keys, "left"), block_keys)
    ).withColumns(
        {
            "part": col("parts")[col("section")],
            IS_DUPLICATE: is_missing_link & ~is_first_occurrence("record_no"),
        }
    )
    first_parts = layout.explode_sections(uploads.rows).select(
        "upload_id", "section", lit(1)
    )
    files = (
        parts.drop(BLOCK)
        .union(first_parts)
        .distinct()
        .join(uploads.join_side, "upload_id")
    )
    return layout.build_header_lines(files, style).union(
        layout.build_record_lines(enriched, style)
    )


def _build_kpi_lines(
    log: DataFrame, uploads: DataFrame, rows_per_part: int
) -> DataFrame:
    file_columns = {
        "upload_id": name_digest("source_file"),
        "file_name": col("source_file"),
        "part": _compute_part_number(col("trace_number") - 1, rows_per_part),
    }
    records = build_kpi_records(log).withColumns(file_columns)
    first_parts = uploads.select("upload_id", "file_name", lit(1))
    return layout.build_kpi_lines(
        records.select(*file_columns).union(first_parts).distinct(), records
    )


def _aggregate_report_parts(parts: DataFrame, folder: str) -> DataFrame:
    output_path = concat(lit(f"{folder}/"), substring_index("path", "/", 2))
    return parts.groupBy(
        col("file_name").alias("source_file"),
        "report",
        "output_name",
        output_path.alias("output_path"),
        "header",
    ).agg(*(F.sum(name).alias(name) for name in ("row_count", "filled_cells")))


def run_log_reports(
    log: DataFrame,
    report_kind: str,
    output_folder: str,
    run_date: date,
    rows_per_part: int = ROWS_PER_PART,
) -> Report:
    """Write the 'triage' or 'lineage' reports for each `source_file` and return their manifest.

    Empty strings are treated as null, as in uploaded files. Every part file has the header and at
    most roughly `rows_per_part` records. Columns with no client header keep their original name.
    """
    require_columns(log, _REQUIRED_COLUMNS[report_kind], "the log")
    spark = log.sparkSession
    columns = get_data_columns(log)
    style = layout.REPORT_STYLES[report_kind]()
    require_reachable(spark, output_folder)
    normalized_columns = {
        name: expr(f"nullif(string({quoted(name)}), '')") for name in columns
    }
    log = log.withColumns(
        {**normalized_columns, "upload_id": name_digest("source_file")}
    )
    uploads, parts = run_concurrently(
        spark,
        partial(_build_upload_layouts, log, columns, style),
        partial(_assign_blocks_to_parts, log, rows_per_part),
    )
    lines = _build_section_lines(log, columns, uploads, parts, style)
    report_date = None
    if report_kind == TRIAGE:
        lines = lines.union(_build_kpi_lines(log, uploads.rows, rows_per_part))
        report_date = run_date
    report_name = stored_report_name(col("report"), col("file_name"), report_date)
    path = concat_ws("/", "upload_id", report_name, part_name("part"))
    with VersionedFolder(spark, output_folder).new_version(
        generate_label(run_date)
    ) as folder:
        written = write_lines(lines, path, folder, report_date)
        manifest = store_listing(
            _aggregate_report_parts(written, folder), f"{folder}/{FILES_FOLDER}"
        )
    return Report(folder, manifest)
