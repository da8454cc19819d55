"""Convert raw uploaded files into named report files, with one folder per upload ID.

The output also includes listing tables with the actual paths of the written files, and a table of
rejected uploads with their rejection reasons. A rejected upload does not block the others.

The raw bytes are repartitioned by upload ID and parsed once. That partitioning is preserved until
the files are written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    count_if,
    lit,
    size,
    when,
)

from lotledger.functions.delimited import SEPARATOR, render_record
from lotledger.functions.file_names import report_file_name, stored_report_name
from lotledger.plans.uploads import layout
from lotledger.rules.errors import SECTION_REPORTS, SECTION_SHEETS, WORKBOOK_REPORT
from lotledger.rules.uploads import LINEAGE, TRIAGE
from lotledger.sinks.files import require_reachable, write_named_files
from lotledger.sinks.versions import Report, VersionedFolder, generate_label
from lotledger.sinks.workbooks import write_workbooks
from lotledger.sources.uploads import (
    get_accepted_uploads,
    inspect_uploads,
    get_rejected_uploads,
)
from lotledger.workspace import materialize, get_shuffle_partitions

REJECTS_FOLDER = "rejected"
FILES_FOLDER = "files"
WORKBOOKS_FOLDER = "workbooks"


def write_lines(
    lines_df: DataFrame, path: Column, folder: str, run_date: date | None
) -> DataFrame:
    """Write report lines to one semicolon-delimited file per `path` and return the file listing."""
    is_header = col("position") == 0
    metadata_columns = {
        "upload_id": col("upload_id"),
        "file_name": col("file_name"),
        "report": col("report"),
        "output_name": report_file_name(col("report"), col("file_name"), run_date),
        "header": array_join("cells", SEPARATOR),
    }
    count_columns = {
        "row_count": lit(1),
        "filled_cells": size(F.filter("cells", lambda cell: cell != "")),
    }
    chunks_df = lines_df.select(
        path.alias("path"),
        "position",
        render_record(col("cells")).alias("content"),
        *(
            when(is_header, value).alias(name)
            for name, value in metadata_columns.items()
        ),
        *(
            ((~is_header).cast("long") * count).alias(name)
            for name, count in count_columns.items()
        ),
    )
    aggregations = dict.fromkeys(metadata_columns, "max") | dict.fromkeys(
        count_columns, "sum"
    )
    return write_named_files(chunks_df, folder, **aggregations)


def store_listing(listing_df: DataFrame, path: str) -> DataFrame:
    """Write a file listing to `path` as Parquet and read it back."""
    listing_df.write.parquet(path)
    return listing_df.sparkSession.read.schema(listing_df.schema).parquet(path)


def _write_csv_files(
    lines_df: DataFrame, folder: str, run_date: date | None
) -> DataFrame:
    name = stored_report_name(col("report"), col("file_name"), run_date)
    listing_df = write_lines(
        lines_df, concat_ws("/", "upload_id", name), folder, run_date
    )
    return store_listing(listing_df, f"{folder}/{FILES_FOLDER}")


def _with_workbook_path(sections_df: DataFrame, run_date: date | None) -> DataFrame:
    name = stored_report_name(lit(WORKBOOK_REPORT), col("file_name"), run_date, ".xlsx")
    return sections_df.withColumn("path", concat_ws("/", "upload_id", name))


def _write_workbooks(materialized_sections_df: DataFrame, folder: str) -> DataFrame:
    sheet_number = array_position(lit(list(SECTION_REPORTS.values())), col("report"))
    lines_df = materialized_sections_df.withColumn("sheet_no", sheet_number)
    sheets_df = lines_df.filter("position = 0").withColumnRenamed("cells", "header")
    row_number = F.row_number().over(
        Window.partitionBy("path", "sheet_no").orderBy("position")
    )
    rows_df = lines_df.filter("position > 0").withColumn("position", row_number)
    workbooks_df = write_workbooks(
        sheets_df, rows_df, list(SECTION_SHEETS.values()), folder
    )
    section_counts = (
        count_if((col("report") == name) & (col("position") > 0)).alias(
            f"{section}_rows"
        )
        for section, name in SECTION_REPORTS.items()
    )
    listing_df = (
        lines_df.groupBy("path", "upload_id")
        .agg(*section_counts)
        .join(workbooks_df, "path")
    )
    return store_listing(listing_df, f"{folder}/{WORKBOOKS_FOLDER}")


def _filter_by_report_kind(uploads_df: DataFrame, report_kind: str) -> DataFrame:
    return uploads_df.filter(col("report_kind") == report_kind)


def _publish_reports(
    uploads_df: DataFrame,
    output_folder: str,
    write_fn: Callable[[DataFrame, str], DataFrame],
) -> Report:
    """Parse the uploads once and publish their reports as a new version of `output_folder`.

    `write_fn` writes the files for the accepted uploads and returns the file listing.
    """
    spark = uploads_df.sparkSession
    require_reachable(spark, output_folder)
    inspected_df = inspect_uploads(
        uploads_df.repartition(get_shuffle_partitions(spark), "upload_id")
    )
    profiled_df = layout.profile_uploads(inspected_df).persist()
    try:
        with VersionedFolder(spark, output_folder).new_version(
            generate_label()
        ) as folder:
            rejected_df = get_rejected_uploads(
                profiled_df.select(*inspected_df.columns)
            )
            rejected_df.write.parquet(f"{folder}/{REJECTS_FOLDER}")
            listing_df = write_fn(get_accepted_uploads(profiled_df), folder)
    finally:
        profiled_df.unpersist()
    return Report(folder, listing_df)


def _run_upload_reports(
    uploads_df: DataFrame,
    report_kind: str,
    output_folder: str,
    run_date: date | None,
    include_workbooks: bool,
) -> Report:
    def write_reports(accepted_df: DataFrame, folder: str) -> DataFrame:
        lines_df = layout.build_upload_section_lines(
            accepted_df, layout.REPORT_STYLES[report_kind]()
        )
        if include_workbooks:
            lines_df = materialize(lines_df)
            _write_workbooks(_with_workbook_path(lines_df, run_date), folder)
        if report_kind == TRIAGE:
            lines_df = lines_df.union(layout.build_upload_kpi_lines(accepted_df))
        return _write_csv_files(lines_df, folder, run_date)

    return _publish_reports(
        _filter_by_report_kind(uploads_df, report_kind), output_folder, write_reports
    )


def run_upload_triage(
    uploads_df: DataFrame, output_folder: str, run_date: date, workbooks: bool = False
) -> Report:
    """Write three section files and a KPI file for each 'triage' upload.

    The returned report's `rows` list the files. If `workbooks` is true, also write one workbook
    per upload with a sheet per section.
    """
    return _run_upload_reports(uploads_df, TRIAGE, output_folder, run_date, workbooks)


def run_upload_lineage(
    uploads_df: DataFrame, output_folder: str, workbooks: bool = False
) -> Report:
    """Like `run_upload_triage`, but for 'lineage' uploads and without KPIs or dated file names."""
    return _run_upload_reports(uploads_df, LINEAGE, output_folder, None, workbooks)


def run_upload_workbooks(
    uploads_df: DataFrame, output_folder: str, run_date: date
) -> Report:
    """Write only the workbook for each triage or lineage upload.

    The returned report's `rows` list the workbooks.
    """

    def build_sections(
        accepted_df: DataFrame, report_kind: str, report_date: date | None
    ) -> DataFrame:
        lines_df = layout.build_upload_section_lines(
            _filter_by_report_kind(accepted_df, report_kind),
            layout.REPORT_STYLES[report_kind](),
        )
        return _with_workbook_path(lines_df, report_date)

    def write_reports(accepted_df: DataFrame, folder: str) -> DataFrame:
        sections_df = build_sections(accepted_df, TRIAGE, run_date).union(
            build_sections(accepted_df, LINEAGE, None)
        )
        return _write_workbooks(materialize(sections_df), folder)

    return _publish_reports(uploads_df, output_folder, write_reports)
