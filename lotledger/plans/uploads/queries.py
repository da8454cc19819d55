"""Named queries over uploaded error logs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotledger.plans.uploads import contents, reports
from lotledger.plans.uploads.large_logs import run_log_reports
from lotledger.rules import REPORTING_DATE
from lotledger.rules.uploads import LINEAGE, TRIAGE
from lotledger.sources.tables import read_table
from lotledger.workspace import run_concurrently, make_scratch_path

LISTING_COLUMNS = (
    "upload_id",
    "report",
    "output_name",
    "header",
    "row_count",
    "filled_cells",
)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and store rejected uploads with their reason."""
    return contents.screen_uploads(
        _read_uploads(spark, data_dir), make_scratch_path(spark, "rejects")
    )


def read_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accepted uploads as a single table of cells, regardless of their schemas."""
    return contents.explode_cells(_read_uploads(spark, data_dir))


def upload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's columns: completeness, role and name in the triage report."""
    return contents.profile_columns(_read_uploads(spark, data_dir))


def triage_uploaded_files(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Write the four triage files for each upload and return the file listing."""
    uploads_df = _read_uploads(spark, data_dir)
    folder = make_scratch_path(spark, "upload-triage")
    return reports.run_upload_triage(uploads_df, folder, run_date).rows.select(
        *LISTING_COLUMNS
    )


def lineage_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three lineage files for each upload and return the file listing."""
    uploads_df = _read_uploads(spark, data_dir)
    folder = make_scratch_path(spark, "upload-lineage")
    return reports.run_upload_lineage(uploads_df, folder).rows.select(*LISTING_COLUMNS)


def upload_report_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Write one workbook per upload, with a sheet per section, and return the file listing."""
    uploads_df = _read_uploads(spark, data_dir)
    folder = make_scratch_path(spark, "upload-workbooks")
    return reports.run_upload_workbooks(uploads_df, folder, run_date).rows


def client_log_reports(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Write client reports for every upload in the two log tables and return the file listing."""

    def write_reports(table_name: str, report_kind: str) -> DataFrame:
        log_df = read_table(spark, data_dir, table_name)
        folder = make_scratch_path(spark, f"log-{report_kind}")
        listing_df = run_log_reports(log_df, report_kind, folder, run_date).rows
        return listing_df.select(lit(report_kind).alias("report_kind"), "*")

    triage_df, lineage_df = run_concurrently(
        spark,
        partial(write_reports, "error_log", TRIAGE),
        partial(write_reports, "brewery_log", LINEAGE),
    )
    return triage_df.union(lineage_df)
