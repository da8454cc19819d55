"""Named queries over the manufacturing error log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.errors import duplicates, estimates, kpis, lifecycle, missing_lots
from lotledger.plans.errors.classification import classify, group_unclassified
from lotledger.plans.errors.forecast import backtest_last_week
from lotledger.plans.errors.sections import unpivot_relationships
from lotledger.plans.errors.segments import segment_manufacturers
from lotledger.plans.errors.triage import run_error_triage
from lotledger.rules import REPORTING_DATE
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path

TRIAGE_COLUMNS = (
    "row_id",
    "relationship",
    "source_file",
    "section",
    "trace_type",
    "trace_number",
    "parent_id",
    "parent_type",
    "parent_number",
    "manufacturer",
    "lot_number",
    "c_lot_number",
    "c_item_code",
    "c_quantity",
    "error_type",
    "data_quality_type",
    "error_status",
    "time_since_error",
    "wording",
)


def _read_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "error_log")


def error_triage(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Write the client's triage report and return one row per log row and relationship."""
    report = run_error_triage(
        _read_error_log(spark, data_dir), make_scratch_path(spark, "triage"), run_date
    )
    return unpivot_relationships(report.rows).select(*TRIAGE_COLUMNS)


def error_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each upload's numbered error counts by type, manufacturer, day and class."""
    return kpis.write_kpi_records(
        _read_error_log(spark, data_dir), make_scratch_path(spark, "kpi")
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error type, report section and data-quality class of every log row."""
    classified_df = classify(_read_error_log(spark, data_dir))
    return classified_df.select("row_id", "error_type", "section", "data_quality_type")


def unclassified_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unclassified message patterns in both logs, which indicate missing rules."""
    table_names = ("error_log", "brewery_log")
    return group_unclassified(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def extract_missing_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lot or code reported as missing, with its English description."""
    return missing_lots.explode_lots(_read_error_log(spark, data_dir), "row_id")


def pivot_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missing links pivoted by relationship and return the non-empty cells."""
    log = _read_error_log(spark, data_dir)
    folder = make_scratch_path(spark, "relationships")
    return missing_lots.write_relationship_table(log, folder).rows


def top_missing_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's top ten missing lots by number of blocked records."""
    return missing_lots.rank_missing_lots(_read_error_log(spark, data_dir))


def missing_lot_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each missing upstream lot was rejected and how many records it blocks."""
    return missing_lots.explain_missing_lots(_read_error_log(spark, data_dir))


def drop_all_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every occurrence of a log row that is duplicated within its upload."""
    return duplicates.drop_duplicated_rows(_read_error_log(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records linked by duplicate errors so that each cluster is cleaned up once."""
    return duplicates.cluster_duplicates(_read_error_log(spark, data_dir))


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate transitively to the original record to keep."""
    return duplicates.find_root_originals(_read_error_log(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time errors by manufacturer and class, with subtotals and a grand total."""
    return kpis.rollup_errors(_read_error_log(spark, data_dir))


def kpi_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's days with errors, with spikes flagged."""
    return kpis.flag_spikes(_read_error_log(spark, data_dir))


def error_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload with earlier uploads from the same site."""
    return lifecycle.compare_uploads(_read_error_log(spark, data_dir))


def track_error_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the register of rejected records with their ongoing or resolved status."""
    return lifecycle.store_error_register(
        _read_error_log(spark, data_dir), make_scratch_path(spark, "register")
    )


def open_error_ageing(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Bucket open errors by age for each manufacturer and class."""
    return lifecycle.bucket_open_errors_by_age(
        _read_error_log(spark, data_dir), run_date
    )


def approx_affected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate rejected records per manufacturer and month."""
    folder = make_scratch_path(spark, "daily-sketches")
    sketches_df = estimates.store_daily_sketches(
        _read_error_log(spark, data_dir), folder
    )
    return estimates.estimate_affected_records(sketches_df)


def approx_error_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of error age at export time for each manufacturer."""
    return estimates.estimate_age_quantiles(_read_error_log(spark, data_dir))


def approx_frequent_missing_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the lots that each account for at least 0.2% of all mentions."""
    return estimates.estimate_frequent_lots(_read_error_log(spark, data_dir))


def forecast_error_volume(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Return last week's forecast and actual daily counts of rejected records per manufacturer."""
    return backtest_last_week(_read_error_log(spark, data_dir), run_date)


def manufacturer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster manufacturers into up to four segments by error mix, for per-segment remediation."""
    return segment_manufacturers(_read_error_log(spark, data_dir))
