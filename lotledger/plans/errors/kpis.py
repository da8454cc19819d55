"""Error counts: KPI records per upload, rollups across uploads, and daily spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
    unix_date,
)

from lotledger.functions.columns import evaluate_once
from lotledger.functions.dates import parse_iso_date
from lotledger.functions.messages import kpi_class, normalize_message
from lotledger.operators.ordering import add_row_numbers
from lotledger.operators.totals import aggregate_with_subtotals
from lotledger.rules.errors import KPI_DEACTIVATED, KPI_TRACE_TYPE
from lotledger.sinks.csv import write_csv

KPI_KEYS = ("parent_type", "manufacturer", "error_date", "kpi_type")


def with_error_date(log: DataFrame) -> DataFrame:
    """Add `error_date` from `created_at`, and drop rows without a manufacturer or a valid date."""
    with_date = log.withColumn(
        "error_date", evaluate_once(parse_iso_date("created_at"))
    )
    return with_date.filter("manufacturer IS NOT NULL AND error_date IS NOT NULL")


def with_kpi_keys(log: DataFrame) -> DataFrame:
    """Filter to the rows that count towards KPIs and add the `KPI_KEYS`. Supports streaming."""
    eligible_df = with_error_date(log).filter(
        "trace_type IS NOT NULL AND error_message IS NOT NULL"
    )
    kpi_type = kpi_class(normalize_message("error_message"))
    return eligible_df.withColumns(
        {"parent_type": col("trace_type"), "kpi_type": kpi_type}
    )


def count_errors(log: DataFrame, *upload_keys: str) -> DataFrame:
    """Count errors by `KPI_KEYS` within each upload, identified by the `upload_keys` columns."""
    return (
        with_kpi_keys(log)
        .groupBy(*upload_keys, *KPI_KEYS)
        .agg(count("*").alias("error_count"))
    )


def format_kpi_records(numbered_counts: DataFrame, *upload_keys: str) -> DataFrame:
    """Format error counts that already have a `trace_number` as load-ready KPI records."""
    return numbered_counts.select(
        *upload_keys,
        lit(KPI_TRACE_TYPE).alias("trace_type"),
        "trace_number",
        *KPI_KEYS,
        "error_count",
        lit(KPI_DEACTIVATED).alias("deactivated"),
    )


def build_kpi_records(log: DataFrame) -> DataFrame:
    """Build KPI records from each upload's error counts, numbered in `KPI_KEYS` order."""
    counts = count_errors(log, "source_file")
    numbered_counts = add_row_numbers(
        counts, "trace_number", KPI_KEYS, within=["source_file"]
    )
    return format_kpi_records(numbered_counts, "source_file")


def write_kpi_records(log: DataFrame, folder: str) -> DataFrame:
    """Write the output of `build_kpi_records` to a new folder as load-ready CSV, and return it."""
    records = build_kpi_records(log)
    write_csv(records, folder)
    return records


def rollup_errors(log: DataFrame) -> DataFrame:
    """Count rows and distinct records by manufacturer and KPI class, with subtotals and a total."""
    kpi_type = kpi_class(normalize_message("error_message")).alias("kpi_type")
    counts_per_record = (
        log.filter("manufacturer IS NOT NULL AND error_message IS NOT NULL")
        .groupBy("manufacturer", kpi_type, "trace_id")
        .agg(count("*").alias("error_rows"))
    )
    return aggregate_with_subtotals(
        counts_per_record,
        "manufacturer",
        "kpi_type",
        error_rows=F.sum("error_rows"),
        records=count_distinct("trace_id"),
    )


def count_daily_records(log: DataFrame) -> DataFrame:
    """Count distinct rejected `records` per manufacturer and `error_date`."""
    with_date = with_error_date(log).filter(isnotnull("trace_id"))
    return with_date.groupBy("manufacturer", "error_date").agg(
        count_distinct("trace_id").alias("records")
    )


def flag_spikes(
    log: DataFrame,
    lookback_days: int = 14,
    min_active_days: int = 3,
    min_records: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Flag daily record counts that exceed `factor` times their rolling `baseline`.

    The baseline is the mean count over the days with errors in the preceding `lookback_days`.
    """
    # Each window partition has at most one row per day, regardless of error volume.
    date_window = Window.partitionBy("manufacturer").orderBy(unix_date("error_date"))
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    records = col("records")
    active_days = count("*").over(lookback_window)
    recent_records = F.sum(records).over(lookback_window)
    is_spike = (
        (active_days >= min_active_days)
        & (records >= min_records)
        & (records * active_days > factor * recent_records)
    )
    baseline = try_divide(recent_records, active_days)
    return count_daily_records(log).withColumns(
        {"active_days": active_days, "baseline": baseline, "is_spike": is_spike}
    )
