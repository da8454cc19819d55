"""Streaming jobs over error log rows: running KPIs, first occurrences and episodes.

Weekly exports repeat errors that are months old, and some rows are dated decades in the future.
Any watermark would therefore drop valid rows, so none is set and state is kept indefinitely.
`build_session` configures the RocksDB state store, so state need not fit in executor memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    datediff,
    struct,
    unix_date,
    when,
)

from lotledger.functions.messages import normalize_message, report_section
from lotledger.operators.dedupe import last_per_key
from lotledger.plans.errors.kpis import KPI_KEYS, with_error_date, with_kpi_keys
from lotledger.sinks.versions import AppendTable, SnapshotTable, UpsertTable
from lotledger.streaming.runner import process_available, upsert_aggregate_updates


def kpi_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the target table of `count_errors`. Counts only grow, so the highest is the latest."""
    schema = (
        "parent_type string, manufacturer string, error_date date, kpi_type string, "
        "error_count bigint, last_uploaded_at timestamp"
    )
    keep_latest = partial(last_per_key, keys=KPI_KEYS, order_by=["error_count"])
    return UpsertTable(spark, folder, schema, keep_latest)


def count_errors(log: DataFrame, table: UpsertTable, checkpoint_folder: str) -> None:
    """Maintain running error counts per record type, manufacturer, day and KPI type."""
    counts = (
        with_kpi_keys(log)
        .groupBy(*KPI_KEYS)
        .agg(
            count("*").alias("error_count"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    upsert_aggregate_updates(counts, table, checkpoint_folder)


def get_new_errors_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the target table of `raise_new_errors`."""
    schema = (
        "trace_id string, error_message string, section string, row_id bigint, "
        "source_file string, manufacturer string, raised_at timestamp"
    )
    return AppendTable(spark, folder, schema)


def raise_new_errors(
    log: DataFrame, table: AppendTable, checkpoint_folder: str
) -> None:
    """Append each (trace_id, error_message) pair once, in the first micro-batch that contains it.

    Deduplicates by aggregation because `dropDuplicates` would shuffle every duplicate to one task.
    In a stream, `current_timestamp` is the batch timestamp and is stable across replays, so a pair
    is new exactly when its first-seen and last-seen timestamps are equal.
    """
    first_row = F.min(struct("row_id", "source_file", "manufacturer"))
    distinct_errors = (
        log.filter("trace_id IS NOT NULL AND error_message IS NOT NULL")
        .withColumn("seen_at", current_timestamp())
        .groupBy("trace_id", "error_message")
        .agg(
            first_row.alias("first_row"),
            F.min("seen_at").alias("raised_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )
    section = report_section(normalize_message("error_message")).alias("section")
    new_errors = distinct_errors.filter("raised_at = last_seen_at").select(
        "*", "first_row.*", section
    )
    upsert_aggregate_updates(new_errors, table, checkpoint_folder)


def episodes_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the target table of `track_episodes`."""
    schema = "manufacturer string, first_day date, last_day date, error_rows bigint"
    return SnapshotTable(spark, folder, schema)


def extend_episodes(episodes: DataFrame, log: DataFrame) -> DataFrame:
    """Add log rows to episodes of consecutive days, merging adjacent or overlapping intervals."""
    daily_counts = with_error_date(log).groupBy("manufacturer", "error_date").count()
    intervals = episodes.union(
        daily_counts.select("manufacturer", "error_date", "error_date", "count")
    )
    # A manufacturer has at most two intervals per calendar day, regardless of its row count.
    date_window = Window.partitionBy("manufacturer").orderBy("first_day")
    range_window = Window.partitionBy("manufacturer").orderBy(unix_date("first_day"))
    prev_max_end = F.max("last_day").over(
        range_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    episode_start = when(
        prev_max_end.isNull() | (datediff("first_day", prev_max_end) > 1),
        col("first_day"),
    )
    return (
        intervals.withColumn("opening_day", episode_start)
        .withColumn("first_day", F.max("opening_day").over(date_window))
        .groupBy("manufacturer", "first_day")
        .agg(
            F.max("last_day").alias("last_day"), F.sum("error_rows").alias("error_rows")
        )
    )


def track_episodes(
    log: DataFrame, table: SnapshotTable, checkpoint_folder: str
) -> None:
    """Maintain each manufacturer's runs of consecutive error days. A late row can merge two."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.update(label, partial(extend_episodes, log=batch_df))

    process_available(log, checkpoint_folder, process_batch)
