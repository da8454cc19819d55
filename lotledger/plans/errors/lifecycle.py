"""Track the error lifecycle across a site's weekly uploads: new, carried over, resolved, reopened.

Each upload is a full snapshot of open errors, so a record is resolved once it stops appearing.
The uploads of one site form a series. Window partitions hold at most one row per upload, never
raw log rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lotledger.functions.columns import first_match, or_zero
from lotledger.functions.dates import parse_iso_date
from lotledger.functions.file_names import series_name
from lotledger.operators.dedupe import first_per_key
from lotledger.operators.joins import lookup_join, measure
from lotledger.plans.errors.classification import classify
from lotledger.rules.errors import OPEN_STATUS, RESOLVED_STATUS
from lotledger.sinks.versions import SnapshotTable, generate_label

REGISTER_SCHEMA = (
    "series string, trace_id string, uploads bigint, first_seen timestamp, last_seen timestamp, "
    "error_message string, error_status string, resolved_at timestamp"
)

# Inclusive upper bound, in days, of each age bucket except the oldest.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_AGE_BUCKET = "over 90"


def number_uploads(log: DataFrame) -> DataFrame:
    """Return each `source_file` with its `series`, `upload_no`, `upload_time` and `next_time`."""
    series_window = Window.partitionBy("series").orderBy("upload_time", "source_file")
    return (
        log.groupBy("source_file")
        .agg(F.min("uploaded_at").alias("upload_time"))
        .withColumn("series", series_name("source_file"))
        .withColumn("upload_no", row_number().over(series_window).cast("bigint"))
        .withColumn("next_time", lead("upload_time").over(series_window))
    )


def compare_uploads(log: DataFrame) -> DataFrame:
    """Count the open, new, carried-over, reopened and resolved records in each upload."""
    uploads = measure(number_uploads(log))
    upload_records = (
        log.filter(isnotnull("trace_id")).select("source_file", "trace_id").distinct()
    )
    record_window = Window.partitionBy("series", "trace_id").orderBy("upload_no")
    gap = col("_gap")
    metrics = {
        "open_records": count("*"),
        "new_records": count_if(gap.isNull()),
        "carried_records": count_if(gap == 1),
        "reopened_records": count_if(gap > 1),
    }
    counts = (
        lookup_join(upload_records, uploads, ["source_file"], spread_by="trace_id")
        .withColumn("_gap", col("upload_no") - lag("upload_no").over(record_window))
        .groupBy("source_file")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    series_window = Window.partitionBy("series").orderBy("upload_no")
    previous_open_records = lag("open_records", default=0).over(series_window)
    return (
        uploads.rows.join(counts, "source_file", "left")
        .select(
            "source_file",
            "series",
            "upload_no",
            *(or_zero(name).alias(name) for name in metrics),
        )
        .withColumn("resolved_records", previous_open_records - col("carried_records"))
    )


def build_error_register(log: DataFrame) -> DataFrame:
    """Return one row per series and record with its first/last seen times, message and status.

    The message comes from the latest upload in which the record appears.
    """
    df = log.filter(isnotnull("trace_id"))
    df = lookup_join(
        df, measure(number_uploads(log)), ["source_file"], spread_by="row_id"
    )
    last_occurrence = max_by(
        struct("error_message", "next_time"), struct("upload_no", bitwise_not("row_id"))
    )
    status = when(isnull("_last.next_time"), OPEN_STATUS).otherwise(RESOLVED_STATUS)
    return (
        df.groupBy("series", "trace_id")
        .agg(
            count_distinct("upload_no").alias("uploads"),
            F.min("upload_time").alias("first_seen"),
            F.max("upload_time").alias("last_seen"),
            last_occurrence.alias("_last"),
        )
        .withColumns(
            {
                "error_message": col("_last.error_message"),
                "error_status": status,
                "resolved_at": col("_last.next_time"),
            }
        )
        .drop("_last")
    )


def store_error_register(log: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the stored error register with one built from `log`, and return it."""
    table = SnapshotTable(log.sparkSession, table_path, REGISTER_SCHEMA)
    return table.commit(build_error_register(log), generate_label())


def bucket_open_errors_by_age(log: DataFrame, run_date: date) -> DataFrame:
    """Count records in each series' latest upload by manufacturer, quality class and age bucket."""
    latest_uploads = measure(
        number_uploads(log).filter(isnull("next_time")).select("source_file")
    )
    open_errors = lookup_join(
        log.filter(isnotnull("trace_id")),
        latest_uploads,
        ["source_file"],
        "row_id",
        "inner",
    )
    days_open = datediff(lit(run_date), parse_iso_date("created_at"))
    with_age = classify(open_errors).select(
        "trace_id",
        "row_id",
        "manufacturer",
        "data_quality_type",
        days_open.alias("_days"),
    )
    age = when(col("_days") >= 0, col("_days"))
    bucket_cases = [
        (age.isNull(), "unknown"),
        *((age <= max_days, name) for name, max_days in AGE_BUCKETS.items()),
    ]
    age_bucket = first_match(bucket_cases, OLDEST_AGE_BUCKET)
    return (
        first_per_key(with_age, ["trace_id"], ["row_id"])
        .filter(isnotnull("manufacturer"))
        .groupBy("manufacturer", "data_quality_type", age_bucket.alias("age_band"))
        .agg(count("*").alias("records"), F.max(age).alias("oldest_days"))
    )
