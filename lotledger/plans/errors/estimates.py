"""Approximate aggregations over the error log, using single-pass, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    split,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from lotledger.plans.errors.kpis import with_error_date
from lotledger.plans.errors.missing_lots import explode_lots
from lotledger.sinks.versions import AppendTable, generate_label

DAILY_SKETCH_SCHEMA = (
    "manufacturer string, error_date date, error_rows bigint, sketch binary"
)

# A sketch retains about 2**13 hashes: exact up to that cardinality, about 1.1% error above it.
_SKETCH_LG_NOM_ENTRIES = 13
_QUANTILE_ACCURACY = 2_000


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Return the row count and a theta sketch of rejected records per manufacturer and day."""
    # Hash the ids first because theta sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("trace_id"), _SKETCH_LG_NOM_ENTRIES)
    return (
        with_error_date(log.filter(isnotnull("trace_id")))
        .groupBy("manufacturer", "error_date")
        .agg(count("*").alias("error_rows"), sketch.alias("sketch"))
    )


def store_daily_sketches(log: DataFrame, table_path: str) -> DataFrame:
    """Append the daily sketches of new log rows to the table, and return the full table."""
    table = AppendTable(log.sparkSession, table_path, DAILY_SKETCH_SCHEMA)
    table.commit(build_daily_sketches(log), generate_label())
    return table.read()


def estimate_affected_records(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct records per manufacturer, by month and overall (period 'all').

    A theta union retains the lowest hashes, so row order and duplicates do not affect the estimate.
    """
    month = substring(col("error_date").cast("string"), 1, len("yyyy-MM"))
    distinct_records = theta_sketch_estimate(
        theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        daily_sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("manufacturer", "period")
        .agg(F.sum("error_rows").alias("error_rows"), distinct_records.alias("records"))
    )


def estimate_age_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of error age in hours per manufacturer."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    hours = col("hours_since_error")
    estimates = percentile_approx(
        hours.cast("double"), [*quantiles.values()], _QUANTILE_ACCURACY
    )
    return (
        log.filter(isnotnull("manufacturer") & hours.rlike(r"\A[0-9]+(\.[0-9]+)?\z"))
        .groupBy("manufacturer")
        .agg(count("*").alias("aged_rows"), estimates.alias("_estimates"))
        .withColumns(
            {name: get("_estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("_estimates")
    )


def estimate_frequent_lots(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the missing lots that account for at least `min_share` of all mentions.

    False positives are possible, but no returned lot has a share below half of `min_share`.

    Each task builds a frequent-items sketch, so rare lots are never shuffled. With m counters, the
    error is at most 3.5/m of the total, which here is less than a tenth of `min_share`.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    mentions = explode_lots(log).filter("lot_value != ''")
    # Entities contain no spaces, so splitting on the first space recovers entity and lot value.
    summary = mentions.selectExpr(
        f"approx_top_k(concat(entity, ' ', lot_value), {top_k}, {max_items_tracked}) AS frequent",
        "count(*) AS total_mentions",
    )
    return (
        summary.select(inline("frequent").alias("lot", "mentions"), "total_mentions")
        .filter(col("mentions") >= cutoff * col("total_mentions"))
        .withColumn("lot", split("lot", " ", 2))
        .selectExpr(
            "lot[0] AS entity", "lot[1] AS lot_value", "mentions", "total_mentions"
        )
    )
