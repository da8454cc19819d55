"""Classify log rows by error type, report section and data-quality class."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
)

from lotledger.functions.columns import evaluate_once
from lotledger.functions.messages import (
    normalize_message,
    quality_class,
    report_section,
)
from lotledger.rules.errors import UNCLASSIFIED


def classify(log: DataFrame) -> DataFrame:
    """Add `error_type`, `section` and `data_quality_type` columns derived from `error_message`."""
    error_type = col("error_type")
    with_error_type = log.withColumn(
        "error_type", evaluate_once(normalize_message("error_message"))
    )
    return with_error_type.withColumns(
        {
            "section": report_section(error_type),
            "data_quality_type": quality_class(error_type),
        }
    )


def group_unclassified(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Group unclassified messages by log name and message pattern, with numbers masked."""
    columns = ("row_id", "source_file", "trace_id", "error_message")
    tagged_dfs = (
        log.select(lit(name).alias("log_name"), *columns) for name, log in logs.items()
    )
    return (
        classify(reduce(DataFrame.union, tagged_dfs).filter(isnotnull("error_message")))
        .filter(col("section") == UNCLASSIFIED)
        .groupBy(
            "log_name", regexp_replace("error_message", "[0-9]+", "#").alias("pattern")
        )
        .agg(
            count("*").alias("error_rows"),
            count_distinct("trace_id").alias("records"),
            count_distinct("source_file").alias("uploads"),
            min_by("error_message", "row_id").alias("example"),
        )
    )
