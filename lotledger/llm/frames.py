"""Helpers for materializing intermediate results and adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from lotledger.functions.columns import evaluate_once
from lotledger.workspace import make_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage and delete its shuffle files."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "corpus")
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` with `store` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_columns)), observation.get


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as columns, without downstream filters recomputing the struct."""
    temp_column = unique_column_name(rows, "record")
    fields = {name: col(temp_column)[name] for name in field_names}
    return (
        rows.withColumn(temp_column, evaluate_once(struct))
        .withColumns(fields)
        .drop(temp_column)
    )


def with_lookup_value(
    rows: DataFrame, key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the value for `key` in `lookup_df`, or null if there is no match.

    `lookup_df` must have (key, value) columns with unique keys. A shuffle hash join is used to
    avoid sorting the wide input rows.
    """
    left_key, right_key, value = (
        unique_column_name(rows, name) for name in ("own_key", "other_key", "matched")
    )
    right_df = lookup_df.toDF(right_key, value).hint("shuffle_hash")
    joined = rows.withColumn(left_key, key).join(
        right_df, col(left_key) == col(right_key), "left"
    )
    return joined.withColumn(output_column, col(value)).drop(left_key, right_key, value)
