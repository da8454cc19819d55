"""Read a landing folder as (file_name, modified_at, content) rows.

Spark's built-in file sources are a poor fit: they skip empty files and many file names, hold the
listing in driver memory, and never reprocess a file name when streaming. Here a task lists the
folder into a table, and files are opened lazily, only for rows whose content a job needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, timestamp_micros, unix_micros

from lotledger import filesystem, tasks
from lotledger.functions.dates import is_on_utc_day
from lotledger.workspace import materialize, get_shuffle_partitions

LISTING_SCHEMA = "file_name string, modified_at timestamp"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and modification time of every file currently in `folder`."""
    list_files = partial(tasks.list_files, filesystem.qualify_path(spark, folder))
    files = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, micros bigint"
    )
    return materialize(
        files.select("file_name", timestamp_micros("micros").alias("modified_at"))
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Add each file's bytes as `content`, or null if it was removed or replaced since listing."""
    spark = listing.sparkSession
    qualified_path = filesystem.qualify_path(spark, folder)

    @arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tasks.read_files(qualified_path, batches)

    content = read(struct("file_name", unix_micros("modified_at").alias("micros")))
    repartitioned = listing.repartition(get_shuffle_partitions(spark), "file_name")
    return repartitioned.withColumn("content", content)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in `folder`. Filters on name or time skip files without opening them."""
    return with_content(list_folder(spark, folder), folder)


def filter_files_by_date(files: DataFrame, day: date) -> DataFrame:
    """Return the files modified on the given UTC date."""
    return files.filter(is_on_utc_day(col("modified_at"), day))
