"""Writers for files with data-driven names and layouts.

Spark's built-in writers generate their own file names and use one schema for all files in a job,
but user-facing files need custom names and headers. The content is therefore built with column
expressions, repartitioned by file path and sorted, so tasks only have to stream it to storage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from lotledger import filesystem, tasks
from lotledger.workspace import materialize, get_shuffle_partitions

logger = logging.getLogger(__name__)


class UnreachableFolderError(OSError):
    """Raised when Spark can access a folder but the tasks that write named files cannot."""


def require_reachable(spark: SparkSession, folder: str) -> None:
    """Create `folder` and probe it from one task, so the job fails fast if it is unreachable.

    Tasks use PyArrow, which does not share Spark's credentials or support all of its file systems.
    """
    folder_uri = filesystem.qualify_path(spark, str(folder))
    filesystem.make_folder(spark, folder_uri)
    probe = partial(tasks.probe_folder, folder_uri)
    if (
        errors := spark.range(1, numPartitions=1)
        .mapInArrow(probe, "fault string")
        .collect()
    ):
        raise UnreachableFolderError(
            f"executors cannot reach {folder_uri}: {errors[0].fault}"
        )


def _write(
    chunks: DataFrame,
    folder: str,
    write_fn: Callable[..., None],
    summary: Mapping[str, str],
) -> DataFrame:
    folder_uri = filesystem.qualify_path(chunks.sparkSession, folder)
    listing_schema = chunks.selectExpr(
        "path", *summary, "0L AS size_bytes"
    ).schema.toNullable()
    # Per-file overhead dominates for small files, so AQE must not coalesce partitions by size.
    return materialize(
        chunks.repartition(get_shuffle_partitions(chunks.sparkSession), "path")
        .sortWithinPartitions("path", "member", "position")
        .selectExpr("path", "member", "CAST(content AS BINARY) AS content", *summary)
        .mapInArrow(
            partial(tasks.write_files, folder_uri, write_fn, summary), listing_schema
        )
    )


def write_named_files(chunks: DataFrame, folder: str, **summary: str) -> DataFrame:
    """Write (path, position, content) rows as one file per path under `folder`.

    Text is encoded as UTF-8. Returns each written `path` with its `size_bytes` and the 'sum' or
    'max' of each column named in `summary`. Each file is written by a single task, so callers
    should split unbounded outputs across multiple paths. Input that is already partitioned by
    `path` is not shuffled again.
    """
    return _write(
        chunks.withColumn("member", lit("")), folder, tasks.fill_plain_file, summary
    )


def write_zip_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Like `write_named_files`, but each path is a ZIP archive and `member` is the entry name."""
    return _write(chunks, folder, tasks.fill_zip_file, {})


def move_named_files(files_df: DataFrame, source: str, target: str) -> None:
    """Move the files listed as (file_name, modified_at) rows from `source` to `target`.

    Both folders must exist and be on the same file system.
    """
    folder_uris = (
        filesystem.qualify_path(files_df.sparkSession, folder)
        for folder in (source, target)
    )
    distinct_files_df = files_df.select(
        "file_name", unix_micros("modified_at").alias("micros")
    ).distinct()
    results_df = distinct_files_df.mapInArrow(
        partial(tasks.move_files, *folder_uris), "clashes bigint"
    )
    if collision_count := results_df.agg(F.sum("clashes")).first()[0]:
        logger.warning(
            "%d names were taken in %s; those files are in subfolders",
            collision_count,
            target,
        )
