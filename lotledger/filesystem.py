"""File and folder helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def find_subfolders_with_file(
    spark: SparkSession, folder: str, file_name: str
) -> set[str]:
    """Return the names of the subfolders that contain `file_name`, using a single glob."""
    pattern = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + f"/*/{file_name}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(hadoop_path)
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
