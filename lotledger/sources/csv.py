"""Read large ';'-separated UTF-8 files with a common header, using Spark's CSV reader.

That reader is permissive: it drops extra cells, merges the records after an unclosed quote into
one cell, and replaces invalid bytes. This module detects each case and fails with the file's name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    url_decode,
)
from pyspark.sql.types import StructType

from lotledger.functions.columns import quoted
from lotledger.functions.delimited import (
    SEPARATOR,
    ends_inside_quotes,
    get_header,
    split_records,
)
from lotledger.operators.joins import lookup_join, measure
from lotledger.operators.ordering import add_running_totals
from lotledger.rules.uploads import LOG_COLUMNS
from lotledger.workspace import materialize_with_metrics, run_concurrently

Paths = str | list[str]

# Holds the raw text of a record whose cell count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_irregular"


class MalformedFileError(ValueError):
    """Raised when a file cannot be read without losing or corrupting data."""


def _raise_if_malformed(path: str | None, reason: str) -> None:
    if path:
        raise MalformedFileError(f"{path} has {reason}")


def _find_file_with_unclosed_quote(lines: DataFrame) -> str | None:
    """Return the path of a file that ends inside quotes, if any, without a sequential scan.

    Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    The final state therefore depends only on a file's last reset and the toggles after it.
    """
    resets_by_file = lines.filter("opens = stays_open").groupBy("path")
    last_resets = measure(
        resets_by_file.agg(F.max(struct("place", "opens")).alias("last"))
    )
    opening_lines = lookup_join(
        lines.filter("opens"), last_resets, ["path"], spread_by="place"
    )
    counts = (
        opening_lines.filter("last IS NULL OR place >= last.place")
        .groupBy("path")
        .count()
    )
    return counts.filter("count % 2 = 1").agg(F.min("path")).first()[0]


def _validate_lines(spark: SparkSession, paths: Paths, multi_line: bool) -> None:
    """Raise on invalid UTF-8 or unclosed quotes, using a scan that splits files across tasks."""
    line = col("value")
    is_valid = is_valid_utf8(line)
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("id")
    )
    candidate_lines = spark.read.text(paths, lineSep="\n").filter(
        line.contains('"') | ~is_valid
    )
    lines, metrics = materialize_with_metrics(
        candidate_lines.select(
            col("_metadata.file_path").alias("path"),
            position.alias("place"),
            is_valid.alias("is_valid"),
            ends_inside_quotes(line).alias("opens"),
            ends_inside_quotes(concat(lit('"'), line)).alias("stays_open"),
        ),
        with_bad_byte=expr("min(if(is_valid, NULL, path))"),
        with_open_line=expr("min(if(opens, path, NULL))"),
    )
    _raise_if_malformed(metrics["with_bad_byte"], "bytes that are not UTF-8")
    if not multi_line:
        _raise_if_malformed(
            metrics["with_open_line"], "a quote that does not close on its line"
        )
    elif metrics["with_open_line"]:
        _raise_if_malformed(
            _find_file_with_unclosed_quote(lines), "a quote that never closes"
        )


def _parse_records(
    spark: SparkSession, paths: Paths, multi_line: bool, options: dict
) -> DataFrame:
    """Materialize the records with leading sort keys `_split` and `_id`; raise on extra cells."""
    reader = spark.read.options(
        sep=SEPARATOR,
        header=True,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        **options,
    )
    header_schema = reader.csv(paths).schema
    schema = StructType(list(header_schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    records = reader.csv(
        paths, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    split_key = struct(
        col("_metadata.file_modification_time").alias("modified_at"),
        file_name.alias("source_file"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    has_extra_cells = size(
        get_header(split_records(col(_CORRUPT_RECORD_COLUMN)))
    ) > len(header_schema)
    materialized, metrics = materialize_with_metrics(
        records.select(
            split_key.alias("_split"),
            monotonically_increasing_id().alias("_id"),
            has_extra_cells.alias("_is_wide"),
            *map(quoted, header_schema.names),
        ),
        with_extra_cell=expr("min(if(_is_wide, _split.file_path, NULL))"),
    )
    _raise_if_malformed(
        metrics["with_extra_cell"], "a record with more cells than the header"
    )
    return materialized.drop("_is_wide")


def _read_validated_records(
    spark: SparkSession, paths: Paths, multi_line: bool, options: dict
) -> DataFrame:
    _, records = run_concurrently(
        spark,
        partial(_validate_lines, spark, paths, multi_line),
        partial(_parse_records, spark, paths, multi_line, options),
    )
    return records


def read_cells(
    spark: SparkSession, paths: Paths, multi_line: bool = True, **options: object
) -> DataFrame:
    """Read CSV files as string columns. A malformed file or a header mismatch fails the job.

    Nothing is inferred or trimmed, so '007' and 'NA' are preserved, unless reader `options` such
    as `inferSchema` or `nullValue` say otherwise. Disable `multi_line` if no cell contains a line
    break, so that each file can be split across tasks.
    """
    return _read_validated_records(spark, paths, multi_line, options).drop(
        "_split", "_id"
    )


def read_csv(
    spark: SparkSession, paths: Paths, multi_line: bool = True, **options: object
) -> DataFrame:
    """Read files like `read_cells`, prepending `row_id`, `source_file` and `modified_at`.

    `row_id` starts at 1 and is ordered by modification time, file name and position in the file.
    A task reads its split sequentially, so only the splits need sorting.
    """
    records = _read_validated_records(spark, paths, multi_line, options)
    split_aggs = (count("*").alias("size"), F.max("_id").alias("last_id"))
    splits = records.groupBy("_split").agg(*split_aggs)
    running_totals = add_running_totals(
        splits, {"last_row_id": col("size")}, ["_split"]
    )
    offsets = measure(
        running_totals.selectExpr("_split", "last_row_id - last_id AS _shift")
    )
    return lookup_join(records, offsets, ["_split"], spread_by="_id").selectExpr(
        "_id + _shift AS row_id",
        "_split.source_file",
        "_split.modified_at",
        *map(quoted, records.columns[2:]),
    )


def read_log_csv(
    spark: SparkSession, paths: Paths, multi_line: bool = True
) -> DataFrame:
    """Read exported error logs as a log table. Use for logs too large to process as uploads."""
    df = read_csv(spark, paths, multi_line)
    return df.withColumnsRenamed({"modified_at": "uploaded_at", **LOG_COLUMNS})
