"""Parse and validate uploaded error logs, stored in a binary column, each with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    exists,
    lit,
    lower,
    size,
    transform,
    when,
)

from lotledger.functions.columns import evaluate_once, first_match, string_array_literal
from lotledger.functions.delimited import get_data_records, get_header, split_records
from lotledger.functions.encodings import decode_utf8, strip_bom
from lotledger.functions.file_names import has_csv_extension
from lotledger.operators.ordering import add_row_numbers
from lotledger.rules import uploads as rules
from lotledger.sources.landing import list_folder, with_content
from lotledger.sources.records import ACCEPTED


def read_upload_folder(spark: SparkSession, folder: str, report_kind: str) -> DataFrame:
    """Read a folder's files as uploads for `report_kind`, numbered in file name order."""
    numbered_files = add_row_numbers(
        list_folder(spark, folder), "upload_id", ["file_name"]
    )
    return with_content(numbered_files, folder).select(
        "upload_id",
        "file_name",
        lit(report_kind).alias("report_kind"),
        col("modified_at").alias("uploaded_at"),
        "content",
    )


def _has_invalid_header(header: Column, report_kind: Column) -> Column:
    def is_missing_any(required: tuple[str, ...]) -> Column:
        return size(array_except(string_array_literal(required), header)) > 0

    return (
        exists(header, lambda name: name.isNull())
        | (size(array_distinct(transform(header, lower))) < size(header))
        | is_missing_any(rules.REQUIRED_HEADERS)
        | (
            (report_kind == rules.TRIAGE)
            & is_missing_any(rules.TRIAGE_REQUIRED_HEADERS)
        )
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Parse and validate each upload independently, so a bad file blocks no others.

    Adds `verdict`, which is 'accepted' or the first failed check. Accepted uploads get their
    `header`, data `records` and `record_count`; only rejected uploads keep their `content`.
    """
    content = col("content")
    parsed = col("_parsed")
    is_csv = has_csv_extension(col("file_name"))
    text = when(is_csv, decode_utf8(strip_bom(content)))
    rejection_rules = [
        (~is_csv, "extension"),
        (decode_utf8(content).isNull(), "encoding"),
        (parsed.isNull(), "malformed"),
        (size(parsed) < 2, "empty"),
        (_has_invalid_header(get_header(parsed), col("report_kind")), "header"),
    ]
    is_accepted = col("verdict") == ACCEPTED
    return (
        uploads.withColumn("_parsed", evaluate_once(split_records(text)))
        .withColumn("verdict", first_match(rejection_rules, ACCEPTED))
        .withColumns(
            {
                "header": when(is_accepted, get_header(parsed)),
                "records": when(is_accepted, get_data_records(parsed)),
                "record_count": when(is_accepted, size(parsed) - 1).cast("bigint"),
                "content": when(~is_accepted, content),
            }
        )
        .drop("_parsed")
    )


def get_accepted_uploads(inspected_uploads: DataFrame) -> DataFrame:
    """Return the uploads that passed validation."""
    return inspected_uploads.filter(col("verdict") == ACCEPTED).drop(
        "verdict", "content"
    )


def get_rejected_uploads(inspected_uploads: DataFrame) -> DataFrame:
    """Return the rejected uploads with their original columns and the rejection `reason`."""
    rejected_uploads = inspected_uploads.filter(col("verdict") != ACCEPTED)
    return rejected_uploads.drop("header", "records", "record_count").withColumnRenamed(
        "verdict", "reason"
    )
