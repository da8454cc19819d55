"""Parse input file names and build safe output file names from column values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
    translate,
    upper,
    when,
    xxhash64,
)

from lotledger.functions.columns import first_match
from lotledger.rules.catalogue import FEEDS

# File name length limit on common file systems.
_MAX_SEGMENT_BYTES = 255


def has_csv_extension(file_name: Column) -> Column:
    """Check whether the file name ends in '.csv', ignoring case."""
    return file_name.rlike(r"(?i)\.csv\z")


def feed_kind(file_name: Column) -> Column:
    """Return a landing file's feed, 'supplier' or 'product', or null if it matches neither."""
    return first_match(
        (upper(file_name).contains(feed.file_marker), feed.name) for feed in FEEDS
    )


def series_name(file_name: Column | str) -> Column:
    """Return the first three '_'-separated tokens, the prefix shared by all uploads from a site."""
    return substring_index(file_name, "_", 3)


def report_file_name(
    report: Column, file_name: Column, run_date: date | None, extension: str = ".csv"
) -> Column:
    """Build the report file name for an upload, including the run date if given."""
    date_suffix = [lit(run_date.isoformat())] if run_date else []
    return concat(
        concat_ws("_", report, series_name(file_name), *date_suffix), lit(extension)
    )


def sanitize_folder_name(name: Column | str) -> Column:
    """Replace each slash and backslash with '-'."""
    return translate(name, "/\\", "--")


def name_digest(name: Column | str) -> Column:
    """Return a 16-digit hex hash to disambiguate names that map to the same folder name."""
    return format_string("%016x", xxhash64(name))


def path_segment(name: Column | str) -> Column:
    """Sanitize `name` into a single non-hidden path segment, preventing path traversal.

    A name that is empty or exceeds the file system limit is replaced by its digest.
    """
    segment = regexp_replace(
        sanitize_folder_name(name), r'[\p{Cntrl}:*?"<>|]|\A[._]', "-"
    )
    is_valid_length = octet_length(name).between(1, _MAX_SEGMENT_BYTES)
    return when(is_valid_length, segment).otherwise(name_digest(name))


def stored_report_name(
    report: Column, file_name: Column, run_date: date | None, extension: str = ".csv"
) -> Column:
    """Return `report_file_name` as a path segment, hashing the upload name if it is too long."""
    name = report_file_name(report, file_name, run_date, extension)
    hashed_name = report_file_name(report, name_digest(file_name), run_date, extension)
    is_valid_length = octet_length(name) <= _MAX_SEGMENT_BYTES
    return path_segment(when(is_valid_length, name).otherwise(hashed_name))


def part_name(part_number: Column | str, extension: str = ".csv") -> Column:
    """Build the name of a numbered part file, used for outputs of unbounded size."""
    return format_string(f"part-%05d{extension}", part_number)
