"""Classification of error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from lotledger.functions.columns import first_match
from lotledger.rules import errors as rules


def normalize_message(message: Column | str) -> Column:
    """Derive the error type by rewriting both kinds of duplicate message to their report labels.

    Not idempotent: apply it only to raw messages, as a second pass would repeat 'Perfect'.
    """
    logical_marker = "Duplicate value of field "
    perfect_labelled = replace(
        message, lit("Duplicate with"), lit("Perfect Duplicate with")
    )
    fully_labelled = regexp_replace(
        perfect_labelled, rf"{logical_marker}[^\n]*?TR_", "Logical Duplicate with TR_"
    )
    # The substring check lets most messages skip the much slower regex.
    return when(contains(message, lit(logical_marker)), fully_labelled).otherwise(
        perfect_labelled
    )


def report_section(error_type: Column) -> Column:
    """Classify an error type by prefix as 'logical', 'perfect', 'missing' or 'unclassified'."""
    cases = (
        (error_type.startswith(prefix), name)
        for name, prefix in rules.SECTION_PREFIXES.items()
    )
    return first_match(cases, rules.UNCLASSIFIED)


def quality_class(error_type: Column) -> Column:
    """Return the data-quality class of the highest-priority rule matching the error type."""
    cases = (
        (error_type.contains(text), name)
        for text, name in rules.QUALITY_CLASSES.items()
    )
    return first_match(cases, rules.DEFAULT_QUALITY_CLASS)


def kpi_class(error_type: Column) -> Column:
    """Return the KPI category. Any error without 'Missing' in its type counts as a duplicate."""
    return when(error_type.contains("Missing"), "Missing Relationship").otherwise(
        "Duplicate"
    )


def extract_record_ids(message: Column | str) -> Column:
    """Extract the record ids from a message, in order of appearance."""
    return regexp_extract_all(message, lit("TR_[A-Za-z0-9]+"), 0)
