"""Helpers for ordering documents and finding repeat occurrences of text in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, xxhash64

from lotledger.llm.frames import store


def document_key(id_column: str, text_column: str) -> Column:
    """Build the key that identifies and sorts documents: id (nulls last), then text hash.

    Rows with the same id and text hash are treated as one document and get the same result.
    """
    return struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def find_repeat_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return every occurrence of each unit except the first.

    Expects a materialized DataFrame with `unit`, `document` and `position` columns.
    """
    location = struct("document", "position")
    first_occurrences = store(
        occurrences.groupBy("unit")
        .agg(F.min(location).alias("first_place"), count("*").alias("times"))
        .filter("times > 1")
        .drop("times")
    )
    return (
        occurrences.join(first_occurrences, "unit")
        .filter(location != col("first_place"))
        .drop("first_place")
    )
