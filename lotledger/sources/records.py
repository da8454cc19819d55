"""Explode parsed files (one row per file, with a `records` array) into one row per record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from lotledger.functions.columns import quoted, sql_text

# The `verdict` value for a file that passed validation.
ACCEPTED = "accepted"


def explode_records(files: DataFrame, kept: Sequence[str | Column]) -> DataFrame:
    """Return one row per record: its file's `kept` columns, a 1-based `record_no` and `cells`.

    The `kept` columns are evaluated once per file, not once per record.
    """
    projected = files.select(*kept, "records")
    exploded = projected.select("*", posexplode("records").alias("record_no", "cells"))
    return exploded.drop("records").withColumn("record_no", expr("record_no + 1L"))


def extract_named_columns(
    files: DataFrame,
    header: str,
    wanted: Mapping[str, str],
    kept: Sequence[str | Column],
) -> DataFrame:
    """Apply `explode_records` and add a column for each `wanted` header, matched by name.

    `wanted` maps a name in the `header` array to an output column, null if the file lacks it.
    """
    indices_sql = ", ".join(
        f"int(array_position({header}, {sql_text(name)})) - 1" for name in wanted
    )
    records = explode_records(files, [*kept, expr(f"array({indices_sql}) AS _places")])
    column_exprs = (
        f"get(cells, _places[{index}]) AS {quoted(column)}"
        for index, column in enumerate(wanted.values())
    )
    return records.selectExpr("*", *column_exprs).drop("_places")
