"""Deduplication operators: keep the first or last row per key, or drop, flag or mask duplicates.

These use aggregations rather than window functions, so each task partially aggregates before the
shuffle and a heavily skewed key costs no more than any other. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    max_by,
    min_by,
    shiftright,
    xxhash64,
)

from lotledger.functions.columns import quoted

IS_DUPLICATE = "_is_repeat"
BLOCK = "_block"

_BLOCK_BITS = 8
_FIRST_POSITIONS = "_firsts"


def _to_struct(columns: Sequence[str]) -> Column:
    return expr(f"struct({', '.join(map(quoted, columns))})")


def _dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(_to_struct(value_columns), _to_struct(order_by)).alias(
        "_row"
    )
    return (
        rows.groupBy(*map(quoted, keys))
        .agg(selected_row)
        .selectExpr(*map(quoted, keys), "_row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with all columns and the key columns leading."""
    return _dedupe_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with all columns and the key columns leading."""
    return _dedupe_by_key(rows, keys, order_by, max_by)


def drop_all_duplicated_rows(rows: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Drop every copy of a duplicated row, comparing all columns except those in `ignore`."""
    ignored_columns = [name for name in rows.columns if name in ignore]
    key_columns = [quoted(name) for name in rows.columns if name not in ignore]
    # The hash does not affect grouping. As the leading key, it short-circuits most sort comparisons.
    return (
        rows.groupBy(xxhash64(*key_columns), *key_columns)
        .agg(
            count("*").alias("_copies"),
            first(_to_struct(ignored_columns)).alias("_rest"),
        )
        .filter("_copies = 1")
        .selectExpr(*key_columns, "_rest.*")
        .selectExpr(*map(quoted, rows.columns))
    )


def position_block(position_column: str) -> Column:
    """Return the index of the fixed-size block of consecutive positions that contains the row."""
    return shiftright(position_column, _BLOCK_BITS).alias(BLOCK)


def find_first_positions(
    rows: DataFrame, file_column: str, key_column: str, position_column: str
) -> DataFrame:
    """Collect each key's first position, grouped by file and `BLOCK`, for `is_first_occurrence`."""
    first_positions = rows.groupBy(file_column, quoted(key_column)).agg(
        F.min(position_column).alias(position_column)
    )
    return first_positions.groupBy(file_column, position_block(position_column)).agg(
        collect_list(position_column).alias(_FIRST_POSITIONS)
    )


def is_first_occurrence(position_column: str) -> Column:
    """Return whether a row is its key's first occurrence, after a join to `find_first_positions`."""
    return coalesce(array_contains(_FIRST_POSITIONS, col(position_column)), lit(False))


def flag_duplicates(
    rows: DataFrame, file_column: str, key_column: str, position_column: str
) -> DataFrame:
    """Add `IS_DUPLICATE`, which is true if an earlier row in the same file has the same key.

    `position_column` must be unique within a file. The join uses position blocks rather than the
    key, which may be skewed. Input that is already bucketed by file and `BLOCK` is not shuffled.
    """
    first_positions = find_first_positions(
        rows, file_column, key_column, position_column
    ).hint("shuffle_hash")
    rows_with_block = (
        rows
        if BLOCK in rows.columns
        else rows.select("*", position_block(position_column))
    )
    joined = rows_with_block.join(first_positions, [file_column, BLOCK], "left")
    original_columns = (quoted(name) for name in rows.columns if name != BLOCK)
    return joined.select(
        *original_columns, (~is_first_occurrence(position_column)).alias(IS_DUPLICATE)
    )


def mask_duplicates(flagged_rows: DataFrame, spared: Sequence[str]) -> DataFrame:
    """Set all columns except those in `spared` to '' in rows flagged by `flag_duplicates`."""

    def mask_expr(name: str) -> str:
        column = quoted(name)
        if name in spared:
            return column
        return f"if({IS_DUPLICATE}, '', CAST({column} AS STRING)) AS {column}"

    return flagged_rows.selectExpr(
        *(mask_expr(name) for name in flagged_rows.columns if name != IS_DUPLICATE)
    )
