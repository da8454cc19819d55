"""Row numbers, running totals and value runs over groups of any size, up to the whole table.

A plain window processes each group in a single task. These operators instead range-partition the
rows into slices of similar size, process each slice independently, and then adjust the results
across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lotledger.functions.columns import or_zero, quoted
from lotledger.workspace import materialize_with_metrics

SLICE = "_slice"
_PIECE = "_piece"


class SlicedRows(NamedTuple):
    """A DataFrame with a `SLICE` column, and whether it spans multiple slices."""

    rows: DataFrame
    are_several: bool


def assign_ordered_slices(
    df: DataFrame, order_by: Sequence[str | Column]
) -> SlicedRows:
    """Add `SLICE`, a range partition ID that is non-decreasing in `order_by` order.

    There is at most one slice per shuffle partition. Range boundaries are sampled, so the result
    is materialized to ensure that every consumer sees the same boundaries.
    """
    sliced_df = df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    materialized_df, metrics = materialize_with_metrics(
        sliced_df, last_slice=F.max(SLICE)
    )
    return SlicedRows(materialized_df, bool(metrics["last_slice"]))


def _compute_slice_offsets(
    sliced_df: DataFrame, total_cols: Iterable[str], within: Sequence[str]
) -> DataFrame:
    """Compute each (slice, group) offset as the sum over the group's preceding slices.

    Only groups that cross a slice boundary have offsets, so there is at most one row per slice.
    """
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.groupBy(_PIECE, SLICE, *within)
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .select(
            _PIECE,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in total_cols
            ),
        )
        .dropna()
    )


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `totals`.

    `order_by` must be unique within a group. Null amounts are treated as 0.
    """
    slices = assign_ordered_slices(df, [*within, *order_by])
    amounts = {name: or_zero(amount) for name, amount in totals.items()}
    sliced_df = slices.rows.withColumns({_PIECE: struct(SLICE, *within), **amounts})
    slice_window = Window.partitionBy(SLICE, *within).orderBy(*order_by)
    running_sums = {
        name: F.sum(name).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in totals
    }
    if slices.are_several:
        sliced_df = sliced_df.join(
            broadcast(_compute_slice_offsets(sliced_df, totals, within)), _PIECE, "left"
        )
        running_sums = {
            name: local_sum + or_zero(f"_before_{name}")
            for name, local_sum in running_sums.items()
        }
    return sliced_df.withColumns(running_sums).selectExpr(
        *map(quoted, [*df.columns, *totals])
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers 1..n in `order_by` order, per group or over the whole table."""
    return add_running_totals(df, {output_col: lit(1)}, order_by, within)


def _find_cross_slice_runs(sliced_df: DataFrame) -> DataFrame:
    """For each (slice, key), summarize the runs that start in earlier or later slices.

    Only keys that cross a slice boundary are returned, so there are at most two rows per slice.
    """
    key_window = Window.partitionBy("key").orderBy(SLICE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc(SLICE))
    is_continued = col("first_value").eqNullSafe(lag("last_value").over(key_window))
    runs_started = expr("changes + if(is_continued, 0, 1)")
    first_run_start = expr("if(is_continued, first_change, first_position)")
    return (
        sliced_df.groupBy(SLICE, "key")
        .agg(
            min_by("value", "position").alias("first_value"),
            max_by("value", "position").alias("last_value"),
            F.min("position").alias("first_position"),
            F.min(when(col("is_change"), col("position"))).alias("first_change"),
            count_if("is_change").alias("changes"),
        )
        .withColumn("is_continued", is_continued)
        .withColumn("runs_before", F.sum(runs_started).over(preceding_window))
        .withColumn("later_start", F.min(first_run_start).over(following_window))
        .filter("runs_before IS NOT NULL OR later_start IS NOT NULL")
        .select(SLICE, "key", "is_continued", "runs_before", "later_start")
    )


def find_value_runs(df: DataFrame) -> DataFrame:
    """Collapse (key, position, value) rows into runs of consecutive equal values per key.

    Returns (key, run_no, value, start, next_start). Inputs must be non-null, and positions must be
    unique per key. `next_start` is null for a key's last run.
    """
    slices = assign_ordered_slices(
        df.toDF("key", "position", "value"), ["key", "position"]
    )
    slice_window = Window.partitionBy(SLICE, "key").orderBy("position")
    sliced_df = slices.rows.withColumn(
        "is_change", col("value") != lag("value").over(slice_window)
    )
    return (
        sliced_df.join(
            broadcast(_find_cross_slice_runs(sliced_df)), [SLICE, "key"], "left"
        )
        .filter("coalesce(is_change, NOT is_continued, true)")
        .select(
            "key",
            (row_number().over(slice_window) + or_zero("runs_before")).alias("run_no"),
            "value",
            col("position").alias("start"),
            coalesce(lead("position").over(slice_window), "later_start").alias(
                "next_start"
            ),
        )
    )
