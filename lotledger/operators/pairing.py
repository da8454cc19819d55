"""Group two kinds of delivery into merge rounds without a sequential scan.

A round closes as soon as it contains both kinds. This can be computed in parallel because a repeat
(a delivery of the same kind as the previous one) never closes a round and always leaves a round of
its own kind open. Until the next repeat the kinds alternate, and every delivery of the other kind
closes a round. The only state needed is therefore the kind of the latest repeat, the "opener".
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from lotledger.operators.ordering import SLICE, assign_ordered_slices

_SLICE_START_SCHEMA = pa.schema(
    {SLICE: pa.int32(), "_first_opener": pa.string(), "_closed": pa.int64()}
)


class MergeRounds(NamedTuple):
    """Deliveries with `round_no` and `is_merged`, the closed round count, and the pending kind."""

    deliveries: DataFrame
    closed: int
    waiting: str | None


def _propagate_slice_state(
    summaries: list[Row], pending_kind: str | None
) -> tuple[pa.Table, int, str | None]:
    """Return each slice's initial opener and closed count, the final count and the pending kind."""
    initial_states = []
    opener = pending_kind
    previous_kind = pending_kind
    closed_count = 0
    for summary in summaries:
        if previous_kind in (None, summary.first_kind):
            opener = summary.first_kind
        initial_states.append(
            {SLICE: summary[SLICE], "_first_opener": opener, "_closed": closed_count}
        )
        # Kinds alternate until the slice's first repeat, so every second delivery closes a round.
        closed_count += (summary.before_repeat + (summary.first_kind != opener)) // 2
        closed_count += summary.closed_after_repeat
        opener = summary.last_opener or opener
        previous_kind = summary.last_kind
    final_pending_kind = previous_kind if previous_kind == opener else None
    return (
        pa.Table.from_pylist(initial_states, _SLICE_START_SCHEMA),
        closed_count,
        final_pending_kind,
    )


def assign_merge_rounds(
    deliveries_df: DataFrame,
    kind_col: str,
    order_by: Sequence[str],
    pending_kind: str | None = None,
) -> MergeRounds:
    """Assign merge round numbers starting at 1. `kind_col` must hold one of two values.

    `pending_kind` is the kind that a previous run left in an open round, which becomes round 1.
    """
    slice_window = Window.partitionBy(SLICE).orderBy(*order_by)
    current_kind = col(kind_col)
    sort_key = struct(*order_by)
    repeated_kind = when(current_kind == lag(kind_col).over(slice_window), current_kind)
    sliced_df = assign_ordered_slices(deliveries_df, order_by).rows.withColumn(
        "_opener", last(repeated_kind, ignorenulls=True).over(slice_window)
    )
    # Safe to collect: one row per slice, bounded by the number of shuffle partitions.
    summaries_df = sliced_df.groupBy(SLICE).agg(
        min_by(kind_col, sort_key).alias("first_kind"),
        max_by(kind_col, sort_key).alias("last_kind"),
        max_by("_opener", sort_key).alias("last_opener"),
        count_if(isnull("_opener")).alias("before_repeat"),
        count_if(current_kind != col("_opener")).alias("closed_after_repeat"),
    )
    initial_states, closed_count, final_pending_kind = _propagate_slice_state(
        sorted(summaries_df.collect()), pending_kind
    )
    closes_round = current_kind != coalesce("_opener", "_first_opener")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_df = (
        sliced_df.join(
            broadcast(deliveries_df.sparkSession.createDataFrame(initial_states)), SLICE
        )
        .withColumn(
            "round_no",
            col("_closed") + count_if(closes_round).over(preceding_window) + 1,
        )
        .select(
            *deliveries_df.columns,
            "round_no",
            (col("round_no") <= closed_count).alias("is_merged"),
        )
    )
    return MergeRounds(numbered_df, closed_count, final_pending_kind)
