"""Alerts for feed rows with no match in the other feed within the pairing window.

A stream-stream join would produce every pair of a product's rows. Instead, each feed is first
aggregated into the time ranges it covers, and each row joins to the one range that can contain it.
Rows that can still be matched are persisted in a state table between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
)

from lotledger.functions.columns import recode
from lotledger.operators.joins import salted_join
from lotledger.plans.catalogue.merge import FeedRows, union_feeds
from lotledger.rules.catalogue import FEED_KEY, PRODUCT_FEED, SUPPLIER_FEED
from lotledger.sinks.versions import AppendTable, SnapshotTable
from lotledger.streaming.runner import process_available

_ALERTS_SCHEMA = f"feed string, row_id bigint, {FEED_KEY} string, source_file string, modified_at timestamp"
_OTHER_FEED = {
    SUPPLIER_FEED.name: PRODUCT_FEED.name,
    PRODUCT_FEED.name: SUPPLIER_FEED.name,
}


def mark_paired(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Set `is_paired` where the other feed has a row for the same product within `max_gap`.

    Rows are grouped into time buckets of that length. A row of the other feed in the same bucket
    always matches. Only the last row of the previous bucket and the first of the next need checking.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    event_micros = unix_micros("modified_at")
    join_keys = ["feed", FEED_KEY, "_bucket"]
    bucketed_df = df.withColumn(
        "_bucket", event_micros - pmod(event_micros, gap_micros)
    )
    offset = col("_step")
    bounds_df = (
        bucketed_df.withColumn("_step", explode(lit([-1, 0, 1]).cast("array<bigint>")))
        .withColumns(
            {
                "feed": recode(col("feed"), _OTHER_FEED),
                "_bucket": col("_bucket") + offset * gap_micros,
            }
        )
        .groupBy(*join_keys)
        .agg(
            F.max(when(offset >= 0, event_micros + gap_micros)).alias("_paired_until"),
            F.min(when(offset < 0, event_micros - gap_micros)).alias("_paired_from"),
        )
    )
    has_match = (event_micros <= col("_paired_until")) | (
        event_micros >= col("_paired_from")
    )
    return (
        salted_join(bucketed_df, bounds_df, join_keys, spread_by="row_id")
        .withColumn("is_paired", col("is_paired") | coalesce(has_match, lit(False)))
        .select(*df.columns)
    )


def _is_pairing_window_closed(df: DataFrame, max_gap: timedelta) -> Column:
    """Check whether the other feed's latest event time is more than `max_gap` past each row."""
    watermarks = {
        feed: df.filter(col("feed") == other_feed).agg(F.max("modified_at")).scalar()
        for feed, other_feed in _OTHER_FEED.items()
    }
    elapsed_micros = unix_micros(recode(col("feed"), watermarks)) - unix_micros(
        "modified_at"
    )
    return coalesce(elapsed_micros > max_gap // timedelta(microseconds=1), lit(False))


class UnpairedRowMonitor:
    """Appends unpaired rows from both feeds to `alerts`. Each feed must arrive in time order."""

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=72)
    ):
        self.patience = max_gap
        self.alerts = AppendTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._recent = SnapshotTable(
            spark,
            f"{folder}/recent",
            f"{_ALERTS_SCHEMA}, is_paired boolean, is_decided boolean",
        )

    def watch(self, feeds: FeedRows, checkpoint_folder: str) -> None:
        """Process new rows from both streams and alert on unpaired rows whose window has closed."""
        df = union_feeds(feeds, "row_id", FEED_KEY, "source_file", "modified_at")
        process_available(
            df.filter(isnotnull(FEED_KEY)), checkpoint_folder, self._take_in
        )

    def finish(self) -> None:
        """Treat both streams as ended for now and alert on all pending unpaired rows."""
        if latest_version := self._recent.current():
            label = f"{latest_version.label.removesuffix('-end')}-end"
            self._decide(label, lambda df: df.withColumn("is_decided", lit(True)))

    def _take_in(self, batch_df: DataFrame, label: str) -> None:
        def update_state(pending_df: DataFrame) -> DataFrame:
            df = pending_df.unionByName(batch_df.withColumn("is_paired", lit(False)))
            is_decided = _is_pairing_window_closed(df, self.patience)
            return mark_paired(df, self.patience).withColumn("is_decided", is_decided)

        self._decide(label, update_state)

    def _decide(
        self, label: str, update_state: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `update_state` to the pending rows, persist them, then commit resulting alerts."""
        state_df = self._recent.update(
            label,
            lambda df: update_state(df.filter("NOT is_decided").drop("is_decided")),
        )
        self.alerts.commit(state_df.filter("is_decided AND NOT is_paired"), label)
