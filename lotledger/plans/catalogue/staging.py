"""Incremental merge: closed rounds are upserted into the master and the open round stays staged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lotledger.operators.joins import measure
from lotledger.operators.pairing import assign_merge_rounds
from lotledger.operators.upserts import latest_cells, ensure_column_versions
from lotledger.plans.catalogue import merge
from lotledger.plans.catalogue.store import CatalogueStore, add_row_versions
from lotledger.rules.catalogue import FEED_KEY, FeedSpec
from lotledger.workspace import run_concurrently


def _assign_first_round(df: DataFrame) -> DataFrame:
    return df.withColumn("round_no", lit(1).cast("bigint"))


class _Batch:
    """A batch with its merge rounds assigned. Rows staged by earlier batches belong to round 1.

    Stored state is read as of before the batch's label, so a retry sees the same input.
    """

    def __init__(
        self,
        store: CatalogueStore,
        deliveries: DataFrame,
        feeds: merge.FeedRows,
        label: str,
    ):
        self.store = store
        self.label = label
        self.left_over = {
            feed: store.staging[feed].read(before=label) for feed in feeds
        }
        self.waiting = store.waiting.read(before=label)
        self.waiting_feed = next((row.feed for row in self.waiting.take(1)), None)

        order_by = merge.DELIVERY_ORDER
        self.rounds = assign_merge_rounds(
            deliveries, "feed", order_by, self.waiting_feed
        )
        self.deliveries = measure(self.rounds.deliveries.drop("is_merged"))
        self.rows = merge.with_round_numbers(feeds, self.deliveries)
        self.is_closed = col("round_no") <= self.rounds.closed

    def _staged(self, feed: FeedSpec, round_filter: Column) -> DataFrame:
        df = add_row_versions(self.rows[feed])
        if feed.name == self.waiting_feed:
            df = _assign_first_round(self.left_over[feed]).unionByName(
                ensure_column_versions(df)
            )
        return latest_cells(df.filter(round_filter), [FEED_KEY, "round_no"])

    def write_master(self) -> None:
        """Upsert all closed rounds into the master at once. Skip the write if there are none."""
        if self.rounds.closed:
            staged = {feed: self._staged(feed, self.is_closed) for feed in self.rows}
            upsert = partial(
                merge.apply_changes, changes=merge.compute_net_changes(staged)
            )
            self.store.master.update(self.label, upsert)

    def write_staging(self, feed: FeedSpec) -> None:
        """Write the open round's rows to staging. Only the waiting feed has any."""
        table = self.store.staging[feed]
        is_waiting = feed.name == self.rounds.waiting
        open_round_df = (
            self._staged(feed, ~self.is_closed) if is_waiting else table.empty()
        )
        table.commit(open_round_df, self.label)

    def write_waiting(self) -> None:
        """Write the open round's deliveries to the `waiting` table."""
        deliveries = _assign_first_round(self.waiting).unionByName(self.deliveries.rows)
        self.store.waiting.commit(deliveries.filter(~self.is_closed), self.label)


def merge_deliveries(
    store: CatalogueStore, deliveries: DataFrame, feeds: merge.FeedRows, label: str
) -> None:
    """Merge the rounds closed by `deliveries` into the master, and stage the open round."""
    batch = _Batch(store, deliveries, feeds, label)
    staging_tasks = (partial(batch.write_staging, feed) for feed in feeds)
    run_concurrently(
        store.spark, batch.write_master, batch.write_waiting, *staging_tasks
    )
