"""Load feed files or decoded feed rows into the catalogue store.

A file is identified by its name and modification time, and is received once, by the first job that
sees it. A merge then processes all batches received since the previous merge in one global order.
Its writes share a label, and commits are idempotent per table and label. An interrupted merge is
therefore completed by rerunning it, which every job does before receiving new files.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from lotledger.operators.joins import measure
from lotledger.operators.upserts import latest_cells
from lotledger.plans.catalogue.merge import DELIVERY_KEY, FeedRows, union_feeds
from lotledger.plans.catalogue.staging import merge_deliveries
from lotledger.plans.catalogue.store import CatalogueStore, add_row_versions
from lotledger.rules.catalogue import FEED_KEY, FEEDS, FeedSpec
from lotledger.sinks.versions import generate_label
from lotledger.sources.feeds import (
    feed_rows,
    inspect_feed_files,
    get_rejected_feed_files,
)
from lotledger.sources.landing import filter_files_by_date
from lotledger.sources.records import ACCEPTED
from lotledger.workspace import materialize, run_concurrently

FILE_KEY_COLUMNS = ["file_name", "modified_at"]


def reject_keyless_rows(store: CatalogueStore, feeds: FeedRows, label: str) -> None:
    """Write rows with a null product key to the rejected rows table, with their source metadata."""
    null_key_dfs = (
        feed_df.filter(isnull(FEED_KEY)).selectExpr(
            f"'{feed.name}' AS feed",
            *DELIVERY_KEY,
            "row_id AS position",
            "'null_key' AS reason",
            f"to_json(struct({', '.join(feed.columns)})) AS row_json",
        )
        for feed, feed_df in feeds.items()
    )
    store.rejected_rows.commit(reduce(DataFrame.union, null_key_dfs).distinct(), label)


def load_base_tables(store: CatalogueStore, feeds: FeedRows, label: str) -> None:
    """Upsert each given feed into its base table and reject rows with a null key."""

    def upsert_feed(feed: FeedSpec) -> None:
        changes_df = add_row_versions(feeds[feed].filter(isnotnull(FEED_KEY)))
        store.base[feed].commit(latest_cells(changes_df, [FEED_KEY]), label)

    upsert_tasks = (partial(upsert_feed, feed) for feed in feeds)
    run_concurrently(
        store.spark, *upsert_tasks, partial(reject_keyless_rows, store, feeds, label)
    )


def merge_backlog(store: CatalogueStore, feeds: FeedRows, label: str) -> None:
    """Merge decoded rows from both feeds, with the same result as merging each round in order."""
    merge_received(store)
    deliveries_df = union_feeds(feeds, *DELIVERY_KEY).distinct()
    run_concurrently(
        store.spark,
        partial(merge_deliveries, store, deliveries_df, feeds, label),
        partial(reject_keyless_rows, store, feeds, label),
    )


def filter_new_files(store: CatalogueStore, files: DataFrame) -> DataFrame:
    """Return files not yet received. File keys are compared before any content is read."""
    if store.received.current() is None:
        return files
    received_keys_df = store.received.read().select(*FILE_KEY_COLUMNS)
    already_received = measure(
        received_keys_df.join(files, FILE_KEY_COLUMNS, "left_semi")
    )
    return files.join(already_received.join_side, FILE_KEY_COLUMNS, "left_anti")


def receive_files(store: CatalogueStore, files: DataFrame, label: str) -> DataFrame:
    """Parse and validate a batch of landing files once, persisting it for downstream steps."""
    return store.received.commit(inspect_feed_files(files), label)


def _extract_feed_rows(received: DataFrame) -> FeedRows:
    """Explode the records of accepted files into one flat, materialized DataFrame per feed."""

    def flatten_feed(feed: FeedSpec) -> DataFrame:
        feed_df = feed_rows(received, feed, "modified_at")
        return materialize(feed_df.withColumnRenamed("record_no", "row_id"))

    feed_dfs = run_concurrently(
        received.sparkSession, *(partial(flatten_feed, feed) for feed in FEEDS)
    )
    return dict(zip(FEEDS, feed_dfs))


def _load_received_files(
    store: CatalogueStore, received: DataFrame, feeds: FeedRows, label: str
) -> None:
    run_concurrently(
        store.spark,
        partial(store.quarantine.commit, get_rejected_feed_files(received), label),
        partial(load_base_tables, store, feeds, label),
    )


def load_files(store: CatalogueStore, files: DataFrame, label: str) -> DataFrame:
    """Receive a batch, quarantine invalid files and upsert the rest into the base tables."""
    received = receive_files(store, files, label)
    _load_received_files(store, received, _extract_feed_rows(received), label)
    return received


def get_accepted_deliveries(received: DataFrame) -> DataFrame:
    """Return one delivery per accepted file, including files with no rows."""
    accepted_df = received.filter(col("verdict") == ACCEPTED)
    return accepted_df.selectExpr(
        "kind AS feed", "modified_at", "file_name AS source_file"
    )


def merge_received(store: CatalogueStore) -> None:
    """Load and merge all batches received since the last merge, writing the master once."""
    store.require_merging()
    last_received = store.received.current()
    last_merged = store.finished.current()
    if last_received is None or (
        last_merged and last_merged.label == last_received.label
    ):
        return
    received = store.received.read(after=last_merged and last_merged.label)
    label = last_received.label
    feeds = _extract_feed_rows(received)
    with store.finished.new_version(label):
        run_concurrently(
            store.spark,
            partial(
                merge_deliveries,
                store,
                get_accepted_deliveries(received).distinct(),
                feeds,
                label,
            ),
            partial(_load_received_files, store, received, feeds, label),
        )


def ingest_files(store: CatalogueStore, files: DataFrame, label_prefix: object) -> None:
    """Load and merge files that are new to the store. No batch is written if there are none."""
    merge_received(store)
    new_files = filter_new_files(store, files)
    if not new_files.isEmpty():
        receive_files(store, new_files, generate_label(label_prefix))
        merge_received(store)


def run_catalogue_ingest(
    landing_files: DataFrame, store: CatalogueStore, run_date: date
) -> None:
    """Load and merge the files modified on `run_date` that have not already been ingested."""
    ingest_files(store, filter_files_by_date(landing_files, run_date), run_date)
