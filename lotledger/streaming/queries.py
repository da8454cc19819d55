"""Named queries that replay a stored table through a streaming job and return its final table.

Each table is replayed in several periods, and the job restarts from its checkpoint between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger import schemas
from lotledger.operators.upserts import drop_version_columns
from lotledger.plans.catalogue.inputs import read_feeds, create_scratch_store
from lotledger.rules.catalogue import FEEDS, SUPPLIER_FEED
from lotledger.sources.tables import read_table
from lotledger.streaming import errors, feeds, registry
from lotledger.streaming.replay import ReplayTable, replay
from lotledger.streaming.unpaired import UnpairedRowMonitor
from lotledger.workspace import make_scratch_path

# Table name -> (stream schema, column that gives the arrival order).
_STREAM_SOURCES = {
    "error_log": (schemas.ERROR_LOG, "uploaded_at"),
    "landing_files": (schemas.LANDING_FILES, "modified_at"),
    "registry_pages": (schemas.REGISTRY_PAGES, "page_id"),
}


def _replay_into(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., None],
    target: object,
) -> None:
    schema, arrival_col = _STREAM_SOURCES[table]
    folder = make_scratch_path(spark, "replay")
    replay(
        [ReplayTable(read_table(spark, data_dir, table), schema)],
        arrival_col,
        f"{folder}/inbox",
        lambda stream_df: job(stream_df, target, f"{folder}/checkpoint"),
    )


def stream_error_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily error counts across all uploads, updated incrementally as log rows arrive."""
    table = errors.kpi_table(spark, make_scratch_path(spark, "kpi"))
    _replay_into(spark, data_dir, "error_log", errors.count_errors, table)
    return table.read()


def stream_new_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each error, deduplicated across exports."""
    table = errors.get_new_errors_table(spark, make_scratch_path(spark, "new-errors"))
    _replay_into(spark, data_dir, "error_log", errors.raise_new_errors, table)
    return table.read().drop("raised_at")


def stream_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's runs of consecutive days with errors, including late data."""
    table = errors.episodes_table(spark, make_scratch_path(spark, "episodes"))
    _replay_into(spark, data_dir, "error_log", errors.track_episodes, table)
    return table.read()


def stream_registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's status and listing dates, updated as registry pages arrive."""
    table = registry.get_listings_table(spark, make_scratch_path(spark, "listings"))
    _replay_into(spark, data_dir, "registry_pages", registry.track_listings, table)
    return registry.get_current_statuses(
        read_table(spark, data_dir, "product_master"), table.read()
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert arriving landing files into both base tables and return the supplier base table."""
    store = create_scratch_store(spark, data_dir)
    _replay_into(spark, data_dir, "landing_files", feeds.load_arriving_files, store)
    return drop_version_columns(store.base[SUPPLIER_FEED].read())


def stream_paired_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table, merged each time files from both feeds have arrived."""
    store = create_scratch_store(spark, data_dir, "master")
    _replay_into(spark, data_dir, "landing_files", feeds.merge_arriving_files, store)
    return store.master.read()


def stream_unpaired_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for feed rows with no match in the other feed within three days."""
    folder = make_scratch_path(spark, "unpaired")
    monitor = UnpairedRowMonitor(spark, folder)
    feed_dfs = read_feeds(spark, data_dir)
    replay(
        [
            ReplayTable(feed_dfs[feed], schemas.build_feed_schema(feed))
            for feed in FEEDS
        ],
        "modified_at",
        f"{folder}/inbox",
        lambda *streams: monitor.watch(
            dict(zip(FEEDS, streams)), f"{folder}/checkpoint"
        ),
    )
    monitor.finish()
    return monitor.alerts.read()
