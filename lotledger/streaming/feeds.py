"""Streaming ingestion of feed files into the catalogue, from a table or a landing folder.

All state is in the `CatalogueStore`, shared with the batch jobs. A file is identified by its name
and modification time, so senders can reuse names and no job reprocesses a file ingested by another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger import filesystem
from lotledger.plans.catalogue.ingest import (
    load_files,
    merge_received,
    receive_files,
    filter_new_files,
)
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.sinks.files import move_named_files, require_reachable
from lotledger.sources.landing import LISTING_SCHEMA, list_folder, with_content
from lotledger.sources.records import ACCEPTED
from lotledger.streaming.runner import process_available, read_parquet_stream

BatchHandler = Callable[[DataFrame, str], object]


def _process_new_files(
    files: DataFrame,
    store: CatalogueStore,
    checkpoint_folder: str,
    handle_batch: BatchHandler,
) -> None:
    def handle_new_files(batch_df: DataFrame, label: str) -> None:
        handle_batch(filter_new_files(store, batch_df), label)

    process_available(files, checkpoint_folder, handle_new_files)


def _process_landing_folder(
    landing_folder: str,
    store: CatalogueStore,
    checkpoint_folder: str,
    handle_batch: BatchHandler,
) -> None:
    """Append a listing of the folder's new files to an arrivals table and stream that table.

    The checkpoint records which files belong to a micro-batch, so a restart replays the same batch.
    """

    def handle_with_content(listing_df: DataFrame, label: str) -> None:
        handle_batch(with_content(listing_df.distinct(), landing_folder), label)

    spark = store.spark
    arrivals_path = f"{checkpoint_folder}/arrivals"
    filesystem.make_folder(spark, arrivals_path)
    new_files_df = filter_new_files(store, list_folder(spark, landing_folder))
    if not new_files_df.isEmpty():
        new_files_df.write.mode("append").parquet(arrivals_path)
    stream_df = read_parquet_stream(spark, arrivals_path, LISTING_SCHEMA)
    _process_new_files(
        stream_df, store, f"{checkpoint_folder}/progress", handle_with_content
    )


def load_arriving_files(
    files: DataFrame, store: CatalogueStore, checkpoint_folder: str
) -> None:
    """Upsert a stream of files into the base tables. Late files never overwrite newer data."""
    store.require_load_only()
    _process_new_files(files, store, checkpoint_folder, partial(load_files, store))


def merge_arriving_files(
    files: DataFrame, store: CatalogueStore, checkpoint_folder: str
) -> None:
    """Ingest a stream of files in micro-batches, then merge all completed rounds in one pass."""
    merge_received(store)
    _process_new_files(files, store, checkpoint_folder, partial(receive_files, store))
    merge_received(store)


def merge_landing_folder(
    landing_folder: str, store: CatalogueStore, checkpoint_folder: str
) -> None:
    """Like `merge_arriving_files`, for the new files in a landing folder, regardless of name."""
    merge_received(store)
    _process_landing_folder(
        landing_folder, store, checkpoint_folder, partial(receive_files, store)
    )
    merge_received(store)


def load_and_archive(
    landing_folder: str,
    backup_folder: str,
    store: CatalogueStore,
    checkpoint_folder: str,
) -> None:
    """Load a folder's files and move the accepted ones to a backup folder, keeping their names.

    Failed files stay in place and are recorded in the quarantine. A file is moved only after its
    rows are committed, and a retried batch reads those rows rather than the moved file.
    """

    def load_and_move(batch_df: DataFrame, label: str) -> None:
        accepted_df = load_files(store, batch_df, label).filter(
            col("verdict") == ACCEPTED
        )
        move_named_files(accepted_df, landing_folder, backup_folder)

    store.require_load_only()
    require_reachable(store.spark, backup_folder)
    _process_landing_folder(landing_folder, store, checkpoint_folder, load_and_move)
