"""The tables maintained by the catalogue jobs, stored under one root directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lotledger import filesystem, schemas
from lotledger.operators.upserts import (
    COLUMN_VERSIONS,
    VERSION,
    latest_cells,
    mark_unsupplied_columns,
)
from lotledger.rules.catalogue import FEED_KEY, FEEDS, MASTER_KEY, FeedSpec
from lotledger.sinks.buckets import BucketedTable
from lotledger.sinks.versions import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    VersionedFolder,
)

_ROW_VERSION_TYPE = (
    "struct<modified_at: timestamp, source_file: string, position: bigint>"
)
_DELIVERIES_SCHEMA = "feed string, modified_at timestamp, source_file string"
_QUARANTINE_SCHEMA = "file_name string, modified_at timestamp, kind string, reason string, content binary"
_REJECTED_ROWS_SCHEMA = (
    f"{_DELIVERIES_SCHEMA}, position bigint, reason string, row_json string"
)
_RECEIVED_SCHEMA = (
    "file_name string, modified_at timestamp, kind string, encoding string, verdict string, "
    "columns array<string>, records array<array<string>>, record_count bigint, content binary"
)
_LEDGER_SCHEMA = (
    "file_name string, modified_at timestamp, verdict string, record_count bigint, "
    "round_no bigint, is_merged boolean, current_keys bigint"
)


class MixedModesError(RuntimeError):
    """Raised when a load-only store is used in merge mode, or vice versa."""


def _build_row_schema(feed: FeedSpec) -> str:
    data_schema = schemas.build_string_schema([*feed.columns, "source_file"])
    return f"{data_schema}, {VERSION} {_ROW_VERSION_TYPE}, {COLUMN_VERSIONS} map<string, {_ROW_VERSION_TYPE}>"


def add_row_versions(df: DataFrame) -> DataFrame:
    """Convert feed rows to the base and staging table format, versioned by feed order.

    Rows read from files also record which columns their file omitted, taken from `unsupplied`.
    """
    version = struct("modified_at", "source_file", col("row_id").alias("position"))
    versioned = df.withColumn(VERSION, version)
    if "unsupplied" in df.columns:
        versioned = mark_unsupplied_columns(versioned, col("unsupplied"))
    return versioned.drop("modified_at", "row_id", "unsupplied")


class CatalogueStore:
    """Persistent catalogue state. The optional DataFrames seed their tables before the first run.

    received         every ingested file, parsed, with its verdict; the checkpoint for restarts
    quarantine       files that failed to load, with their raw bytes and the reason
    rejected_rows    feed rows without a product key
    base[feed]       the latest delivered values for each product
    staging[feed]    the rows of the open merge round
    waiting          the deliveries of the open round, all from one feed
    master           the merged catalogue, bucketed by its key
    ledger           every ingested file, with its merge round and count of still-current keys
    supplier_report  product counts per supplier
    history          catalogue totals, one row per reconciliation
    exports          the requests to suppliers
    finished         an empty marker version per completed merge, labelled with its last batch
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        master: DataFrame | None = None,
        supplier_report: DataFrame | None = None,
        history: DataFrame | None = None,
    ):
        keep_latest = partial(latest_cells, keys=[FEED_KEY])
        self.spark = spark
        self.received = AppendTable(spark, f"{root}/received", _RECEIVED_SCHEMA)
        self.quarantine = AppendTable(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)
        self.rejected_rows = AppendTable(
            spark, f"{root}/rejected_rows", _REJECTED_ROWS_SCHEMA
        )
        self.base = {
            feed: UpsertTable(
                spark, f"{root}/{feed.name}_base", _build_row_schema(feed), keep_latest
            )
            for feed in FEEDS
        }
        self.staging = {
            feed: SnapshotTable(
                spark, f"{root}/{feed.name}_staging", _build_row_schema(feed)
            )
            for feed in FEEDS
        }
        self.waiting = SnapshotTable(spark, f"{root}/waiting", _DELIVERIES_SCHEMA)
        self.master = BucketedTable(
            spark, f"{root}/master", schemas.PRODUCT_MASTER, MASTER_KEY, master
        )
        self.supplier_report = SnapshotTable(
            spark, f"{root}/supplier_report", schemas.SUPPLIER_REPORT, supplier_report
        )
        self.history = AppendTable(
            spark, f"{root}/history", schemas.STATS_HISTORY, history
        )
        self.exports = VersionedFolder(spark, f"{root}/exports")
        self.finished = VersionedFolder(spark, f"{root}/finished")
        self.ledger = SnapshotTable(spark, f"{root}/ledger", _LEDGER_SCHEMA)
        self._load_only_marker = f"{root}/_LOAD_ONLY"

    def require_merging(self) -> None:
        """Raise `MixedModesError` if the store is load-only, since its files bypassed staging."""
        if filesystem.exists(self.spark, self._load_only_marker):
            raise MixedModesError(
                "this store only loads base tables; merge into another one"
            )

    def require_load_only(self) -> None:
        """Mark a new store as load-only, or raise `MixedModesError` if it is in merge mode."""
        if not filesystem.exists(self.spark, self._load_only_marker):
            if self.received.current():
                raise MixedModesError(
                    "this store merges its files; load only into another one"
                )
            filesystem.write_text(self.spark, self._load_only_marker, "")
