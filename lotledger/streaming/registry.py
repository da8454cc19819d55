"""Incremental registry status updates from pages that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, when

from lotledger.functions.columns import or_zero
from lotledger.operators.dedupe import last_per_key
from lotledger.rules.catalogue import ABSENT, MASTER_KEY, PRESENT
from lotledger.sinks.versions import UpsertTable
from lotledger.sources.registry import read_listings
from lotledger.streaming.runner import upsert_aggregate_updates


def get_listings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the `track_listings` target table, which also holds references not in the master."""
    schema = (
        f"{MASTER_KEY} string, first_listed date, last_listed date, snapshots bigint"
    )
    deduplicate = partial(last_per_key, keys=[MASTER_KEY], order_by=["snapshots"])
    return UpsertTable(spark, folder, schema, deduplicate)


def track_listings(
    pages: DataFrame, table: UpsertTable, checkpoint_folder: str
) -> None:
    """Upsert each reference's first and last snapshot dates and its snapshot count.

    The state is the set of snapshot dates per reference, so duplicate and late pages are safe.
    """
    listings_df = (
        read_listings(pages)
        .groupBy(col("reference_produit").alias(MASTER_KEY))
        .agg(
            F.min("snapshot_date").alias("first_listed"),
            F.max("snapshot_date").alias("last_listed"),
            size(collect_set("snapshot_date")).cast("bigint").alias("snapshots"),
        )
    )
    upsert_aggregate_updates(listings_df, table, checkpoint_folder)


def get_current_statuses(master: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return each product's listing dates and status: present if the latest snapshot lists it."""
    latest_snapshot_date = listings_df.agg(F.max("last_listed")).scalar()
    status = when(col("last_listed") == latest_snapshot_date, PRESENT).otherwise(ABSENT)
    joined_df = master.select(MASTER_KEY).join(listings_df, MASTER_KEY, "left")
    return joined_df.withColumns({"snapshots": or_zero("snapshots"), "status": status})
