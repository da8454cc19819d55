"""The file ledger of a store: the processing status of every received file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.functions.columns import or_zero
from lotledger.operators.pairing import assign_merge_rounds
from lotledger.operators.upserts import VERSION
from lotledger.plans.catalogue.ingest import get_accepted_deliveries
from lotledger.plans.catalogue.merge import DELIVERY_KEY, DELIVERY_ORDER, union_feeds
from lotledger.plans.catalogue.store import CatalogueStore


def _build_ledger(store: CatalogueStore) -> DataFrame:
    received = store.received.read()
    rounds = assign_merge_rounds(
        get_accepted_deliveries(received), "feed", DELIVERY_ORDER
    )
    base_dfs = {feed: table.read() for feed, table in store.base.items()}
    current_key_counts = (
        union_feeds(base_dfs, f"{VERSION}.*").groupBy(*DELIVERY_ORDER).count()
    )
    accepted = rounds.deliveries.join(current_key_counts, list(DELIVERY_ORDER), "left")
    return received.withColumn("source_file", col("file_name")).join(
        accepted.withColumn("current_keys", or_zero("count")),
        list(DELIVERY_KEY),
        "left",
    )


def write_ledger(store: CatalogueStore) -> DataFrame:
    """Write and return one row per received file with its verdict, as of the last merge.

    Accepted files also get their merge round (assigned in timestamp and file name order), whether
    that round has closed, and `current_keys`: the number of products in the file that do not
    appear in any later file of the same feed.
    """
    if last_merge := store.finished.current():
        return store.ledger.update(last_merge.label, lambda _: _build_ledger(store))
    return store.ledger.empty()
