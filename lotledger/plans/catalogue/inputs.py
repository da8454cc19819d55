"""Load catalogue tables from a data directory for the named queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lotledger.plans.catalogue.merge import FeedRows
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.rules.catalogue import FEEDS
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path

# Source tables that can seed a store, keyed by their role in the store.
STORED_TABLES = {
    "master": "product_master",
    "supplier_report": "supplier_report",
    "history": "stats_history",
}


def read_feeds(spark: SparkSession, data_dir: str) -> FeedRows:
    """Read the decoded rows of both feeds."""
    return {feed: read_table(spark, data_dir, f"{feed.name}_feed") for feed in FEEDS}


def create_scratch_store(
    spark: SparkSession, data_dir: str, *roles: str
) -> CatalogueStore:
    """Create a store in the shared scratch directory, seeding `roles` from their source tables."""
    seed_tables = {
        role: read_table(spark, data_dir, STORED_TABLES[role]) for role in roles
    }
    return CatalogueStore(spark, make_scratch_path(spark, "catalogue"), **seed_tables)
