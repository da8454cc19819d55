"""Registry listings per snapshot and fetch completeness checks."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    when,
)

from lotledger.functions.columns import or_zero
from lotledger.plans.catalogue.audits import suggest_keys
from lotledger.rules.catalogue import MASTER_KEY
from lotledger.schemas import REGISTRY_PAGES
from lotledger.sinks.versions import AppendTable, generate_label
from lotledger.sources import registry
from lotledger.workspace import materialize

UNUSABLE_PAGES_SCHEMA = f"{REGISTRY_PAGES}, reason string"


class ListingHistory(NamedTuple):
    """The `listed_on` dates of each `reference_produit`, plus all snapshot dates in sorted order."""

    references: DataFrame
    snapshot_dates: list[date]

    def of_products(self, master: DataFrame) -> DataFrame:
        """Left join `listed_on` to the master. It is null for products that were never listed."""
        return master.join(
            self.references.toDF(MASTER_KEY, "listed_on"), MASTER_KEY, "left"
        )


def build_listing_history(pages: DataFrame) -> ListingHistory:
    """Build the listing history, parsing the pages once. Snapshots with no references are ignored."""
    by_reference = registry.read_listings(pages).groupBy("reference_produit")
    references = materialize(
        by_reference.agg(collect_set("snapshot_date").alias("listed_on"))
    )
    # Safe to collect: like each row's set, this list has at most one entry per calendar day.
    date_rows = references.select(explode("listed_on")).distinct().collect()
    return ListingHistory(references, sorted(day for (day,) in date_rows))


def count_listings(pages: DataFrame, rejects_folder: str) -> DataFrame:
    """Count listings per snapshot and reference, appending unusable pages to the rejects table."""
    rejected_body = when(isnull("references"), col("body"))
    parsed = materialize(registry.parse_pages(pages).withColumn("body", rejected_body))
    rejects_table = AppendTable(
        pages.sparkSession, rejects_folder, UNUSABLE_PAGES_SCHEMA
    )
    rejects_table.commit(registry.get_unusable_pages(parsed), generate_label())
    listings = registry.explode_listings(parsed)
    return listings.groupBy(*listings.columns).agg(count("*").alias("listings"))


def check_fetches(pages: DataFrame) -> DataFrame:
    """Compare announced and received counts per fetch, using each page's latest usable response."""
    fetch_keys = ["snapshot_date", "fetch_id"]
    is_usable = isnotnull("references")
    element_counts = struct("announced", size("references").alias("received"))
    return (
        registry.parse_pages(pages)
        .groupBy(*fetch_keys, "page_no")
        .agg(
            count("*").alias("answers"),
            count_if(~is_usable).alias("failed_answers"),
            max_by(element_counts, when(is_usable, col("page_id"))).alias("page"),
        )
        .groupBy(*fetch_keys)
        .agg(
            F.sum("answers").alias("answers"),
            F.sum("failed_answers").alias("failed_answers"),
            F.max("page.announced").alias("announced"),
            or_zero(F.sum("page.received")).alias("received"),
        )
        .withColumn("is_complete", expr("announced <=> received"))
    )


def find_orphans(pages: DataFrame, master: DataFrame) -> DataFrame:
    """Return the latest snapshot's references that match no master key, with suggested matches."""
    listed = registry.read_listings(registry.filter_latest_snapshot(pages)).select(
        "reference_produit"
    )
    join_condition = col("reference_produit") == col(MASTER_KEY)
    orphans = listed.distinct().join(
        master.select(MASTER_KEY), join_condition, "left_anti"
    )
    return suggest_keys(orphans, "reference_produit", master)
