"""Named queries over the landing files, the feeds and the product master."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.upserts import drop_version_columns
from lotledger.plans.catalogue import audits, ingest, landing_checks, merge
from lotledger.plans.catalogue.category_model import train_category_model
from lotledger.plans.catalogue.daily import run_daily_catalogue
from lotledger.plans.catalogue.inputs import (
    STORED_TABLES,
    read_feeds,
    create_scratch_store,
)
from lotledger.rules import REPORTING_DATE
from lotledger.rules.catalogue import PRODUCT_FEED, SUPPLIER_FEED
from lotledger.sinks.versions import generate_label
from lotledger.sources.feeds import feed_rows, inspect_feed_files
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def scan_files_by_day(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """List the landing files to ingest on `run_date`, with the target feed of each."""
    return landing_checks.list_files_for_day(
        read_table(spark, data_dir, "landing_files"), run_date
    )


def landing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the kinds of file that landed each day, and whether both feeds arrived."""
    return landing_checks.count_arrivals(read_table(spark, data_dir, "landing_files"))


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier landing files, which may revert later changes."""
    return landing_checks.find_resent_files(
        read_table(spark, data_dir, "landing_files")
    )


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing files, and return every file's feed, encoding and verdict."""
    files = _read_landing_files(spark, data_dir)
    return landing_checks.validate_files(files, create_scratch_store(spark, data_dir))


def read_supplier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted supplier files, with normalized column names."""
    df = feed_rows(
        inspect_feed_files(_read_landing_files(spark, data_dir)), SUPPLIER_FEED
    )
    return df.select("source_file", "record_no", *SUPPLIER_FEED.columns)


def read_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted product files, using each file's detected encoding."""
    df = feed_rows(
        inspect_feed_files(_read_landing_files(spark, data_dir)),
        PRODUCT_FEED,
        "encoding",
    )
    return df.select("source_file", "record_no", "encoding", *PRODUCT_FEED.columns)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed file headers to detect schema drift: unknown or beyond the columns read."""
    return landing_checks.count_headers(_read_landing_files(spark, data_dir))


def repair_garbled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed cells containing mojibake, with the repaired text where it is recoverable."""
    return landing_checks.find_mojibake_cells(read_feeds(spark, data_dir))


def upsert_product_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into an empty base table, keeping the latest row per product."""
    store = create_scratch_store(spark, data_dir)
    feeds = {PRODUCT_FEED: read_table(spark, data_dir, "product_feed")}
    ingest.load_base_tables(store, feeds, generate_label())
    return drop_version_columns(store.base[PRODUCT_FEED].read())


def join_staging_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each product's latest supplier row and latest product row."""
    return merge.stage_and_join(read_feeds(spark, data_dir))


def feed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery with its merge round, and whether it is merged or still in staging."""
    return merge.describe_rounds(read_feeds(spark, data_dir))


def merge_feed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog of both feeds into the master, and return the stored result."""
    store = create_scratch_store(spark, data_dir, "master")
    ingest.merge_backlog(store, read_feeds(spark, data_dir), generate_label())
    return store.master.read()


def catalogue_ingest(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Ingest the day's landing files via the base and staging tables, and return the new master."""
    store = create_scratch_store(spark, data_dir, "master")
    ingest.run_catalogue_ingest(_read_landing_files(spark, data_dir), store, run_date)
    return store.master.read()


def daily_catalogue_run(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Ingest, reconcile and export, and return the requests per supplier and category."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    pages, spec = (
        read_table(spark, data_dir, name)
        for name in ("registry_pages", "template_spec")
    )
    return run_daily_catalogue(
        _read_landing_files(spark, data_dir), pages, spec, store, run_date
    )


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every master cell changed by merging the backlog, with its old and new value."""
    master = read_table(spark, data_dir, "product_master")
    return audits.find_changed_cells(
        master, merge.compute_backlog_changes(read_feeds(spark, data_dir))
    )


def product_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's supplier validity periods, which the base table does not retain."""
    return audits.build_supplier_periods(read_table(spark, data_dir, "supplier_feed"))


def inherited_supplier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale details inherited from a previous supplier, which would misdirect requests."""
    master = read_table(spark, data_dir, "product_master")
    return audits.find_inherited_details(master, read_feeds(spark, data_dir))


def frozen_type_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored type is missing or outdated, and the impact on their category."""
    master, feed = (
        read_table(spark, data_dir, name) for name in ("product_master", "product_feed")
    )
    return audits.find_outdated_types(master, feed)


def lookalike_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded or mistyped feed keys that a merge would insert as duplicate products."""
    master = read_table(spark, data_dir, "product_master")
    return audits.find_lookalike_keys(master, read_feeds(spark, data_dir))


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with an invalid or duplicate barcode, to fix before requests are sent."""
    return audits.find_invalid_barcodes(read_table(spark, data_dir, "product_master"))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a category model, and return its prediction for each product with a name."""
    master = read_table(spark, data_dir, "product_master")
    return train_category_model(master, make_scratch_path(spark, "category-model"))
