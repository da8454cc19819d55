"""Named queries over the registry pages and the product master."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.catalogue.inputs import STORED_TABLES, create_scratch_store
from lotledger.plans.registry import reconcile, snapshots, trends
from lotledger.plans.registry.outlook_model import train_outlook_model
from lotledger.rules import REPORTING_DATE
from lotledger.rules.catalogue import MASTER_KEY
from lotledger.sinks.versions import generate_label
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path


def _read_registry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_pages")


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def _build_reconciled_master(spark: SparkSession, data_dir: str) -> DataFrame:
    references = reconcile.latest_references(_read_registry_pages(spark, data_dir))
    return reconcile.mark_statuses(_read_master(spark, data_dir), references)


def reconcile_catalogue(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Run a full reconciliation and return each product's previous and new status."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    statuses_df = reconcile.run_reconciliation(
        _read_registry_pages(spark, data_dir), store, run_date
    )
    return statuses_df.select(
        MASTER_KEY, "nom_fournisseur", "previous_status", "status"
    )


def upsert_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the supplier report, preserving IDs and manually entered counts."""
    store = create_scratch_store(spark, data_dir, "supplier_report")
    master = _build_reconciled_master(spark, data_dir)
    return reconcile.refresh_supplier_report(store, master, generate_label())


def append_catalogue_stats(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Append this run's catalogue totals and coverage to the history and return the full table."""
    store = create_scratch_store(spark, data_dir, "supplier_report", "history")
    master = _build_reconciled_master(spark, data_dir)
    reconcile.append_stats_history(store, master, run_date, generate_label(run_date))
    return store.history.read()


def read_registry_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product references in each snapshot, quarantining invalid pages."""
    return snapshots.count_listings(
        _read_registry_pages(spark, data_dir), make_scratch_path(spark, "bad-pages")
    )


def registry_fetch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch against its reported total, as a missing page makes products look absent."""
    return snapshots.check_fetches(_read_registry_pages(spark, data_dir))


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry references that match no product, each with its most likely match."""
    return snapshots.find_orphans(
        _read_registry_pages(spark, data_dir), _read_master(spark, data_dir)
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the references added or removed between registry snapshots, with their supplier."""
    return trends.diff_snapshots(
        _read_registry_pages(spark, data_dir), _read_master(spark, data_dir)
    )


def coverage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each supplier's coverage for every historical snapshot."""
    return trends.backfill_coverage(
        _read_registry_pages(spark, data_dir), _read_master(spark, data_dir)
    )


def approx_registry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per snapshot and use it to estimate catalogue coverage."""
    folder = make_scratch_path(spark, "snapshot-sketches")
    sketches_df = trends.store_snapshot_sketches(
        _read_registry_pages(spark, data_dir), folder
    )
    return trends.estimate_overlap(sketches_df, _read_master(spark, data_dir))


def predict_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and predict each absent product's probability of registration."""
    folder = make_scratch_path(spark, "outlook-model")
    return train_outlook_model(
        _read_master(spark, data_dir), _read_registry_pages(spark, data_dir), folder
    )
