"""Restartable daily job that runs ingestion, reconciliation and the supplier export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from lotledger.operators.joins import mark_membership
from lotledger.plans.catalogue.ingest import run_catalogue_ingest
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.plans.registry.reconcile import run_reconciliation
from lotledger.plans.suppliers.export import run_request_export
from lotledger.plans.suppliers.requests import requested_products
from lotledger.rules.catalogue import MASTER_KEY


def _read_master_before(store: CatalogueStore, run_date: date) -> DataFrame:
    """Read the master snapshot preceding the first version whose label starts with `run_date`."""
    labels = (version.label for version in store.master.versions())
    run_labels = [label for label in labels if label.startswith(run_date.isoformat())]
    return store.master.read(before=run_labels[-1])


def _summarize(
    store: CatalogueStore, template_spec: DataFrame, run_date: date, label: str
) -> DataFrame:
    requested_df = requested_products(store.master.read_version(label), template_spec)
    existing_keys_df = _read_master_before(store, run_date).select(MASTER_KEY)
    report_df = store.supplier_report.read_version(label).select(
        "nom_fournisseur", "nombre_produits_absent", "nombre_produit_a_sollicite"
    )
    return (
        mark_membership(requested_df, existing_keys_df, MASTER_KEY, "was_known")
        .groupBy("nom_fournisseur", "category")
        .agg(
            count("*").alias("exported_products"),
            count_if(~col("was_known")).alias("new_products"),
        )
        .join(report_df, "nom_fournisseur", "left")
    )


def run_daily_catalogue(
    landing_files: DataFrame,
    registry_pages: DataFrame,
    template_spec: DataFrame,
    store: CatalogueStore,
    run_date: date,
) -> DataFrame:
    """Run the three stages in order and return requested product counts by supplier and category.

    The job is idempotent per date. After a failure, rerunning it resumes from the last committed
    write, so the history gets exactly one row regardless of the number of restarts.
    """
    label = f"{run_date}-daily"
    if not store.master.find(label):
        run_catalogue_ingest(landing_files, store, run_date)
    run_reconciliation(registry_pages, store, run_date, label)
    if not store.exports.find(label):
        master = store.master.read_version(label)
        run_request_export(master, template_spec, store.exports.path, label)
    return _summarize(store, template_spec, run_date, label)
