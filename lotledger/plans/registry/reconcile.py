"""Reconcile product statuses with the registry, then update the supplier report and history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, when

from lotledger.functions.columns import or_zero
from lotledger.functions.text import percent_label, typed_count
from lotledger.operators.joins import mark_membership
from lotledger.operators.ordering import add_row_numbers
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.plans.suppliers.coverage import count_by_supplier
from lotledger.rules.catalogue import ABSENT, MASTER_KEY, PRESENT
from lotledger.sinks.versions import generate_label
from lotledger.sources.registry import filter_latest_snapshot, read_listings
from lotledger.workspace import materialize, materialize_with_metrics

# Maps supplier report columns to the corresponding `count_by_supplier` columns.
_REPORT_COUNT_COLUMNS = {
    "nombre_total_produits": "total_products",
    "nombre_produits_absent": "absent_products",
    "nombre_produits_prime": "present_products",
}


class EmptySnapshotError(RuntimeError):
    """The latest snapshot is empty, which indicates a failed fetch rather than an empty registry."""


def latest_references(pages: DataFrame) -> DataFrame:
    """Return the latest snapshot's references, materialized so that they are parsed only once.

    Raises `EmptySnapshotError` if there are none.
    """
    listings_df = read_listings(filter_latest_snapshot(pages)).select(
        "reference_produit"
    )
    references, metrics = materialize_with_metrics(listings_df, count=count("*"))
    if not metrics["count"]:
        raise EmptySnapshotError(
            "the latest registry snapshot holds no product reference"
        )
    return references


def mark_statuses(master: DataFrame, references: DataFrame) -> DataFrame:
    """Set each product's `status` from `references`, keeping the old value as `previous_status`."""
    status = when(col("_is_listed"), PRESENT).otherwise(ABSENT)
    flagged_df = mark_membership(master, references, MASTER_KEY, "_is_listed")
    status_columns = {"previous_status": col("status"), "status": status}
    return flagged_df.withColumns(status_columns).drop("_is_listed")


def upsert_report(report: DataFrame, master: DataFrame) -> DataFrame:
    """Upsert the master's per-supplier counts into the supplier report.

    Existing suppliers keep their ID and manually entered request count. New suppliers get the next
    available IDs in name order. Suppliers no longer in the master are left unchanged.
    """
    counts_df = materialize(count_by_supplier(master))
    total_products = col("total_products")
    new_values = {
        **{
            name: col(count_column)
            for name, count_column in _REPORT_COUNT_COLUMNS.items()
        },
        "nombre_produit_a_sollicite": total_products
        - typed_count("nombre_produit_sollicite"),
    }
    updates_if_matched = {
        name: when(total_products.isNull(), col(name)).otherwise(value)
        for name, value in new_values.items()
    }
    updated_df = report.join(counts_df, "nom_fournisseur", "left").withColumns(
        updates_if_matched
    )
    max_id = report.agg(greatest(F.max("id"), lit(0))).scalar()
    new_suppliers_df = counts_df.join(report, "nom_fournisseur", "left_anti")
    inserted_df = add_row_numbers(
        new_suppliers_df, "_number", ["nom_fournisseur"]
    ).withColumns(
        {
            **new_values,
            "id": max_id + col("_number"),
            "nombre_produit_sollicite": lit(None).cast("string"),
            "nombre_produit_a_sollicite": total_products,
        }
    )
    return updated_df.select(*report.columns).union(inserted_df.select(*report.columns))


def compute_catalogue_stats(
    master: DataFrame, report: DataFrame, run_date: date
) -> DataFrame:
    """Compute one run's history row. Status counts and percentages are null for an empty master."""

    def count_status(status: str) -> Column:
        return F.sum((col("status") == status).cast("bigint"))

    def format_percentage(count_column: str) -> Column:
        return percent_label(col(count_column), col("total_products"))

    total_requested_df = report.agg(
        or_zero(F.sum(typed_count("nombre_produit_sollicite")))
    )
    return master.agg(
        lit(run_date).alias("date_mise_a_jour"),
        count("*").alias("total_products"),
        count_distinct("nom_fournisseur").alias("total_unique_fournisseurs"),
        count_status(PRESENT).alias("total_present"),
        count_status(ABSENT).alias("total_absent"),
    ).withColumns(
        {
            "pourcentage_prime": format_percentage("total_present"),
            "pourcentage_absent": format_percentage("total_absent"),
            "nombre_total_sollicite": total_requested_df.scalar(),
        }
    )


def refresh_supplier_report(
    store: CatalogueStore, master: DataFrame, label: str
) -> DataFrame:
    """Update the stored supplier report from a reconciled master and return it."""
    return store.supplier_report.update(label, partial(upsert_report, master=master))


def append_stats_history(
    store: CatalogueStore, master: DataFrame, run_date: date, label: str
) -> None:
    """Append one row of statistics for a reconciled master to the history table."""
    store.history.commit(
        compute_catalogue_stats(master, store.supplier_report.read(), run_date), label
    )


def run_reconciliation(
    pages: DataFrame, store: CatalogueStore, run_date: date, label: str | None = None
) -> DataFrame:
    """Update the master's statuses, refresh the supplier report, then append a history row.

    Returns the master with its previous and new statuses. Nothing is written if the latest snapshot
    is empty. Each call starts a new run; pass the `label` of an earlier run to resume it instead.
    """
    references = latest_references(pages)
    label = label or generate_label(run_date)
    master = store.master.update(label, partial(mark_statuses, references=references))
    refresh_supplier_report(store, master, label)
    append_stats_history(store, master, run_date, label)
    return mark_statuses(store.master.read(before=label), references)
