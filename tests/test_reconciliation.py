"""Test the tables that reconciliation writes across successive runs."""

from datetime import date

import pytest

from lotledger import schemas
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.plans.registry import reconcile, snapshots
from lotledger.sinks.versions import AppendTable
from tests import samples
from tests.helpers import to_multiset, make_df, collect_tuples
from tests.samples import make_page_body, registry_pages

RUN_DATE = date(2024, 1, 31)
EARLIER_DATE = date(2024, 1, 24)


def test_consecutive_runs_update_master_report_and_history(spark, tmp_path):
    other_supplier_rows = [{"nom_fournisseur": name} for name in ("Bolt", "New", None)]
    master_df = samples.master(
        spark, [{}, {"status": "PRESENT"}, {"ref_produit": None}, *other_supplier_rows]
    )
    removed_supplier_row = ("Gone", 40, 9, 9, 9, "2", 7)
    report_rows = [
        ("Acme", 3, 0, 0, 0, " 5 ", 0),
        ("Bolt", 7, 0, 0, 0, "n/a", 0),
        removed_supplier_row,
    ]
    old_stats = (date(2023, 5, 1), 0, 0, None, None, None, None, 0)
    store = CatalogueStore(
        spark,
        tmp_path,
        master_df,
        make_df(spark, schemas.SUPPLIER_REPORT, report_rows),
        make_df(spark, schemas.STATS_HISTORY, [old_stats] * 2),
    )
    latest_page = {"body": make_page_body("001", "001", 4, "999")}
    stale_page = {"body": make_page_body("002")}
    pages_df = registry_pages(
        spark, [latest_page, {**stale_page, "snapshot_date": EARLIER_DATE}]
    )
    expected_existing_rows = [
        ("Acme", 3, 2, 2, 1, " 5 ", -3),
        ("Bolt", 7, 1, 1, 0, "n/a", None),
        removed_supplier_row,
    ]
    new_stats = (RUN_DATE, 6, 3, 1, 5, "16.67%", "83.33%", 7)

    reconcile.run_reconciliation(pages_df, store, RUN_DATE)
    present_df = store.master.read().filter("status != 'ABSENT'")
    assert collect_tuples(present_df.select("ref_produits", "status")) == [
        ("001", "PRESENT")
    ]
    assert to_multiset(store.master.read().drop("status")) == to_multiset(
        master_df.drop("status")
    )
    assert to_multiset(store.supplier_report.read()) == to_multiset(
        [*expected_existing_rows, ("New", 41, 1, 1, 0, None, 1)]
    )

    reconcile.run_reconciliation(pages_df, CatalogueStore(spark, tmp_path), RUN_DATE)
    assert to_multiset(store.supplier_report.read()) == to_multiset(
        [*expected_existing_rows, ("New", 41, 1, 1, 0, None, None)]
    )
    assert to_multiset(store.history.read()) == to_multiset(
        [old_stats, old_stats, new_stats, new_stats]
    )


def test_failed_latest_snapshot_aborts_job_before_any_write(spark, tmp_path):
    valid_page = {"body": make_page_body("001"), "snapshot_date": EARLIER_DATE}
    failed_page = {"http_status": 504}
    store = CatalogueStore(spark, tmp_path, samples.master(spark, [{}]))
    with pytest.raises(reconcile.EmptySnapshotError):
        reconcile.run_reconciliation(
            registry_pages(spark, [valid_page, failed_page]), store, RUN_DATE
        )
    assert list(tmp_path.iterdir()) == []


def test_empty_master_produces_null_percentages(spark):
    master_df = samples.master(spark, [])
    report_df = make_df(spark, schemas.SUPPLIER_REPORT, [])
    stats_df = reconcile.compute_catalogue_stats(master_df, report_df, RUN_DATE)
    assert collect_tuples(stats_df) == [(RUN_DATE, 0, 0, None, None, None, None, 0)]


def test_unusable_pages_are_quarantined(spark, tmp_path):
    pages = [
        {"body": make_page_body("a", "a")},
        {"body": "{"},
        {"body": "busy", "http_status": 503},
    ]
    listings_df = snapshots.count_listings(registry_pages(spark, pages), tmp_path)
    assert collect_tuples(listings_df) == [(RUN_DATE, "a", 2)]
    rejected_df = AppendTable(spark, tmp_path, snapshots.UNUSABLE_PAGES_SCHEMA).read()
    assert to_multiset(rejected_df.select("body", "reason")) == to_multiset(
        [("{", "body"), ("busy", "http_status")]
    )
