"""Test catalogue ingestion against a file-by-file reference model, including failures and reruns."""

import shutil
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger import schemas
from lotledger.operators.upserts import drop_version_columns
from lotledger.plans.catalogue import ingest, queries
from lotledger.plans.catalogue.daily import run_daily_catalogue
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.plans.registry.reconcile import EmptySnapshotError
from lotledger.rules.catalogue import FEEDS, MASTER_COLUMNS, PRODUCT_FEED, SUPPLIER_FEED
from lotledger.sources.tables import read_table
from tests import samples
from tests.brute_force import Catalogue
from tests.helpers import (
    Stop,
    utc_timestamp,
    to_multiset,
    make_df,
    run_duckdb_query,
    stopping_at,
    read_parquet_rows,
    collect_tuples,
)

RUN_DATE = date(2024, 1, 31)
DISPLAY_COLUMNS = (
    "ref_produits",
    "ref_produit",
    "nom_fournisseur",
    "nom_du_produit",
    "type_de_produit",
)


def assert_store_equals(store: CatalogueStore, model: Catalogue):
    assert to_multiset(store.master.read()) == to_multiset(model.master_rows())
    for feed in FEEDS:
        for tables, expected_tables in (
            (store.base, model.base),
            (store.staging, model.staging),
        ):
            assert to_multiset(
                drop_version_columns(tables[feed].read())
            ) == to_multiset(model.feed_rows(expected_tables, feed))


def build_expected_catalogue(data_dir: str) -> Catalogue:
    files = read_parquet_rows(data_dir, "landing_files")
    run_date_files = [file for file in files if file["modified_at"].date() == RUN_DATE]
    return Catalogue(read_parquet_rows(data_dir, "product_master")).load(run_date_files)


def make_decoded_feed_df(spark, feed, rows):
    """Build a decoded feed DataFrame from (hour, key, name) tuples, with row IDs in input order."""
    name_column = "nom_fournisseur" if feed == SUPPLIER_FEED else "nom_du_produit"
    row_metadata = (
        {"row_id": n, "modified_at": utc_timestamp(1, row[0])}
        for n, row in enumerate(rows)
    )
    records = [
        {
            **metadata,
            "source_file": f"{feed.name}{hour}",
            "ref_produit": key,
            name_column: value,
        }
        for metadata, (hour, key, value) in zip(row_metadata, rows)
    ]
    return make_df(spark, schemas.build_feed_schema(feed), records)


def test_ingest_matches_reference_model_on_sample_files(spark, odd_dir, tmp_path):
    store = CatalogueStore(
        spark, tmp_path, master=read_table(spark, odd_dir, "product_master")
    )
    ingest.run_catalogue_ingest(
        read_table(spark, odd_dir, "landing_files"), store, RUN_DATE
    )
    assert_store_equals(store, build_expected_catalogue(odd_dir))


def test_daily_run_matches_reference_on_sample_tables(spark, odd_dir, tmp_path):
    tables_dir = shutil.copytree(
        odd_dir, tmp_path / "tables", copy_function=shutil.copyfile
    )
    registry_keys = set(run_duckdb_query(odd_dir, "latest_references")[0].to_pylist())
    ingested_rows = [
        dict(zip(MASTER_COLUMNS, row))
        for row in build_expected_catalogue(odd_dir).master_rows()
    ]
    for row in ingested_rows:
        row["status"] = "PRESENT" if row["ref_produits"] in registry_keys else "ABSENT"
    pq.write_table(
        pa.Table.from_pylist(ingested_rows), tables_dir / "product_master.parquet"
    )
    report = {
        row["nom_fournisseur"]: (
            row["nombre_produits_absent"],
            row["nombre_produit_a_sollicite"],
        )
        for row in run_duckdb_query(tables_dir, "upsert_supplier_report").to_pylist()
    }
    existing_keys = {
        row["ref_produits"] for row in read_parquet_rows(odd_dir, "product_master")
    }
    requests = defaultdict(set)
    for row in run_duckdb_query(tables_dir, "supplier_request_export").to_pylist():
        requests[row["nom_fournisseur"], row["category"]].add(row["ref_produits"])
    assert to_multiset(queries.daily_catalogue_run(spark, odd_dir)) == to_multiset(
        (supplier, category, len(keys), len(keys - existing_keys), *report[supplier])
        for (supplier, category), keys in requests.items()
    )


def test_restart_after_failure_produces_same_tables(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path)
    files = samples.make_files_for_two_merges()
    with stopping_at(store.staging[SUPPLIER_FEED]), pytest.raises(Stop):
        ingest.run_catalogue_ingest(
            samples.landing_files(spark, files), store, RUN_DATE
        )
    ingest.run_catalogue_ingest(samples.landing_files(spark, files), store, RUN_DATE)

    assert_store_equals(store, Catalogue().load(files))
    assert sorted(collect_tuples(store.master.read().select(*DISPLAY_COLUMNS))) == [
        ("001", "001", "Acme", "Shirt", "TLC"),
        ("002", "002", "Acme", "Doll", None),
        ("003", "003", "Bolt", "Lamp", "EEE"),
        ("004", None, "Acme", None, None),
    ]
    assert collect_tuples(store.quarantine.read().select("reason")) == [
        ("unknown_kind",)
    ]
    assert collect_tuples(
        store.rejected_rows.read().select("position", "row_json")
    ) == [(4, '{"nom_fournisseur":"Keyless"}')]


def test_incremental_run_merges_only_new_files_with_staging(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path)
    files = [
        samples.make_supplier_file(1, ("1", "Acme", "Lyon"), ("2", "Acme", "Lyon")),
        samples.make_supplier_file(2, ("1", None), lacking="localisation"),
        samples.make_product_file(3),
    ]
    for landed_files in (files[:1], files):
        ingest.run_catalogue_ingest(
            samples.landing_files(spark, landed_files), store, RUN_DATE
        )
    merged_df = store.master.read().select(
        "ref_produits", "nom_fournisseur", "localisation"
    )
    assert sorted(collect_tuples(merged_df)) == [
        ("1", None, "Lyon"),
        ("2", "Acme", "Lyon"),
    ]
    assert store.received.read().count() == 3
    assert store.waiting.read().count() == 0


def test_ingest_writes_nothing_without_files_for_run_date(spark, tmp_path):
    previous_day_df = samples.landing_files(
        spark, [samples.make_supplier_file(23.9, ("1", "Acme"), day=30)]
    )
    ingest.run_catalogue_ingest(
        previous_day_df, CatalogueStore(spark, tmp_path), RUN_DATE
    )
    assert list(tmp_path.iterdir()) == []


def test_backlog_merge_leaves_only_incomplete_round_in_staging(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path)
    feeds = {
        SUPPLIER_FEED: make_decoded_feed_df(
            spark, SUPPLIER_FEED, [(3, "1", "Open"), (1, "1", "Acme")]
        ),
        PRODUCT_FEED: make_decoded_feed_df(spark, PRODUCT_FEED, [(2, None, "Keyless")]),
    }
    ingest.merge_backlog(store, feeds, "backlog")
    assert collect_tuples(store.master.read().select(*DISPLAY_COLUMNS)) == [
        ("1", None, "Acme", None, None)
    ]
    assert collect_tuples(
        store.staging[SUPPLIER_FEED].read().select("nom_fournisseur")
    ) == [("Open",)]
    assert store.staging[PRODUCT_FEED].read().count() == 0
    assert collect_tuples(store.rejected_rows.read().select("feed")) == [("product",)]


def test_late_empty_and_replayed_batches_leave_base_table_unchanged(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path)
    first_batch = [(5, "1", "Old"), (5, "1", None), (5, "2", "Lamp")]
    late_batch = [(1, "1", "Older")]
    for label, rows in [
        ("a", first_batch),
        ("late", late_batch),
        ("empty", []),
        ("a", first_batch),
        ("b", first_batch),
    ]:
        feeds = {PRODUCT_FEED: make_decoded_feed_df(spark, PRODUCT_FEED, rows)}
        ingest.load_base_tables(store, feeds, label)
        base_df = (
            store.base[PRODUCT_FEED].read().select("ref_produit", "nom_du_produit")
        )
        assert sorted(collect_tuples(base_df)) == [("1", None), ("2", "Lamp")]


def test_daily_run_stops_at_failed_stage_and_resumes_on_rerun(spark, tmp_path):
    master_df = samples.master(
        spark, [{"ref_produits": "009", "nom_fournisseur": "Bolt"}]
    )
    store = CatalogueStore(spark, tmp_path, master=master_df)
    files_df = samples.landing_files(spark, samples.make_files_for_two_merges())
    spec_df = samples.template_spec(
        spark, {"EEE": ["NomProduit"], "TLC": ["NomProduit"]}
    )

    def run(*references):
        pages_df = samples.registry_pages(
            spark, [{"body": samples.make_page_body(*references)}]
        )
        return sorted(
            collect_tuples(
                run_daily_catalogue(files_df, pages_df, spec_df, store, RUN_DATE)
            )
        )

    with pytest.raises(EmptySnapshotError):
        run()
    assert store.history.current() is None and store.exports.current() is None
    with stopping_at(store.history, after_write=True), pytest.raises(Stop):
        run("001", "001", "999")
    assert store.exports.current() is None

    expected = [("Bolt", "EEE", 1, 1, 2, 2), ("Bolt", "TLC", 1, 0, 2, 2)]
    assert run("001", "001", "999") == run("001") == expected
    assert collect_tuples(store.history.read()) == [
        (RUN_DATE, 5, 2, 1, 4, "20.00%", "80.00%", 0)
    ]
    assert store.received.read().count() == 6
    assert len(list(tmp_path.glob("exports/*/suppliers/Bolt/*/*.csv"))) == 2
