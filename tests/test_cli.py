"""End-to-end CLI tests that read and write files on disk."""

import pytest

from lotledger.cli import main
from lotledger.plans.catalogue.store import CatalogueStore
from tests import samples
from tests.helpers import (
    utc_timestamp,
    to_multiset,
    csv_records,
    read_csv_parts,
    write_landing_file,
    collect_tuples,
)

ERROR_LOG_CSV = (
    "traceId;TraceType;Manufacturer;createdAt;_ErrorCode;_ErrorMessage;C.lot\n"
    "T;PAIRING;Acme;2024-01-02;E404;Missing relationship trace->DYE (lotNumber: L1);L1\n"
    "T;PAIRING;Acme;2024-01-02;E404;Missing relationship trace->DYE (lotNumber: L2);L2\n"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    monkeypatch.setattr("lotledger.cli.build_session", lambda: spark)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write(path, content: bytes):
    write_landing_file(path, content, utc_timestamp(31))


def test_generates_reports_from_log_folder(run, tmp_path):
    write(tmp_path / "logs" / "errors_a_b_c.csv", ERROR_LOG_CSV.encode())
    run("triage @logs @triage --csv --single-line")
    (folder,) = tmp_path.glob("triage/*/Missing_relationship")
    header, rows = read_csv_parts(folder)
    assert "_ErrorCode" not in header
    assert [(row["parent_id"], row["C.lot"]) for row in rows] == [
        ("T", "L1"),
        ("", "L2"),
    ]

    run("uploads @logs @uploads --workbooks --run-date 2024-01-31")
    suffixes = sorted(path.suffix for path in tmp_path.glob("uploads/*/1/*"))
    assert suffixes == [".csv"] * 4 + [".xlsx"]
    (kpi_path,) = tmp_path.glob("uploads/*/1/KPI_errors_a_b_2024-01-31.csv")
    assert csv_records(kpi_path)[1][3:7] == [
        "Acme",
        "2024-01-02",
        "Missing Relationship",
        "2",
    ]


def test_exits_with_error_when_log_has_no_message_column(run, tmp_path, capsys):
    write(tmp_path / "log.csv", b"traceId;TraceType\nT;A\n")
    with pytest.raises(SystemExit):
        run("lineage @log.csv @lineage --csv")
    assert "lacks required columns: error_message" in capsys.readouterr().err


def test_catalogue_pipeline_runs_from_landing_folder_to_workbooks(spark, run, tmp_path):
    for file in samples.make_files_for_two_merges():
        write_landing_file(
            tmp_path / "landing" / file["file_name"],
            file["content"],
            file["modified_at"],
        )
    write(
        tmp_path / "pages/snapshot_date=2024-01-31/1.json",
        samples.make_page_body("001").encode(),
    )
    samples.template_spec(spark, {"EEE": ["NomProduit"]}).write.parquet(
        f"{tmp_path}/templates"
    )
    samples.master(spark, [{"ref_produits": "009"}]).write.parquet(f"{tmp_path}/old")

    run("seed @store master @old")
    run(
        "daily @landing @pages @templates @store --json --run-date 2024-01-31 --save @summary"
    )
    run("export @store @templates @requests --workbooks")

    assert collect_tuples(spark.read.parquet(f"{tmp_path}/summary")) == [
        ("Bolt", "EEE", 1, 1, 1, 1)
    ]
    history_df = CatalogueStore(spark, tmp_path / "store").history.read()
    assert collect_tuples(history_df.select("total_products", "total_present")) == [
        (5, 1)
    ]
    assert (
        len(list(tmp_path.glob("requests/*/suppliers/Bolt/EEE_*/part-00001.xlsx"))) == 1
    )


def test_backlog_decodes_and_validates_files(spark, run, tmp_path):
    write(
        tmp_path / "s/1.csv", samples.make_supplier_file(1, ("1", "Société"))["content"]
    )
    write(
        tmp_path / "p/2.csv",
        samples.make_product_file(2, ("1", "été"), encoding="utf-8")["content"],
    )
    write(
        tmp_path / "p/3.csv",
        samples.make_product_file(2)["content"].replace(b"ean_uvc", b"unknown"),
    )
    run("backlog @s @p @store january --csv")
    store = CatalogueStore(spark, tmp_path / "store")
    merged_df = store.master.read().select("nom_fournisseur", "nom_du_produit")
    assert collect_tuples(merged_df) == [("Société", "été")]
    quarantined_df = store.quarantine.read().select("file_name", "reason")
    assert collect_tuples(quarantined_df) == [("3.csv", "bad_header")]


def test_watch_preserves_order_accepts_reused_file_names_and_interleaves_with_ingest(
    spark, run, tmp_path, capsys
):
    def write_to_landing(name: str, file: dict) -> None:
        write_landing_file(
            tmp_path / "landing" / name, file["content"], file["modified_at"]
        )

    write_to_landing(
        "FOURNISSEUR.csv",
        samples.make_supplier_file(1, ("1", "Monday"), ("2", "Monday"), day=29),
    )
    write_to_landing("notes.csv", samples.make_supplier_file(2, day=29))
    run("ingest @landing @store --run-date 2024-01-29")
    write_to_landing(
        "_PRODUIT 01:00.csv", samples.make_product_file(1, ("1", "Older"), day=30)
    )
    write_to_landing(
        "FOURNISSEUR 02:00.csv", samples.make_supplier_file(2, ("1", "Older"), day=30)
    )
    write_to_landing(
        "FOURNISSEUR.csv", samples.make_supplier_file(3, ("1", "Tuesday"), day=30)
    )
    write_to_landing(
        "PRODUIT.csv", samples.make_product_file(4, ("1", "Newer"), day=30)
    )
    write_to_landing("PRODUIT late.csv", samples.make_product_file(5, day=30))
    run("watch @landing @store @checkpoint")
    run("ingest @landing @store --run-date 2024-01-30")

    store = CatalogueStore(spark, tmp_path / "store")
    merged_df = store.master.read().select(
        "ref_produits", "nom_fournisseur", "nom_du_produit"
    )
    assert sorted(collect_tuples(merged_df)) == [
        ("1", "Tuesday", "Newer"),
        ("2", "Monday", None),
    ]
    assert (store.quarantine.read().count(), store.received.read().count()) == (1, 7)
    assert to_multiset(store.ledger.read()) == to_multiset(
        [
            ("FOURNISSEUR.csv", utc_timestamp(29, 1), "accepted", 2, 1, True, 1),
            ("notes.csv", utc_timestamp(29, 2), "unknown_kind", None, None, None, None),
            ("_PRODUIT 01:00.csv", utc_timestamp(30, 1), "accepted", 1, 1, True, 0),
            ("FOURNISSEUR 02:00.csv", utc_timestamp(30, 2), "accepted", 1, 2, True, 0),
            ("FOURNISSEUR.csv", utc_timestamp(30, 3), "accepted", 1, 2, True, 1),
            ("PRODUIT.csv", utc_timestamp(30, 4), "accepted", 1, 2, True, 1),
            ("PRODUIT late.csv", utc_timestamp(30, 5), "accepted", 0, 3, False, 0),
        ]
    )
    with pytest.raises(SystemExit):
        run("watch @landing @store @checkpoint --backup @backup")
    assert "this store merges its files" in capsys.readouterr().err


def test_watch_records_empty_file_once(spark, run, tmp_path):
    write(
        tmp_path / "landing" / "FOURNISSEUR.csv",
        samples.make_supplier_file(1, ("1", "A"))["content"],
    )
    write(tmp_path / "landing" / "PRODUIT.csv", b"")
    for _ in range(2):
        run("watch @landing @store @checkpoint")
    store = CatalogueStore(spark, tmp_path / "store")
    assert collect_tuples(store.quarantine.read().select("file_name")) == [
        ("PRODUIT.csv",)
    ]
    assert collect_tuples(store.waiting.read().select("source_file")) == [
        ("FOURNISSEUR.csv",)
    ]
    assert len(list(store.received.versions())) == 1


def test_models_are_trained_once_and_then_applied(spark, run, data_dir, tmp_path):
    run(f"seed @store master {data_dir}/product_master.parquet")
    run(
        f"outlook @store {data_dir}/registry_pages.parquet @outlook --train --save @scores"
    )
    run("categorize @store @categories --train")
    run("categorize @store @categories --save @suggestions")
    for output_name in ("scores", "suggestions"):
        assert spark.read.parquet(f"{tmp_path}/{output_name}").count() > 1000


def test_runs_named_query(run, data_dir, capsys):
    run(f"query enum_domains {data_dir}")
    assert "value_list" in capsys.readouterr().out
