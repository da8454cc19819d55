"""Tests for the CSV and workbook exports of supplier requests."""

import pytest

from lotledger.plans.suppliers import queries
from lotledger.plans.suppliers.export import run_request_export, run_workbook_export
from lotledger.sinks.versions import VersionedFolder
from tests import samples
from tests.helpers import (
    to_multiset,
    csv_records,
    read_csv_parts,
    collect_dicts,
    to_local_path,
    run_duckdb_query,
    read_workbook_sheets,
)


@pytest.fixture(scope="module")
def spec(spark):
    season_field = ("Collection", ["Été, 2024", "", None, "Hiver"])
    return samples.template_spec(
        spark,
        {
            "TLC": [
                "TraceType",
                "TraceNumber",
                season_field,
                "Own",
                "RetailerReference",
                "Deactivated",
            ],
            "Jouet": [
                "Type_de_produit",
                "TraceNumber",
                "NomProduit",
                None,
                "NomProduit",
            ],
            "OTHER": [("NomProduit", ["x"])],
        },
    )


def read_supplier_files(folder, pattern: str) -> list:
    return [
        csv_records(path)
        for path in sorted(to_local_path(folder).glob(f"suppliers/{pattern}"))
    ]


def test_exported_files_match_category_template(spark, spec, tmp_path):
    master_df = samples.master(
        spark,
        [
            {
                "type_de_produit": "tlc / jouet",
                "nom_du_produit": 'a;"b"\n',
                "collection": "Hiver",
            },
            {"status": "PRESENT"},
            {"type_de_produit": "ASL"},
            {"nom_fournisseur": None},
        ],
    )
    folder = run_request_export(master_df, spec, tmp_path).folder
    toys, textiles = read_supplier_files(folder, "*/*/*")
    assert toys == [
        ["Type_de_produit", "TraceNumber", "NomProduit", "", "NomProduit"],
        ["", "", 'a;"b"\n', "", ""],
    ]
    assert [";".join(line) for line in textiles] == [
        "TraceType;TraceNumber;Collection;Own;RetailerReference;Deactivated;Type_de_produit",
        "PRODUIT-AGEC;1;Hiver;;001;false;",
    ]
    value_lists = read_csv_parts(f"{folder}/value_lists")[1]
    assert sorted(row["value_list"] for row in value_lists) == ["x", "Été, 2024,Hiver"]


def test_unsafe_supplier_names_do_not_lose_or_misplace_files(spark, spec, tmp_path):
    names = ["A/B", "A\\B", "A-B", "", "..", "007", "100%", "é" * 300]
    master_df = samples.master(spark, [{"nom_fournisseur": name} for name in names])
    folder = run_request_export(master_df, spec, tmp_path).folder
    assert len(read_supplier_files(folder, "A-B/*/*")) == 3
    assert sorted(
        int(lines[1][4]) for lines in read_supplier_files(folder, "*/*/*")
    ) == list(range(1, 9))


def test_writes_requests_of_any_size_as_numbered_part_files(
    spark, spec, as_if_large, tmp_path
):
    master_df = samples.master(spark, [{}] * 25 + [{"nom_fournisseur": "Bolt"}])
    report = run_request_export(master_df, spec, tmp_path, rows_per_part=10)
    multi_part_dir, single_part_dir = sorted(
        to_local_path(report.folder).glob("suppliers/*/TLC_*")
    )
    assert sorted(path.name for path in multi_part_dir.iterdir()) == [
        f"part-0000{n}.csv" for n in (1, 2, 3)
    ]
    assert [path.name for path in single_part_dir.iterdir()] == ["part-00001.csv"]
    parts = read_supplier_files(report.folder, "Acme/*/*")
    written_rows = [(int(line[1]), line[4]) for lines in parts for line in lines[1:]]
    assert [lines[0][0] for lines in parts] == ["TraceType"] * 3
    assert [trace_number for trace_number, _ in written_rows] == list(range(1, 26))
    returned_df = report.rows.filter("folder = 'Acme'").select(
        "trace_number", "ref_produits"
    )
    assert to_multiset(returned_df) == to_multiset(written_rows)


def test_workbook_report_includes_part_number_and_path(spark, spec, tmp_path):
    rows = collect_dicts(
        run_workbook_export(samples.master(spark, [{}] * 25), spec, tmp_path, 13).rows
    )
    assert sorted((row["part"], row["path"][-15:]) for row in rows) == [
        (1, "part-00001.xlsx"),
        (2, "part-00002.xlsx"),
    ]
    assert sum(row["products"] for row in rows) == 25


def test_rerun_fully_replaces_previous_export(spark, spec, tmp_path):
    for names in (["Acme", "Bolt"], ["Bolt"], []):
        master_df = samples.master(spark, [{"nom_fournisseur": name} for name in names])
        run_request_export(master_df, spec, tmp_path)
        current_dir = to_local_path(VersionedFolder(spark, tmp_path).current().path)
        assert sorted(path.name for path in current_dir.glob("suppliers/*")) == names


def test_workbooks_have_drop_downs_on_enum_columns(spark, spec, tmp_path):
    master_df = samples.master(
        spark, [{"collection": "Hiver"}, {"type_de_produit": "TLC Jouet"}]
    )
    report = run_workbook_export(master_df, spec, tmp_path)
    toys, textiles = sorted(collect_dicts(report.rows), key=lambda row: row["category"])
    assert [(row["products"], row["drop_downs"]) for row in (toys, textiles)] == [
        (1, 0),
        (2, 1),
    ]
    path = to_local_path(report.folder) / textiles["path"]
    sheets = read_workbook_sheets(path)
    assert (path.parents[1].name, path.stat().st_size) == (
        "Acme",
        textiles["size_bytes"],
    )
    assert sheets["Request"]["rows"][1:] == [
        ["PRODUIT-AGEC", "1", "Hiver", "", "001", "false", ""],
        ["PRODUIT-AGEC", "2", "", "", "002", "false", ""],
    ]
    assert sheets["Request"]["drop_downs"] == {"C2:C1048576": "Lists!$A$2:$A$3"}
    assert sheets["Lists"]["rows"][:3] == [["Collection"], ["Été, 2024"], ["Hiver"]]
    assert (
        read_workbook_sheets(to_local_path(report.folder) / toys["path"])["Request"][
            "drop_downs"
        ]
        == {}
    )


def test_exports_workbook_for_every_sample_request(spark, odd_dir):
    requests = run_duckdb_query(odd_dir, "supplier_request_export").select(
        ["nom_fournisseur", "category"]
    )
    workbooks = collect_dicts(queries.supplier_request_workbooks(spark, odd_dir))
    product_counts = {
        (row["nom_fournisseur"], row["category"]): row["products"] for row in workbooks
    }
    assert product_counts == to_multiset(requests.to_pylist())
