"""Compare supplier and product feed parsing with a pure-Python reference reader."""

from collections import defaultdict

import pytest

from lotledger.plans.catalogue import landing_checks, queries
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.rules.catalogue import FEEDS
from lotledger.sources.feeds import feed_rows, inspect_feed_files
from tests import brute_force
from tests.helpers import to_multiset, collect_dicts, read_parquet_rows
from tests.samples import landing_files, make_product_file, make_supplier_file


def replace_in_content(file: dict, old: bytes, new: bytes) -> dict:
    return {**file, "content": file["content"].replace(old, new, 1)}


# Synthetic corrupt and edge-case files, as (file, expected encoding, expected verdict).
EDGE_CASE_FILES = [
    (make_product_file(1, ("1", "été €")), "cp1252", "accepted"),
    (make_product_file(2, ("1", "été 工"), encoding="utf-8"), "utf-8", "accepted"),
    (make_product_file(3, ("1", "SÃO")), None, "unreadable"),
    (make_product_file(4, ("1", "SÃO"), encoding="utf-8"), None, "unreadable"),
    (make_product_file(5), "cp1252", "accepted"),
    (make_product_file(6, ("1", "x"), lacking="ref_produit"), "cp1252", "bad_header"),
    (
        replace_in_content(
            make_product_file(7), b"\r\n", b";x\n" + b";" * 33 + b"\xc3\n"
        ),
        "cp1252",
        "accepted",
    ),
    (
        replace_in_content(
            make_product_file(8, ("1", "é")), b"ref", b"\xef\xbb\xbfref"
        ),
        "cp1252",
        "accepted",
    ),
    (make_supplier_file(1, ("007", "SÃO ")), "cp1252", "accepted"),
    (
        replace_in_content(make_supplier_file(2, ("1", "x")), b";x", b";\x81"),
        None,
        "unreadable",
    ),
    (
        replace_in_content(
            make_supplier_file(3), b"localisation;", b"Nom  Fournisseur;"
        ),
        "cp1252",
        "bad_header",
    ),
    (
        replace_in_content(make_supplier_file(4), b"localisation;", b";"),
        "cp1252",
        "bad_header",
    ),
    (
        replace_in_content(make_supplier_file(5), b"localisation;", b""),
        None,
        "unreadable",
    ),
    (make_supplier_file(6, ("1", '"open')), None, "unreadable"),
    ({**make_supplier_file(7), "content": b""}, None, "unreadable"),
    ({**make_supplier_file(8), "file_name": "stock.csv"}, None, "unknown_kind"),
]


@pytest.fixture(scope="module")
def readings(odd_dir) -> list[dict]:
    files = [file for file, *_ in EDGE_CASE_FILES] + read_parquet_rows(
        odd_dir, "landing_files"
    )
    return [brute_force.read_feed_file(file) for file in files]


@pytest.fixture(scope="module")
def files(spark, readings):
    return landing_files(spark, readings)


def test_invalid_files_are_quarantined_with_raw_content(
    spark, files, readings, tmp_path
):
    store = CatalogueStore(spark, tmp_path)
    verdicts_df = landing_checks.validate_files(files, store)
    results_by_file = {
        row["file_name"]: (row["encoding"], row["verdict"])
        for row in collect_dicts(verdicts_df)
    }
    for file, encoding, verdict in EDGE_CASE_FILES:
        assert results_by_file[file["file_name"]] == (encoding, verdict)
    assert to_multiset(verdicts_df) == to_multiset(
        (
            file["file_name"],
            file["feed"] and file["feed"].name,
            file["encoding"],
            file["verdict"],
            len(file["rows"]) if file["verdict"] == "accepted" else None,
        )
        for file in readings
    )
    assert to_multiset(
        store.quarantine.read().select("file_name", "reason", "content")
    ) == to_multiset(
        (file["file_name"], file["verdict"], file["content"])
        for file in readings
        if file["verdict"] != "accepted"
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cells_are_mapped_to_columns_by_header(files, readings, feed):
    feed_df = feed_rows(inspect_feed_files(files), feed)
    assert to_multiset(
        feed_df.select("source_file", "record_no", *feed.columns)
    ) == to_multiset(
        (file["file_name"], record_no, *map(row.get, feed.columns))
        for file in readings
        if file["feed"] == feed
        for record_no, row in enumerate(file["rows"], 1)
    )


def test_headers_are_counted_once_per_file(files, readings):
    occurrences_by_header = defaultdict(list)
    for file in readings:
        names = [brute_force.clean_header(header) for header in file["header"]]
        for name in set(names):
            is_read = names.index(name) < file["feed"].columns_read
            occurrences_by_header[file["feed"], name].append(
                (is_read, file["modified_at"])
            )
    expected = []
    for (feed, name), occurrences in occurrences_by_header.items():
        read_flags, timestamps = zip(*occurrences)
        is_known = brute_force.column_name(name) in feed.columns
        counts = (read_flags.count(True), read_flags.count(False))
        expected.append(
            (feed.name, name, is_known, *counts, min(timestamps), max(timestamps))
        )
    assert to_multiset(landing_checks.count_headers(files)) == to_multiset(expected)


def test_mojibake_repair_matches_python_codecs(spark, odd_dir):
    def repair_mojibake(cell):
        try:
            return cell.encode("cp1252").decode("utf-8")
        except UnicodeError:
            return None

    assert to_multiset(queries.repair_garbled_cells(spark, odd_dir)) == to_multiset(
        (
            feed.name,
            row["row_id"],
            name,
            row["source_file"],
            row[name],
            repair_mojibake(row[name]),
        )
        for feed in FEEDS
        for row in read_parquet_rows(odd_dir, f"{feed.name}_feed")
        for name in feed.columns
        if {"Ã", "\ufffd"} & set(row[name] or "")
    )
