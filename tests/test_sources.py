"""Tests for the CSV, landing folder, registry and table readers. Malformed inputs are synthetic."""

import json

import duckdb
import pytest

from lotledger.sources import csv, landing, registry
from lotledger.sources.tables import build_key_range_predicates
from tests import samples
from tests.helpers import (
    utc_timestamp,
    to_multiset,
    write_landing_file,
    settings,
    collect_tuples,
)


def test_rows_are_numbered_in_file_order_across_splits(spark, as_if_large, tmp_path):
    lines = [f"{number:04d}" for number in reversed(range(900))]
    write_landing_file(
        tmp_path / "b.csv",
        "\n".join(["C.lot", *lines[:600]]).encode(),
        utc_timestamp(1),
    )
    write_landing_file(
        tmp_path / "a.csv",
        "\n".join(["C.lot", *lines[600:]]).encode(),
        utc_timestamp(2),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = sorted(
            collect_tuples(csv.read_csv(spark, str(tmp_path), multi_line=False))
        )
    assert [(row[0], row[-1]) for row in rows] == list(enumerate(lines, 1))
    assert (rows[0][1:3], rows[-1][1:3]) == (
        ("b.csv", utc_timestamp(1)),
        ("a.csv", utc_timestamp(2)),
    )


def test_read_log_csv_preserves_raw_values(spark, tmp_path):
    content = '\ufefftraceId;_ErrorMessage;C.lot\r\n007;"a;""b""\nc"; NA\\\r\n'
    write_landing_file(tmp_path / "my log 100%.csv", content.encode(), utc_timestamp(1))
    log_df = csv.read_log_csv(spark, str(tmp_path))
    assert log_df.columns[2:] == ["uploaded_at", "trace_id", "error_message", "C.lot"]
    assert collect_tuples(log_df) == [
        (1, "my log 100%.csv", utc_timestamp(1), "007", 'a;"b"\nc', " NA\\")
    ]


def test_schema_inference_and_null_values_are_opt_in(spark, tmp_path):
    write_landing_file(tmp_path / "a.csv", b"n;word\n007;NA\n", utc_timestamp(1))
    df = csv.read_csv(spark, str(tmp_path), inferSchema=True, nullValue="NA")
    assert collect_tuples(df.select("n", "word")) == [(7, None)]


@pytest.mark.parametrize(
    ("content", "multi_line", "fault"),
    [
        (b"1;2\n3;4;5\n6;7\n", True, "more cells than the header"),
        (b'1;2\n"' + b"long\n" * 500 + b'";;\n', True, "more cells than the header"),
        (b"1;2;\n", False, "more cells than the header"),
        (b'1;"closed\nlater"\n2;"open\n3;4\n5;""\n', True, "a quote that never closes"),
        (b'"open', True, "a quote that never closes"),
        (b'1;"two\nlines"\n', False, "a quote that does not close on its line"),
        (b"1;\xe9\n", True, "bytes that are not UTF-8"),
    ],
    ids=range(7),
)
def test_malformed_file_error_includes_file_name(
    spark, tmp_path, content, multi_line, fault
):
    write_landing_file(tmp_path / "a.csv", b"x;y\n1;2\n", utc_timestamp(1))
    write_landing_file(tmp_path / "bad.csv", b"x;y\n" + content, utc_timestamp(1))
    with pytest.raises(csv.MalformedFileError, match=f"bad.csv has .*{fault}"):
        csv.read_cells(spark, str(tmp_path), multi_line)


def test_accepts_short_records_and_unescaped_quotes(spark, tmp_path):
    write_landing_file(
        tmp_path / "a.csv",
        b'x;y\n1\n5" nail;"a\n""b"";\n"\n"\n";"c\nd"\n',
        utc_timestamp(1),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8"}):
        rows = collect_tuples(csv.read_cells(spark, str(tmp_path)))
    assert rows == [("1", None), ('5" nail', 'a\n"b";\n'), ("\n", "c\nd")]


def test_file_modified_after_listing_has_null_content(spark, tmp_path):
    write_landing_file(tmp_path / "a.csv", b"old", utc_timestamp(1))
    files_df = landing.read_landing_folder(spark, str(tmp_path))
    write_landing_file(tmp_path / "a.csv", b"new", utc_timestamp(2))
    assert collect_tuples(files_df) == [("a.csv", utc_timestamp(1), None)]


def test_read_landing_folder_returns_all_files(spark, tmp_path):
    files = [
        ("a b+100%.csv", utc_timestamp(31), b"\xe9"),
        ("empty", utc_timestamp(31, 1), b""),
        ("_x", utc_timestamp(30), b"1"),
    ]
    files += [
        (name, utc_timestamp(1), b"2")
        for name in ("12:30.csv", "_a=b", ".hidden", "[1]*.csv")
    ]
    for name, modified_at, content in files:
        write_landing_file(tmp_path / name, content, modified_at)
    files_df = landing.read_landing_folder(spark, str(tmp_path))
    assert to_multiset(files_df) == to_multiset(files)
    assert to_multiset(
        landing.filter_files_by_date(files_df, utc_timestamp(31).date())
    ) == to_multiset(files[:2])


def test_parse_pages_requires_valid_json_object_with_data_array(spark):
    valid_body = samples.make_page_body("007", 12, None, " a")
    expected = {
        valid_body: ["007", "12", None, " a"],
        '{"data": [{"Other": 1}, 5, null, {"ReferenceProduit": ""}]}': [
            None,
            None,
            None,
            "",
        ],
        '{"numberOfElements": "many", "data": []}\n': [],
        **dict.fromkeys(
            [
                valid_body[:-1],
                valid_body[:-30],
                valid_body + valid_body,
                valid_body + "}",
                f"[{valid_body}]",
            ]
        ),
        **dict.fromkeys(
            ["{'data': []}", '{"data": {}}', '{"data": null}', "<html>", "", None]
        ),
        **dict.fromkeys(
            [valid_body + ',"x":1', valid_body + "],[1", valid_body[:-1] + ',"x":NaN}']
        ),
        json.dumps({"data": ['{"ReferenceProduit": "1"}', {"ReferenceProduit": 2}]}): [
            None,
            "2",
        ],
    }
    pages = [{"body": body} for body in expected] + [
        {"body": " " + valid_body, "http_status": 500}
    ]
    parsed_df = registry.parse_pages(samples.registry_pages(spark, pages))
    assert dict(collect_tuples(parsed_df.select("body", "references"))) == {
        **expected,
        " " + valid_body: None,
    }


@pytest.mark.parametrize("cuts", [[], ["b"], ["a", "it's", "z"]])
def test_key_ranges_cover_every_row_once(cuts):
    keys = [None, "", "a", "b", "it's", "zz"]
    with duckdb.connect() as connection:
        matched_rows = []
        for predicate in build_key_range_predicates("key", cuts):
            matched_rows += connection.execute(
                f"FROM unnest(?) t(key) WHERE {predicate}", [keys]
            ).fetchall()
    assert to_multiset(matched_rows) == to_multiset((key,) for key in keys)
