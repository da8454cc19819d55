"""Compare error log upload processing and report contents with a reference implementation."""

from datetime import date

import pytest

from lotledger.plans.uploads import contents, reports
from lotledger.plans.uploads.queries import LISTING_COLUMNS
from lotledger.rules.errors import SECTION_REPORTS, SECTION_SHEETS
from lotledger.sinks.versions import AppendTable
from tests import brute_force
from tests.helpers import (
    utc_timestamp,
    to_multiset,
    csv_records,
    collect_dicts,
    make_df,
    to_local_path,
    read_parquet_rows,
    read_workbook_sheets,
)
from tests.samples import UPLOAD_FILES_SCHEMA

HEADER = b"traceId;TraceType;Manufacturer;createdAt;_ErrorMessage"

# Synthetic malformed and edge-case uploads: (file name, content, expected verdict).
EDGE_CASE_UPLOADS = [
    ("a.txt", b"\xff", "extension"),
    ("a.csv", HEADER + b'\n"\xe9', "encoding"),
    ("a.csv", b'"open', "malformed"),
    ("a.csv", HEADER + b"\n1;2;3;4;5;6", "malformed"),
    ("a.csv", b"", "empty"),
    ("a.csv", b"\xef\xbb\xbf\n" + HEADER + b"\r\n\r\n", "empty"),
    ("a.csv", HEADER.replace(b";", b",") + b"\n1,2,3,4,5", "header"),
    ("a.csv", HEADER + b";TraceId\n1", "header"),
    ("a.csv", HEADER + b";\n1", "header"),
    ("a.CSV", HEADER + b"\n;;\n", "accepted"),
    (
        "../up_a_b_c.csv",
        HEADER + b';TraceNumber;"C.a;b";old->link;Unused\n'
        b'T;A; M ;2024-01-02;"Missing relationship B->trace (aCode: ""1"",\nbNumber: 2)";007;NA;x\n'
        b"T;A;M;bad;Missing relationship A->trace (site: 1), B->trace (aCode: 3);008;\\;y\n"
        b";;M;2024-01-03;Missing relationship\n"
        b";B;M;2024-01-03;Missing relationship\n"
        b"T;A;M;2024-01-03;Duplicate with TR_1\n",
        "accepted",
    ),
]


@pytest.fixture(scope="module")
def files(odd_dir) -> list[dict]:
    synthetic_files = [
        {
            "file_name": name,
            "report_kind": kind,
            "uploaded_at": utc_timestamp(1),
            "content": content,
        }
        for kind in ("triage", "lineage")
        for name, content, _ in EDGE_CASE_UPLOADS
    ]
    files_with_ids = [
        {"upload_id": -index, **file} for index, file in enumerate(synthetic_files, 1)
    ]
    return files_with_ids + read_parquet_rows(odd_dir, "upload_files")


@pytest.fixture(scope="module")
def uploads(spark, files):
    return make_df(spark, UPLOAD_FILES_SCHEMA, files)


@pytest.fixture(scope="module")
def readings(files) -> dict[int, tuple[str, list[dict]]]:
    return {file["upload_id"]: brute_force.read_upload(file) for file in files}


def test_upload_validation_returns_first_matching_verdict(
    spark, files, uploads, readings, tmp_path
):
    verdicts = {
        row["upload_id"]: row
        for row in collect_dicts(contents.screen_uploads(uploads, tmp_path))
    }
    for index, (*_, verdict) in enumerate(EDGE_CASE_UPLOADS, 1):
        assert verdicts[-index]["verdict"] == verdict
    assert {
        upload_id: (row["verdict"], row["record_count"])
        for upload_id, row in verdicts.items()
    } == {
        upload_id: (verdict, len(records) or None)
        for upload_id, (verdict, records) in readings.items()
    }
    rejects_df = AppendTable(spark, tmp_path, contents.REJECTS_SCHEMA).read()
    assert to_multiset(
        rejects_df.select("upload_id", "reason", "content")
    ) == to_multiset(
        (file["upload_id"], verdict, file["content"])
        for file in files
        if (verdict := readings[file["upload_id"]][0]) != "accepted"
    )


def test_explode_cells_preserves_values_and_positions(uploads, readings):
    assert to_multiset(contents.explode_cells(uploads)) == to_multiset(
        (upload_id, record_no, column_no, name, cell)
        for upload_id, (_, records) in readings.items()
        for record_no, record in enumerate(records, 1)
        for column_no, (name, cell) in enumerate(record.items(), 1)
        if cell is not None
    )


def test_column_profile(uploads, readings):
    profile_df = contents.profile_columns(uploads)
    assert to_multiset(profile_df.drop("family", "triage_name")) == to_multiset(
        (
            upload_id,
            column_no,
            name,
            sum(record[name] is not None for record in records),
        )
        for upload_id, (_, records) in readings.items()
        for column_no, name in enumerate(records[0] if records else (), 1)
    )
    upload_profile = collect_dicts(
        profile_df.filter(profile_df.upload_id == -len(EDGE_CASE_UPLOADS))
    )
    assert {
        row["column_name"]: (row["family"], row["triage_name"])
        for row in upload_profile
    } == {
        "traceId": ("record", "ParentId"),
        "TraceType": ("record", "ParentType"),
        "Manufacturer": ("record", "Manufacturer"),
        "createdAt": ("helper", None),
        "_ErrorMessage": ("message", None),
        "TraceNumber": ("record", "ParentNumber"),
        "C.a;b": ("component", "C.a;b"),
        "old->link": ("relationship", "old->link"),
        "Unused": ("record", None),
    }


@pytest.mark.parametrize("kind", ["triage", "lineage"])
def test_report_files_match_reference_output(
    spark, files, uploads, readings, tmp_path, kind
):
    if kind == "triage":
        report = reports.run_upload_triage(uploads, tmp_path, date(2024, 1, 31))
    else:
        report = reports.run_upload_lineage(uploads, tmp_path)
    matching_files = [file for file in files if file["report_kind"] == kind]
    expected_listing, expected_rejects = [], []
    for file in matching_files:
        verdict, records = readings[file["upload_id"]]
        if verdict != "accepted":
            expected_rejects.append((file["upload_id"], verdict))
            continue
        series = "_".join(file["file_name"].split("_")[:3])
        for name, rows in brute_force.build_upload_reports(records, kind).items():
            output_name = (
                f"{name}_{series}{'_2024-01-31' if kind == 'triage' else ''}.csv"
            )
            folder = to_local_path(report.folder) / str(file["upload_id"])
            assert csv_records(folder / output_name.replace("/", "-")) == rows
            non_empty_count = sum(cell != "" for row in rows[1:] for cell in row)
            header = ";".join(rows[0])
            expected_listing.append(
                (
                    file["upload_id"],
                    name,
                    output_name,
                    header,
                    len(rows) - 1,
                    non_empty_count,
                )
            )
    assert to_multiset(report.rows.select(*LISTING_COLUMNS)) == to_multiset(
        expected_listing
    )
    assert len(list(tmp_path.rglob("*.csv"))) == len(expected_listing)
    rejects_df = spark.read.parquet(f"{report.folder}/{reports.REJECTS_FOLDER}")
    assert to_multiset(rejects_df.select("upload_id", "reason")) == to_multiset(
        expected_rejects
    )


def test_workbook_sheets_match_report_sections(files, uploads, readings, tmp_path):
    report = reports.run_upload_workbooks(uploads, tmp_path, date(2024, 1, 31))
    listing = {row["upload_id"]: row for row in collect_dicts(report.rows)}
    assert listing.keys() == {
        upload_id for upload_id, (_, records) in readings.items() if records
    }
    for file in (file for file in files if file["upload_id"] in listing):
        listing_row = listing[file["upload_id"]]
        expected = brute_force.build_upload_reports(
            readings[file["upload_id"]][1], file["report_kind"]
        )
        sheets = read_workbook_sheets(
            to_local_path(report.folder) / listing_row["path"]
        )
        for section, name in SECTION_REPORTS.items():
            assert sheets[SECTION_SHEETS[section]]["rows"] == expected[name]
            assert listing_row[f"{section}_rows"] == len(expected[name]) - 1


def test_only_overlong_file_names_are_truncated_keeping_section_and_extension(
    spark, tmp_path
):
    content = HEADER + b"\nT;A;M;2024-01-03;Duplicate with TR_1"
    rows = [
        (length, "n" * length + ".csv", "lineage", utc_timestamp(1), content)
        for length in (185, 300)
    ]
    report = reports.run_upload_lineage(
        make_df(spark, UPLOAD_FILES_SCHEMA, rows), tmp_path
    )
    output_files = collect_dicts(
        spark.read.parquet(f"{report.folder}/{reports.FILES_FOLDER}")
    )
    assert len(output_files) == 6
    for row in output_files:
        path = to_local_path(report.folder) / row["path"]
        assert path.is_file() and path.match(f"{row['report']}_*.csv")
        assert (path.name == row["output_name"]) == (row["upload_id"] == 185)
