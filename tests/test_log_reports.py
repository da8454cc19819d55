"""Test the output files of the triage, lineage and relationship reports."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, when

from lotledger.operators.cleaning import MissingColumnsError
from lotledger.operators.reshape import TooManyColumnsError
from lotledger.plans.errors.missing_lots import write_relationship_table
from lotledger.plans.errors.triage import run_error_triage
from lotledger.plans.lineage.gap_report import run_lineage_gap_report
from lotledger.plans.uploads.large_logs import run_log_reports
from lotledger.rules.errors import LOG_ORIGIN_COLUMNS
from lotledger.rules.uploads import CLIENT_HEADERS
from lotledger.sources.tables import read_table
from tests import samples
from tests.brute_force import build_upload_reports
from tests.helpers import csv_records, read_csv_parts, collect_dicts, to_local_path

RUN_DATE = date(2024, 1, 31)
MISSING_LINKS_MESSAGE = (
    "Missing relationship trace->DYE (lotNumber: L1), PAIRING->trace (itemCode: X)"
)
EMPTY_LINE = dict.fromkeys(
    ["trace_id", "trace_type", "trace_number", "manufacturer", "created_at"]
)


@pytest.fixture(scope="module")
def log(spark):
    return samples.error_log(
        spark,
        [
            {
                "error_message": "Duplicate with TR_9",
                "error_code": "E409",
                "business_name": "b",
            },
            {
                "error_message": MISSING_LINKS_MESSAGE,
                "c_lot_number": "L1",
                "remark": ' "a;b" ',
            },
            EMPTY_LINE,
            {"error_message": "Invalid date"},
            {
                "error_message": "Missing relationship A->trace (x)",
                "c_lot_number": "L2",
            },
        ],
    )


def test_triage_writes_expected_files(log, tmp_path):
    folder = to_local_path(run_error_triage(log, tmp_path, RUN_DATE).folder)
    assert "2024-01-31" in folder.name
    first_row = {
        "row_id": "2",
        "source_file": "errors_site_a_1.csv",
        "trace_type": "DATA-QUALITY-PRODUCTION",
        "trace_number": "007",
        "parent_id": "TR_1",
        "parent_type": "PRODUCTION",
        "manufacturer": "Acme",
        "parent_number": "007",
        "remark": ' "a;b" ',
        "c_lot_number": "L1",
        "data_quality_type": "no_prod_in_pairing",
        "error_status": "on going",
        "time_since_error": "2024 / 01 / 02",
        "trace->DYE": "lotNumber L1 not found in DYE",
        "PAIRING->trace": "itemCode X not found in PAIRING",
        "A->trace": "",
    }
    unmasked_columns = ("source_file", "trace_type", "trace_number", "parent_type")
    masked_row = {
        name: cell if name in unmasked_columns else ""
        for name, cell in first_row.items()
    }
    masked_row |= {"row_id": "5", "c_lot_number": "L2"}
    header, missing_relationship_rows = read_csv_parts(folder / "Missing_relationship")
    assert (header, missing_relationship_rows) == (
        list(first_row),
        [first_row, masked_row],
    )

    header, perfect_duplicate_rows = read_csv_parts(folder / "Perfect_duplicate")
    assert header == [*list(first_row)[:10], "error_type", *list(first_row)[10:13]]
    assert [row["error_type"] for row in perfect_duplicate_rows] == [
        "Perfect Duplicate with TR_9"
    ]
    assert read_csv_parts(folder / "Logic_duplicate") == (header, [])
    assert [row["row_id"] for row in read_csv_parts(folder / "Unclassified")[1]] == [
        "4"
    ]
    kpis = read_csv_parts(folder / "KPI")[1]
    assert [
        (row["trace_number"], row["kpi_type"], row["error_count"]) for row in kpis
    ] == [
        ("1", "Duplicate", "2"),
        ("2", "Missing Relationship", "2"),
    ]


def test_lineage_report_writes_expected_files(log, tmp_path):
    folder = to_local_path(run_lineage_gap_report(log, tmp_path).folder)
    header, (first_row, masked_row) = read_csv_parts(folder / "Missing_relationship")
    assert {"created_at", "error_code"} <= set(header)
    assert not {"error_message", "error_type", "lot_number"} & set(header)
    assert header[-3:] == ["trace->DYE", "PAIRING->trace", "A->trace"]
    assert first_row["trace->DYE"] == "Absence DYE amont dont (lotNumber: L1)"
    assert (masked_row["trace_id"], masked_row["A->trace"]) == (
        "",
        "Absence A aval dont (x)",
    )
    assert len(read_csv_parts(folder / "Unclassified")[1]) == 1


def test_missing_relationship_part_files_preserve_row_order(
    spark, data_dir, as_if_large, tmp_path
):
    report = run_lineage_gap_report(
        read_table(spark, data_dir, "brewery_log"), tmp_path
    )
    parts = map(
        csv_records, to_local_path(report.folder).glob("Missing_relationship/*.csv")
    )
    row_ids = [[int(line[0]) for line in lines[1:]] for lines in parts]
    assert len(row_ids) > 1
    assert row_ids == [sorted(part_ids) for part_ids in row_ids]


def test_relationship_limit_is_configurable(log, tmp_path):
    with pytest.raises(TooManyColumnsError, match="more than 2"):
        run_error_triage(log, tmp_path, RUN_DATE, max_relationships=2)


def build_expected_reports(rows: list[dict], report_kind: str) -> dict[tuple, list]:
    """Return expected lines by (source file, report), treating each source file as one upload."""
    uploads = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_id"]):
        cells = {
            name: cell for name, cell in row.items() if name not in LOG_ORIGIN_COLUMNS
        }
        record = {
            CLIENT_HEADERS.get(name, name): cell or None for name, cell in cells.items()
        }
        uploads[row["source_file"]].append(record)
    return {
        (source_file, name): lines
        for source_file, records in uploads.items()
        for name, lines in build_upload_reports(records, report_kind).items()
    }


@pytest.mark.parametrize(
    ("table", "kind"), [("error_log", "triage"), ("brewery_log", "lineage")]
)
def test_large_log_reports_match_upload_reports(
    spark, odd_dir, as_if_large, tmp_path, table, kind
):
    hot_file_name = when(col("row_id") % 3 == 0, "one_hot_upload_.csv")
    log_df = read_table(spark, odd_dir, table)
    log_df = log_df.withColumn("source_file", coalesce(hot_file_name, "source_file"))
    manifest = collect_dicts(
        run_log_reports(log_df, kind, tmp_path, RUN_DATE, rows_per_part=200).rows
    )
    expected = build_expected_reports(collect_dicts(log_df), kind)
    assert (
        len(manifest) == len(expected) == len({row["output_path"] for row in manifest})
    )
    for row in manifest:
        header, *lines = expected[row["source_file"], row["report"]]
        folder = to_local_path(row["output_path"])
        parts = [csv_records(path) for path in sorted(folder.iterdir())]
        assert folder.name == row["output_name"] and all(
            part[0] == header for part in parts
        )
        assert [line for part in parts for line in part[1:]] == lines
        assert (row["header"], row["row_count"]) == (";".join(header), len(lines))
        assert row["filled_cells"] == sum(cell != "" for line in lines for cell in line)
    assert list(
        tmp_path.glob("*/*/Missing_relationship_one_hot_upload*/part-00003.csv")
    )


def test_large_log_reports_use_client_headers(log, tmp_path):
    rows = collect_dicts(run_log_reports(log, "triage", tmp_path, RUN_DATE).rows)
    (relationship_report,) = (
        row for row in rows if row["report"] == "Missing_relationship"
    )
    assert (
        relationship_report["output_name"]
        == "Missing_relationship_errors_site_a_2024-01-31.csv"
    )
    assert relationship_report["header"] == (
        "TraceType;TraceNumber;ParentId;ParentType;Manufacturer;ParentNumber;remark;C.lotNumber;"
        "DataQualityType;ErrorStatus;TimeSinceError;trace->DYE;PAIRING->trace;A->trace"
    )


def test_missing_column_fails_job_before_any_write(log, tmp_path):
    with pytest.raises(MissingColumnsError, match="manufacturer, created_at"):
        run_error_triage(log.drop("created_at", "manufacturer"), tmp_path, RUN_DATE)
    with pytest.raises(MissingColumnsError, match="error_message"):
        run_lineage_gap_report(log.drop("error_message"), tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_pivoted_relationships_stay_aligned_with_source_rows(log, tmp_path):
    header, rows = read_csv_parts(write_relationship_table(log, tmp_path).folder)
    assert header == ["row_id", "trace->DYE", "PAIRING->trace", "A->trace"]
    assert sorted(list(row.values()) for row in rows) == [
        ["2", "trace->DYE (lotNumber: L1)", "PAIRING->trace (itemCode: X)", ""],
        ["5", "", "", "A->trace (x)"],
    ]
