"""Test column functions against hand-computed results. The mojibake samples are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, map_entries

from lotledger.functions import (
    dates,
    delimited,
    encodings,
    file_names,
    links,
    messages,
    text,
    wording,
)
from tests import brute_force
from tests.helpers import utc_timestamp, evaluate

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def assert_function_results(
    spark, function, expected: dict, schema: str = "value string"
):
    assert (
        dict(zip(expected, evaluate(spark, function, schema, list(expected))))
        == expected
    )


@pytest.mark.parametrize(
    ("message", "error_type", "section", "quality", "kpi"),
    [
        (
            "Duplicate with T1",
            "Perfect Duplicate with T1",
            "perfect",
            "Duplicates",
            "Duplicate",
        ),
        (
            "Duplicate value of field MissingQty\r in TR_2, TR_3",
            "Logical Duplicate with TR_2, TR_3",
            "logical",
            "Duplicates",
            "Duplicate",
        ),
        (
            "Duplicate value of field a\nin TR_2",
            ...,
            "unclassified",
            "Duplicates",
            "Duplicate",
        ),
        (
            "Perfect Duplicate with TR_1",
            "Perfect Perfect Duplicate with TR_1",
            "unclassified",
            "Duplicates",
            "Duplicate",
        ),
        (
            "Missing relationship PRODUCTION->trace (a), PAIRING->trace (b)",
            ...,
            "missing",
            "no_prod_in_pairing",
            "Missing Relationship",
        ),
        (
            "Missing relationship trace ->PRODUCTION (a)",
            ...,
            "missing",
            "no_prod_in_prod",
            "Missing Relationship",
        ),
        (
            " Missing relationship",
            ...,
            "unclassified",
            "not defined",
            "Missing Relationship",
        ),
        (None, ..., "unclassified", "not defined", "Duplicate"),
    ],
)
def test_messages_are_normalized_and_classified(
    spark, message, error_type, section, quality, kpi
):
    def normalize_and_classify(column):
        normalized = messages.normalize_message(column)
        classifiers = (
            messages.report_section,
            messages.quality_class,
            messages.kpi_class,
        )
        return array(normalized, *(classify(normalized) for classify in classifiers))

    normalized = message if error_type is ... else error_type
    assert_function_results(
        spark, normalize_and_classify, {message: [normalized, section, quality, kpi]}
    )


def test_links_allow_one_hyphen_per_side_and_unicode_letters(spark):
    assert_function_results(
        spark,
        links.links_of,
        {
            "Missing relationship A-B-C->trace (x), trace->A-B-C (y)": [
                "B-C->trace (x)"
            ],
            "Missing relationship RÉC->trace (a\nb), trace ->B (c)": [
                "RÉC->trace (a\nb)"
            ],
            "Missing relationship A->trace ()": [],
            "missing relationship A->trace (x)": None,
        },
    )


def test_formats_english_missing_lot_descriptions(spark):
    assert_function_results(
        spark,
        wording.missing_lot_sentences,
        {
            "PRODUCTION->trace (lotNumber: L1)": [
                "lotNumber L1 not found in PRODUCTION"
            ],
            "trace->MAT-REC (C.lotNumber: L1, itemCode: X9)": [
                "lotNumber L1 not found in MAT-REC",
                "itemCode X9 not found in MAT-REC",
            ],
            "PAIRING->trace (site: S1, lotNumber: A\u00a0B)": [
                "lotNumber A not found in PAIRING"
            ],
            "PAIRING->trace (lot_Number: L1)": [],
            "trace->check (lotNumber itemCode: 5)": ["lotNumber 5 not found in "],
            "RÉC->trace (lotNumber)": ["lotNumber  not found in "],
        },
    )


def test_descriptions_are_grouped_by_relationship_preserving_order_and_duplicates(
    spark,
):
    message = (
        "Missing relationship B->trace (aCode: 1), A->trace (x), B->trace (aCode: 1)"
    )
    repeated_description = "aCode 1 not found in B,\naCode 1 not found in B"
    assert_function_results(
        spark,
        lambda column: map_entries(wording.build_triage_descriptions(column)),
        {
            message: [("B->trace", repeated_description), ("A->trace", "")],
            "Duplicate with TR_1": None,
        },
    )


def test_french_descriptions_use_rules_for_row_trace_type(spark):
    predecessor = "(C.PredecesseurTypeFlux: A, C.PredecesseurCelluleOrigine: 3)"
    assert_function_results(
        spark,
        wording.lineage_gap_sentence,
        {
            ("trace->BRASSERIE-REC (C.NumeroLotSource: 7)", "BRASSERIE-OF"): (
                "Absence BRASSERIE-REC amont dont (NumeroLotReception : 7)"
            ),
            ("BRASSERIE-COND->trace (NumeroLotProduction: 7)", "BRASSERIE-OF"): (
                "Absence BRASSERIE-COND aval dont (NumeroLotProductionSource : 7)"
            ),
            (f"trace->MALTERIE-OF {predecessor}", "MALTERIE-EXP"): (
                "Absence MALTERIE-OF amont dont (TypeFlux: A, CelluleDestination: 3)"
            ),
            ("MALTERIE-OF->trace (NumeroFlux: 5)", "MALTERIE-REC"): (
                "Absence MALTERIE-OF aval dont un (C.PredecesseurNumeroFlux: 5)"
            ),
            ("MALTERIE-OF->trace (NumeroFlux: 5)", None): (
                "Absence MALTERIE-OF aval dont un (NumeroFlux: 5)"
            ),
            ("trace->A (two\nlines)", "MALTERIE-OF"): "Absence A amont dont None",
        },
        "link string, trace_type string",
    )


def test_dates_ignore_offsets_and_session_time_zone(spark):
    assert_function_results(
        spark,
        lambda column: dates.format_report_date(dates.parse_iso_date(column)),
        {
            "2024-01-02T00:30:00+02:00": "2024 / 01 / 02",
            "2024-02-29": "2024 / 02 / 29",
            **dict.fromkeys(
                ["2023-02-29", "2024-1-2", " 2024-01-02", "02/01/2024", "", None]
            ),
        },
    )
    expected = {
        utc_timestamp(30, 23.99): date(2024, 1, 30),
        utc_timestamp(31): date(2024, 1, 31),
    }
    assert_function_results(spark, dates.utc_day, expected, "value timestamp")


def test_percent_labels_use_exact_half_up_rounding(spark):
    expected = {
        (1, 32): "3.13%",
        (1, 2): "50.00%",
        (201, 20_000): "1.01%",
        (0, 7): "0.00%",
    }
    expected |= {(3, 3): "100.00%", (None, 0): None, (0, 0): None}
    assert_function_results(
        spark, text.percent_label, expected, "part bigint, total bigint"
    )


def test_parses_counts_and_returns_null_for_invalid_values(spark):
    invalid = ["3,0", "n/a", "", "1234567890", "5\n", "٣", None]
    assert_function_results(
        spark, text.typed_count, {" +05 ": 5, "-3": -3, **dict.fromkeys(invalid)}
    )


def test_headers_are_normalized_to_column_names(spark):
    headers = [
        "Emballage : recyclabilité",
        " Infos\u00a0\t(Fournisseur) ",
        "Œ/É-1",
        "",
        None,
    ]
    assert_function_results(
        spark,
        text.clean_header,
        {header: brute_force.clean_header(header) for header in headers},
    )
    assert_function_results(
        spark,
        lambda header: text.column_name(text.clean_header(header)),
        {headers[0]: "emballage__recyclabilite", headers[1]: "infos_fournisseur"},
    )


def test_parses_file_names_and_sanitizes_path_segments(spark):
    kinds = {
        "produit_fournisseur.csv": "supplier",
        "x_Produit": "product",
        "notes.csv": None,
    }
    assert_function_results(spark, file_names.feed_kind, kinds)
    assert_function_results(
        spark,
        file_names.has_csv_extension,
        {"a.CSV": True, "a.csv.bak": False, "csv": False},
    )
    assert_function_results(
        spark, file_names.series_name, {"a_b_c_d.csv": "a_b_c", "a_b.csv": "a_b.csv"}
    )
    segments = {
        "A/B\\C 100%": "A-B-C 100%",
        "..": "-.",
        "_SUCCESS": "-SUCCESS",
        "a:\n": "a--",
    }
    assert_function_results(spark, file_names.path_segment, segments)
    digests = evaluate(
        spark, file_names.path_segment, "name string", ["", "é" * 300, "é" * 301]
    )
    assert [len(digest) for digest in set(digests)] == [16, 16, 16]
    assert_function_results(spark, file_names.path_segment, {"x" * 255: "x" * 255})


def test_cp1252_decoding_matches_python_for_every_byte(spark):
    single_bytes = [bytes([byte]) for byte in range(256)]
    expected = {
        content: content.decode("cp1252", "ignore") or None for content in single_bytes
    }
    assert_function_results(spark, encodings.decode_cp1252, expected, "content binary")


def test_utf8_decoding_returns_null_for_invalid_bytes(spark):
    invalid = [b"\xe9", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    expected = {"é😀".encode(): "é😀", b"": "", **dict.fromkeys(invalid)}
    assert_function_results(spark, encodings.decode_utf8, expected, "content binary")


def test_repairs_only_one_layer_of_mojibake(spark):
    unrepairable = ["SÃO", "Ã©\ufffd", "Ã\x81", "Ã©工"]
    expected = {"dâ€™Ã©tÃ©": "d’été", "ÃƒÂ©": "Ã©", **dict.fromkeys(unrepairable)}
    assert_function_results(spark, encodings.repair_garbled, expected)


def test_split_records_follows_csv_dialect(spark):
    assert_function_results(
        spark,
        delimited.split_records,
        {
            "a;b\r\n\r\n1;\n;\n2": [["a", "b"], ["1", None], [None, None], ["2"]],
            'a;b\n"x;\r\n""y""";5" \\\n"";': [
                ["a", "b"],
                ['x;\r\n"y"', '5" \\'],
                [None, None],
            ],
            "\n\n": [],
            "a\n1;2": None,
            'a;b\n"never closed;\n2': None,
        },
    )


def test_long_cells_do_not_overflow_the_stack(spark):
    cell = 'a"\n;' * 200_000
    assert_function_results(
        spark, delimited.split_records, {'"' + cell.replace('"', '""') + '"': [[cell]]}
    )


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.text('aé;;""\n\r \\', max_size=14), min_size=100, max_size=100))
def test_split_records_matches_reference_parser(spark, texts):
    texts += [";;;;;;\n" + body for body in texts]
    assert_function_results(
        spark,
        delimited.split_records,
        {body: brute_force.split_records(body) for body in texts},
    )


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.none() | st.text('a;"\n\r \\', min_size=1), min_size=1), min_size=30
    )
)
def test_rendered_records_round_trip(spark, records):
    def round_trip(cells):
        return delimited.split_records(delimited.render_record(cells))

    parsed_records = evaluate(spark, round_trip, "cells array<string>", records)
    assert parsed_records == [[cells] for cells in records]
