"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import random
import struct

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import collect_dicts, make_df
from tests.llm.samples import (
    preserves_clashing_columns,
    random_words,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(14)
    words = {"aa": random_words(rng, 400), "bb": random_words(rng, 400)}

    def random_line(language: str, num_words: int = 60) -> str:
        return " ".join(rng.choices(words[language], k=num_words))

    clean_docs = {
        n: (random_line(lang), lang) for n, lang in enumerate(["aa", "bb"] * 10)
    }
    return clean_docs | {
        20: (None, "aa"),
        21: ("", None),
        22: ("12345 !!!", "bb"),
        30: (clean_docs[0][0], "aa"),
        31: (f"{clean_docs[2][0]} more\n{random_line('aa')}", "aa"),
        40: (clean_docs[4][0].replace(" ", "   "), "aa"),
        50: (f"{clean_docs[6][0].replace(' ', ', ')}\n{random_line('aa')}", "aa"),
        60: (random_line("bb", 20_000), None),
        None: (random_line("bb"), "bb"),
    }


def test_each_stage_processes_previous_stage_output(
    spark, texts, tokenizer, tmp_path, monkeypatch
):
    rows = [
        (n, text, lang, None, text and len(text) or 0)
        for n, (text, lang) in texts.items()
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[1]]))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, input_dir: stage_inputs.append(df) or stage(
            spark, df, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in STAGES.items()],
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)).sort("piece"))

    rows_by_stage = [collect_dicts(df) for df in stage_inputs]
    ids_by_stage = [
        {row["doc_id"] for row in stage_rows} for stage_rows in rows_by_stage
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{20, 21, 22}, {30}, {40}, set()]
    assert all(df.dtypes == docs_df.dtypes for df in stage_inputs)
    assert len(rows_by_stage[-1]) == len(ids_by_stage[-1])
    for row in rows_by_stage[-1]:
        assert row["text"] == texts[row["doc_id"]][0].split("\n")[-1]
        assert row["n_chars"] == len(row["text"]) and preserves_clashing_columns(row)
        token_bytes = b"".join(
            piece["ids"] for piece in pieces if piece["doc_id"] == row["doc_id"]
        )
        expected = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        assert token_bytes == struct.pack(f"<{len(expected)}I", *expected)


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("language_id", 0),
        ("line_dedup", 3),
        ("simhash_near_dedup", 1),
        ("substring_dedup", 3),
        ("best_fit_packing", 3),
    ],
)
def test_stage_handles_null_rows_and_empty_input(spark, name, rows_out):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [{}, {}, {"doc_id": 1, "text": ""}])
    assert len(collect_dicts(STAGES[name](spark, docs_df, "unused"))) == rows_out
    assert (
        collect_dicts(STAGES[name](spark, docs_df.filter(lit(False)), "unused")) == []
    )


def run_passage_removal(spark, *texts: str) -> list[str]:
    docs_df = make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    deduped_df = STAGES["substring_dedup"](spark, docs_df, "unused")
    return [row["text"] for row in collect_dicts(deduped_df.sort("doc_id"))]


def test_removes_short_duplicate_lines_and_documents_before_packing(spark):
    assert run_passage_removal(spark, "a note", "A, note!", "a note\nnew") == [
        "a note",
        "new",
    ]


def test_removes_duplicate_passage_within_distinct_line_before_packing(spark):
    passage = " ".join(random_words(random.Random(16), 51))
    first = f"one {passage} two"
    assert run_passage_removal(spark, first, f"three {passage} four") == [
        first,
        "three  four",
    ]
