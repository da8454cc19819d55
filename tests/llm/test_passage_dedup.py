"""Test passage deduplication on handcrafted documents."""

import random

import pytest

from lotledger.llm.passage_dedup import dedupe_passages
from lotledger.llm.queries import deduplicated_passages
from tests.helpers import to_multiset, collect_dicts
from tests.llm.samples import (
    make_documents_df,
    preserves_clashing_columns,
    random_text,
    random_words,
)


def run_passage_dedup(spark, rows, **options):
    result_rows = collect_dicts(
        dedupe_passages(make_documents_df(spark, rows), **options)
    )
    assert all(preserves_clashing_columns(row, "removed_spans") for row in result_rows)
    return to_multiset(
        (
            row["doc_id"],
            row["text"],
            *(tuple(span.values()) for span in row["removed_spans"]),
        )
        for row in result_rows
    )


def test_removes_later_duplicate_lines_and_reports_original_character_offsets(spark):
    rows = [
        (2, "😀 new\nONE,  ﬁsh!\n---\nété\nend"),
        (1, "one fish\ne\u0301te\u0301\none fish"),
        (3, None),
        (4, ""),
        (5, "twice\n"),
        (5, "twice\n"),
        (None, "end"),
        (6, "again\n" * 20_000),
    ]
    assert run_passage_dedup(spark, rows, min_words=1) == to_multiset(
        [
            (1, "one fish\ne\u0301te\u0301\n", (15, 23)),
            (2, "😀 new\nend", (6, 25)),
            (3, None),
            (4, ""),
            (5, "twice\n"),
            (5, "twice\n"),
            (None, "", (0, 3)),
            (6, "again\n", (6, 120_000)),
        ]
    )


def test_removes_only_passages_of_at_least_fifty_words_by_default(spark):
    rng = random.Random(12)
    first, second, short, long = (
        random_text(rng, num_words) for num_words in (25, 25, 49, 50_000)
    )
    passage = f"{first}\n{second}\n"
    non_contiguous = f"{first}\nbetween\n{second}\nand\n{short}"
    original = (0, f"{passage}{short}\n{long}")
    duplicates = [(n, f"head {n}\n{passage}foot {n}") for n in range(100, 400)]
    assert run_passage_dedup(
        spark, [original, (1, non_contiguous), (2, long), *duplicates]
    ) == to_multiset(
        [
            original,
            (1, non_contiguous),
            (2, "", (0, len(long))),
            *((n, f"head {n}\nfoot {n}", (9, 9 + len(passage))) for n, _ in duplicates),
        ]
    )


def test_paragraph_matching_ignores_line_wrapping(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "d\ne\n \r\n\na\nb c\n\nf")]
    actual = run_passage_dedup(spark, rows, unit="paragraph", min_words=1)
    assert actual == to_multiset([rows[0], (2, "d\ne\n \r\n\nf", (8, 15))])


def test_keeps_shared_line_once_across_distinct_texts_with_same_id(spark):
    actual = run_passage_dedup(spark, [(1, "same\nx"), (1, "same\ny")], min_words=1)
    assert sorted(len(row[1]) for row in actual) == [1, 6]


def test_empty_input_returns_empty_result(spark):
    assert not run_passage_dedup(spark, [])


def test_query_removes_short_duplicate_lines_and_documents(spark, tmp_path):
    rows = [
        (1, "a short note\nread more"),
        (2, "a short note\nread more"),
        (3, "Read more!\nnew"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_dicts(deduplicated_passages(spark, str(tmp_path)).sort("doc_id"))
    assert [row["text"] for row in actual] == [rows[0][1], "", "new"]
    assert [row["n_removed_chars"] for row in actual] == [0, 22, 11]


def test_query_removes_fifty_word_duplicates_within_and_across_distinct_lines(
    spark, tmp_path
):
    middle = random_text(random.Random(15), 48)
    wrapped = middle.replace(" ", ",\n", 3)
    # Synthetic spellings whose length changes under Unicode normalisation.
    texts = [
        f"one été {middle} fish two",
        f"Straße ½ 😀(E\u0301TE\u0301 {wrapped} ﬁsh)three",
        f"four été {middle} five",
        f"six\n«Été {middle} fish.»\nseven",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_dicts(deduplicated_passages(spark, str(tmp_path)).sort("doc_id"))
    assert [row["text"] for row in actual] == [
        texts[0],
        "Straße ½ 😀()three",
        texts[2],
        "six\nseven",
    ]
    assert actual[1]["removed_spans"] == [{"start": 11, "end": len(texts[1]) - 6}]


@pytest.mark.parametrize("size", [7, 50])
def test_removes_exactly_the_words_in_duplicate_windows(spark, size):
    rng = random.Random(size)
    sources = [
        random_words(rng, 300),
        rng.choices("ab", k=300),
        ["x"] * 300,
        list("pqr") * 100,
    ]
    rows, expected, seen_windows = [], [], set()
    for n in range(150):
        words = [f"head{n}"]
        for source in rng.choices(sources, k=3):
            words += source[rng.randrange(250) :][: rng.randint(size - 3, 2 * size)]
        duplicate_positions = set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen_windows:
                duplicate_positions.update(range(start, start + size))
            seen_windows.add(window)
        rows.append((n, " ".join(words)))
        expected.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    result_df = dedupe_passages(
        make_documents_df(spark, [rows[0], *rows]), window_words=size
    ).sort("doc_id")
    assert [row["text"].split() for row in collect_dicts(result_df)] == [
        expected[0],
        *expected,
    ]
