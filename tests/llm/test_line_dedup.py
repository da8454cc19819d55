"""Test fuzzy line deduplication against a brute-force pairwise comparison of lines."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from lotledger.llm import line_dedup, shingles
from lotledger.llm.line_dedup import LineSimilarity, dedupe_lines
from tests.helpers import to_multiset, collect_dicts, make_df, collect_tuples
from tests.llm.samples import (
    find_connected_components,
    make_documents_df,
    replace_random_words,
    preserves_clashing_columns,
    random_text,
)

DEFAULT_SIMILARITY = LineSimilarity()


def shingle_set(line: str) -> set[str]:
    size, line = DEFAULT_SIMILARITY.shingle_size, line.lower()
    return {line[start : start + size] for start in range(max(len(line) - size + 1, 1))}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def get_buckets_by_line(spark, lines: list[str]) -> dict[str, set]:
    lines_df = make_df(spark, "line long, text string", enumerate(lines))
    buckets_df = shingles.compute_lsh_buckets(
        lines_df,
        DEFAULT_SIMILARITY.shingle_size,
        DEFAULT_SIMILARITY.bands,
        DEFAULT_SIMILARITY.rows,
    )
    return {
        lines[line_id]: set(buckets) for line_id, buckets in collect_tuples(buckets_df)
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    hot_line = random_text(rng, 50)
    long_line = random_text(rng, 30_000)
    chain = [random_text(rng, 60)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 1))
    originals = [random_text(rng, 40) for _ in range(150)]
    texts = [
        "Fish and chips\n\n  \r\nFISH AND CHIPS\nété 😀 à Köln\nx",
        "été 😀 à Köln\n\nx\nown words",
        "x",
        None,
        "",
        long_line,
        replace_random_words(rng, long_line, 100),
        "again\n" * 20_000,
        *chain,
        *(
            f"{random_text(rng, 8)}\n{replace_random_words(rng, hot_line, rng.choice([1, 1, 2, 3, 4]))}"
            for _ in range(600)
        ),
        *(
            replace_random_words(rng, line, num_edits)
            for line in originals
            for num_edits in rng.sample(range(5), 3)
        ),
    ]
    return [
        *enumerate(texts),
        (9000, "twice"),
        (9000, "twice"),
        (None, "own words\nnameless"),
    ]


@pytest.fixture(scope="module")
def result(spark, corpus) -> list[dict]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_dedup, "_TILE_LINES", 50)
        return collect_dicts(dedupe_lines(make_documents_df(spark, corpus)))


def test_links_all_similar_pairs_sharing_an_lsh_bucket(spark, corpus, result):
    corpus_text = "\n".join(text or "" for _, text in corpus)
    lines = sorted(set(filter(str.strip, corpus_text.split("\n"))))
    shingle_sets = {line: shingle_set(line) for line in lines}
    buckets = get_buckets_by_line(spark, lines)
    candidates = ((a, b) for a, b in combinations(lines, 2) if buckets[a] & buckets[b])
    components = find_connected_components(
        lines,
        [
            (a, b)
            for a, b in candidates
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ],
    )
    first_occurrences, expected = {}, []
    for doc_id, text in corpus:
        retained_lines = [
            line
            for position, line in enumerate((text or "").split("\n"))
            if line not in components
            or first_occurrences.setdefault(components[line], (doc_id, position))
            == (doc_id, position)
        ]
        expected.append((doc_id, text and "\n".join(retained_lines)))
    assert to_multiset((row["doc_id"], row["text"]) for row in result) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(result):
    by_id = {row["doc_id"]: (row["text"], row["removed_lines"]) for row in result}
    assert by_id[0] == ("Fish and chips\n\n  \r\nété 😀 à Köln\nx", [3])
    assert by_id[1] == ("\nown words", [0, 2])
    assert [by_id[n] for n in (2, 3, 4, 6)] == [
        ("", [0]),
        (None, []),
        ("", []),
        ("", [0]),
    ]
    assert by_id[7] == ("again\n", list(range(1, 20_000)))
    assert by_id[None] == ("nameless", [0])
    assert [row["text"] for row in result if row["doc_id"] == 9000] == [
        "twice",
        "twice",
    ]
    assert all(preserves_clashing_columns(row, "removed_lines") for row in result)


def test_keeps_only_first_of_transitively_similar_lines(result):
    assert [
        row["doc_id"] for row in result if row["doc_id"] in range(8, 17) and row["text"]
    ] == [8]


def test_lsh_recall_is_high_just_above_threshold(spark):
    rng = random.Random(3)
    originals = [
        random_text(rng, num_words) for num_words in range(16, 90) for _ in range(12)
    ]
    pairs = [
        (line, replace_random_words(rng, line, round(line.count(" ") / 19)))
        for line in originals
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingle_set, pair)) < 0.85]
    buckets = get_buckets_by_line(spark, [line for pair in pairs for line in pair])
    assert len(pairs) > 300
    assert sum(bool(buckets[a] & buckets[b]) for a, b in pairs) >= 0.985 * len(pairs)


@pytest.mark.parametrize("under_ceiling", [4, 9])
def test_shingle_ceiling_does_not_change_signatures(spark, monkeypatch, under_ceiling):
    rng = random.Random(5)
    lines = [
        "x",
        "ha " * 5_000,
        "é😀" * 300,
        *(random_text(rng, num_words) for num_words in range(1, 300)),
    ]
    monkeypatch.setattr(shingles, "_SHINGLES_UNDER_CEILING", 10**9)
    baseline_buckets = get_buckets_by_line(spark, lines)
    monkeypatch.setattr(shingles, "_SHINGLES_UNDER_CEILING", under_ceiling)
    assert get_buckets_by_line(spark, lines) == baseline_buckets
    assert baseline_buckets.keys() == set(lines)


def test_jaccard_is_exact_and_sketch_filter_has_no_false_negatives(spark):
    rng = random.Random(4)
    base_line = random_text(rng, 60)
    lines = [
        base_line,
        "ab",
        "AB",
        *(
            replace_random_words(rng, base_line, num_edits)
            for num_edits in range(1, 12)
        ),
    ]
    lines_df = make_df(spark, "line long, text string", enumerate(lines))
    hashed_df = lines_df.withColumn("hashes", shingles.shingle_hashes(col("text"), 8))
    sketched_df = hashed_df.join(shingles.compute_parity_sketches(lines_df, 8), "line")
    pairs_df = sketched_df.alias("a").crossJoin(sketched_df.alias("b"))
    result_df = pairs_df.select(
        "a.text",
        col("b.text").alias("other"),
        shingles.jaccard(col("a.hashes"), col("b.hashes")).alias("exact"),
        shingles.may_reach("a", "b", 0.8).alias("may_reach"),
    )
    for a, b, similarity, is_candidate in collect_tuples(result_df):
        assert similarity == jaccard(shingle_set(a), shingle_set(b))
        assert is_candidate or similarity < 0.8
        assert not is_candidate or similarity > 0.7


def test_empty_input_returns_empty_result(spark):
    assert collect_dicts(dedupe_lines(make_documents_df(spark, []))) == []
