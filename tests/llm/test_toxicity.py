"""Test toxicity scoring. The insults and surrounding texts are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.lexicon import TermMatcher, max_edit_distance
from lotledger.llm.queries import toxicity_scores
from lotledger.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.helpers import collect_dicts, make_df, read_parquet_rows
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    preserves_clashing_columns,
    random_text,
)

LEXICON = Lexicon(
    {"numbskull": 0.99, "dolt": 0.99, "blockh-": 0.99}, frozenset({"bolt"})
)
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def scores(spark, texts, lexicon=LEXICON) -> list[float]:
    rows = collect_dicts(
        score_toxicity(make_documents_df(spark, enumerate(texts)), lexicon).sort(
            "doc_id"
        )
    )
    assert all(preserves_clashing_columns(row, "score") for row in rows)
    return [row["score"] for row in rows]


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=10)),
    st.lists(st.text("aabbc", max_size=11)),
)
def test_matcher_finds_nearest_term_within_max_edit_distance(terms, words):
    matcher = TermMatcher(terms)
    for word in [*words, *(term[1:] + "c" for term in terms)]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (distance, term)
            for distance, term in distances
            if distance <= max_edit_distance(term)
        ]
        assert matcher.match(word) == min(candidates, default=None)


def test_abuse_scores_high_when_misspelled_or_at_end_of_long_text(spark):
    filler = "calm words " * 100_000
    abusive_texts = [
        "What a DOLT.",
        "you d0lt",
        "numbskul and d*lt",
        "blockheads!",
        filler + "numbskull",
    ]
    assert all(
        0.7 <= score <= 1
        for score in scores(spark, [*abusive_texts, '"hi" you dolt "bye"'])
    )


def test_quotations_similar_harmless_words_and_sparse_fuzzy_matches_score_low(spark):
    quoted_texts = [
        'They wrote "you numbskull, you dolt".',
        "> you dolt\nplease stop",
        "the word dolt",
    ]
    sparse_match_text = ("colt " + "calm " * 300) * 50
    assert all(
        0 < score < 0.7 for score in scores(spark, [*quoted_texts, sparse_match_text])
    )
    assert scores(spark, [None, None, "", "you bolt", "doltishly"]) == [0] * 5
    assert scores(spark, []) == []


def test_fit_learns_terms_and_stems_but_ignores_words_from_near_duplicates(spark):
    rng = random.Random(13)
    duplicated_text = random_text(rng, 60) + " dolt grumbx"
    clean = [f"{random_text(rng, 30)} the bolt" for _ in range(300)]
    toxic = [
        *(f"{random_text(rng, 30)} the dolt" for _ in range(10)),
        *(f"{random_text(rng, 30)} the grumb{letter}" for letter in "abcdefghij"),
        *(replace_random_words(rng, duplicated_text, 1) for _ in range(20)),
    ]
    rows = [*enumerate([*clean, *toxic]), (None, "dolt"), (900, None), (901, "the")]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean) + len(toxic))]
    labels += [labels[0], (None, 1), (900, 1), (901, None), (902, 1)]
    lexicon = fit_lexicon(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert lexicon.strengths.keys() == {"dolt", "grumb-"}
    assert "bolt" in lexicon.harmless


def test_scores_misspellings_after_fitting_on_inflected_insults(spark):
    rng = random.Random(17)
    insults = ["idiot"] * 20 + ["idiots"] * 3 + ["numbskull"] * 20 + ["numbskulls"]
    insults += [f"grumb{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = list(
        enumerate(
            f"{random_text(rng, 30)} {word}" for word in [*insults, *["calm"] * 400]
        )
    )
    labels = [(n, int(n < len(insults))) for n, _ in rows]
    lexicon = fit_lexicon(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    # The misspellings are synthetic test data.
    abusive_texts = ["you id1ot", "you id1ots", "you nvm8skull", "you grvmbz", "idiots"]
    *abusive_scores, clean_score = scores(spark, [*abusive_texts, "you calm"], lexicon)
    strengths = [23 / 27 * 0.65, 23 / 27 * 0.65, 21 / 25 * 0.65**2, 20 / 24 * 0.65]
    assert abusive_scores == pytest.approx(
        [*(1 - (1 - strength) ** 2 for strength in strengths), 23 / 27]
    )
    assert clean_score == 0


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.from_regex("[ab]{1,9}-?", fullmatch=True)), st.text("aabbc", max_size=11)
)
def test_stem_distance_is_minimum_over_word_prefixes(terms, word):
    def distance(term: str) -> int:
        prefix_lengths = range(len(word) + 1) if term.endswith("-") else [len(word)]
        return min(
            edit_distance(word[:length], term.rstrip("-")) for length in prefix_lengths
        )

    candidates = [
        (distance(term), term)
        for term in terms
        if distance(term) <= max_edit_distance(term)
    ]
    best_matches = [match for match in candidates if match[0] == min(candidates)[0]]
    assert TermMatcher(terms).match(word) in (best_matches or [None])


def test_lexicon_fitted_without_labels_scores_zero(spark):
    lexicon = fit_lexicon(
        make_documents_df(spark, [(1, "dolt")]), make_df(spark, LABELS_SCHEMA, [])
    )
    assert scores(spark, ["dolt"], lexicon) == [0]


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(input_dir, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, input_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_positives = sum(row["predicted"] & labels[row["doc_id"]] for row in eval_rows)
    assert true_positives >= 0.9 * sum(labels[row["doc_id"]] for row in eval_rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in eval_rows)
