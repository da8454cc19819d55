"""Test language identification on two synthetic languages and on held-out sample documents."""

import random
import zlib

import pytest

from lotledger.llm.language_id import fit_dictionaries, identify_language
from lotledger.llm.queries import document_languages
from tests.helpers import collect_dicts, make_df, read_parquet_rows
from tests.llm.samples import (
    make_documents_df,
    preserves_clashing_columns,
    random_words,
)

WORDS_BY_LANGUAGE = {
    name: random_words(random.Random(name), 300) for name in ("aa", "bb")
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(
        random.Random(seed).choices(WORDS_BY_LANGUAGE[language], k=num_words)
    )


def predict_languages(spark, texts, dictionaries) -> list[tuple]:
    rows = collect_dicts(
        identify_language(
            make_documents_df(spark, enumerate(texts)), dictionaries
        ).sort("doc_id")
    )
    assert all(preserves_clashing_columns(row, "score", "rejected") for row in rows)
    return [(row["lang_pred"], row["score"], row["rejected"]) for row in rows]


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    labelled = [
        (generate_text(lang, 100, seed), lang)
        for lang in WORDS_BY_LANGUAGE
        for seed in range(1, 40)
    ]
    return [*labelled, (None, "cc"), ("123", "dd"), ("no label", None)]


@pytest.fixture(scope="module")
def dictionaries(spark, examples):
    return fit_dictionaries(make_df(spark, LABELLED_SCHEMA, examples))


def test_dictionaries_are_unaffected_by_duplicates_and_partitioning(
    spark, examples, dictionaries
):
    assert dictionaries.keys() == {"aa", "bb"}
    duplicated_df = make_df(
        spark, LABELLED_SCHEMA, examples[::-1] + examples[:1] * 500
    ).repartition(5)
    assert fit_dictionaries(duplicated_df) == dictionaries


def test_fit_enforces_dictionary_size_and_language_limits(spark, examples):
    examples_df = make_df(spark, LABELLED_SCHEMA, examples)
    assert all(
        len(dictionary) <= 1100
        for dictionary in fit_dictionaries(examples_df, dictionary_bytes=1000).values()
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(examples_df, samples_per_language=2, max_languages=1)


def test_prediction_uses_full_text_and_rejects_evenly_mixed_languages(
    spark, dictionaries
):
    mixed_text = " ".join(
        f"{generate_text('aa', 3, seed)} {generate_text('bb', 3, seed)}"
        for seed in range(99, 900)
    )
    mostly_bb_text = f"{generate_text('aa', 3000)} {generate_text('bb', 100_000)}"
    predictions = predict_languages(
        spark,
        [generate_text("aa", 12).upper(), mostly_bb_text, mixed_text],
        dictionaries,
    )
    assert [(lang, rejected) for lang, _, rejected in predictions[:2]] == [
        ("aa", False),
        ("bb", False),
    ]
    assert predictions[2][0] in WORDS_BY_LANGUAGE and predictions[2][2]
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_handles_non_alphabetic_text_ties_and_missing_dictionaries(spark, dictionaries):
    text = generate_text("aa", 30)
    dictionary = dictionaries["aa"]
    assert (
        predict_languages(spark, [None, "", " 12 ?", None], dictionaries)
        == [("und", 0, True)] * 4
    )
    assert predict_languages(spark, [text], {"y": dictionary, "x": dictionary}) == [
        ("x", 0, True)
    ]
    assert predict_languages(spark, [text], {"x": dictionary})[0][::2] == ("x", False)
    assert predict_languages(
        spark, [text], fit_dictionaries(make_df(spark, LABELLED_SCHEMA, []))
    ) == [("und", 0, True)]
    assert predict_languages(spark, [], dictionaries) == []


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(data_dir, "documents")
    }
    rows = collect_dicts(document_languages(spark, data_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row["rejected"] for row in rows) <= 0.02 * len(rows)
