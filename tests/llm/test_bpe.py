"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import bpe
from lotledger.llm.queries import token_digests
from tests.helpers import to_multiset, collect_dicts, evaluate, read_parquet_rows
from tests.llm.samples import make_documents_df, preserves_clashing_columns, random_text

SINGLE_CHARS = " \n\t\r\x00\x1c\x85\xa0\u2003\u3000aé中😀1²!.="
EDGE_CASE_FRAGMENTS = [*SINGLE_CHARS, "  ", "\n\n", "'s", "the", "<|endoftext|>"]
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | CHARACTERS, max_size=30).map(
    "".join
)


def encode_with_reference(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = bpe.encode_batch(vocabulary, pa.array(["skipped", *texts]).slice(1))
    assert ids.to_pylist() == [encode_with_reference(tokenizer, text) for text in texts]
    assert bpe.decode_batch(vocabulary, ids).to_pylist() == texts


def test_no_merge_crosses_a_forced_boundary(vocabulary):
    tokens = vocabulary.tokens.to_pylist()
    merge_pairs = [
        (tokens[pair >> 32], tokens[pair & 0xFFFFFFFF])
        for pair in vocabulary.pairs.tolist()
    ]
    assert all(vocabulary.joinable[left[-1], right[0]] for left, right in merge_pairs)
    assert vocabulary.joinable.mean() < 0.1


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    rng = random.Random(8)
    long_word = "".join(rng.choices("ACGT", k=50_000))
    texts = [
        None,
        "",
        "a" * 100_001,
        long_word,
        random_text(rng, 30_000),
        "a \n <|endoftext|> b",
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    actual = collect_dicts(bpe.round_trip(make_documents_df(spark, rows), vocabulary))
    assert to_multiset((row["doc_id"], row["text"]) for row in actual) == to_multiset(
        rows
    )
    for row in actual:
        assert row["ids"] == encode_with_reference(tokenizer, row["text"])
        assert row["decoded"] == (row["text"] or "")
        assert preserves_clashing_columns(row, "ids")
    assert collect_dicts(bpe.round_trip(make_documents_df(spark, []), vocabulary)) == []


def test_encode_and_decode_column_functions(spark, vocabulary, tokenizer):
    emoji_ids = encode_with_reference(tokenizer, "a😀")
    encoded = evaluate(
        spark, lambda t: bpe.encode_text(t, vocabulary), "t string", ["a😀", None]
    )
    assert encoded == [emoji_ids, []]
    id_lists = [emoji_ids, emoji_ids[:-1], [50256, None, -1, 10**6], [], None]
    decoded = evaluate(
        spark,
        lambda ids: bpe.decode_token_ids(ids, vocabulary),
        "i array<int>",
        id_lists,
    )
    assert decoded == ["a😀", tokenizer.decode(emoji_ids[:-1]), "<|endoftext|>", "", ""]


def test_rejects_unsupported_tokenizer_type(tokenizer_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_vocabulary(tokenizer_path.with_name("word_bpe_49k.json"))


def test_sample_document_digests_match_reference(spark, data_root, tokenizer):
    def compute_expected_digests(row: dict) -> tuple:
        ids = encode_with_reference(tokenizer, row["text"])
        texts = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    input_dir = str(data_root / "sf0.001")
    assert to_multiset(token_digests(spark, input_dir)) == to_multiset(
        map(compute_expected_digests, read_parquet_rows(input_dir, "documents"))
    )
