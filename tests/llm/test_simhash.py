"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from lotledger.llm import simhash
from tests.helpers import to_multiset, collect_dicts, make_df, collect_tuples
from tests.llm.samples import (
    find_connected_components,
    make_documents_df,
    replace_random_words,
    min_non_null_id,
    preserves_clashing_columns,
    random_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    )
    return to_signed_int64(int("0" + "".join(majority_bits), 2))


def group_by_hamming_distance(fingerprints, radius: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(6)
    originals = [random_text(rng, 300) for _ in range(5)]
    near_duplicates = [
        replace_random_words(rng, text, rng.randrange(4))
        for text in originals
        for _ in range(12)
    ]
    edge_cases = [None, "", " \t\n", "One", "one two", "ONE\x0bTWO", "É\u00a0b\x1cc d"]
    texts = [*edge_cases, random_text(rng, 40_000), *near_duplicates]
    return [*enumerate(texts), (3, "One"), (None, "one"), (None, "nameless and alone")]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.covering_masks(radius)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_groups_and_deduplicated_rows_match_brute_force(spark, corpus):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in corpus]
    groups = group_by_hamming_distance({fingerprint for _, fingerprint in rows}, 3)
    min_id_by_group = {
        group: min_non_null_id(n for n, fingerprint in rows if fingerprint in group)
        for group in set(groups.values())
    }
    assert any(len(group) > 2 for group in min_id_by_group)
    docs_df = make_documents_df(spark, corpus)
    assert to_multiset(simhash.find_near_duplicate_groups(docs_df)) == to_multiset(
        (n, f, min_id_by_group[groups[f]]) for n, f in rows
    )
    deduped_rows = collect_dicts(simhash.drop_near_duplicates(docs_df))
    assert to_multiset((row["doc_id"],) for row in deduped_rows) == to_multiset(
        (n,) for n in min_id_by_group.values()
    )
    assert all(
        list(row) == docs_df.columns and preserves_clashing_columns(row)
        for row in deduped_rows
    )


def test_tiling_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    rng = random.Random(7)
    fingerprints = {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(44, 64), 5)))
        for _ in range(400)
    }
    monkeypatch.setattr(simhash, "_TILE_FINGERPRINTS", 2)
    edges_df = simhash.link_fingerprints(
        make_df(spark, "f long", [(f,) for f in fingerprints]), 3
    )
    assert find_connected_components(
        fingerprints, collect_tuples(edges_df)
    ) == group_by_hamming_distance(fingerprints, 3)


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_dicts(simhash.find_near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )
