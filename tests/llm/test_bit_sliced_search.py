"""Test bit-sliced search against brute-force inner products."""

import math

import numpy as np
import pytest

from lotledger.llm.bit_sliced_search import build_index, quantise, search
from tests.helpers import to_multiset, collect_dicts, make_df, collect_tuples
from tests.llm.samples import with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_top_k(rows, query_stride: int, k: int) -> list[tuple]:
    quantised = {n: [math.floor(256 * x) for x in vector] for n, vector in rows}
    results = []
    for query_id in (n for n in quantised if n % query_stride == 0):
        scores = {
            n: sum(map(math.prod, zip(quantised[query_id], vector)))
            for n, vector in quantised.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("spread", [0.004, 1e6], ids=["many ties", "wide numbers"])
def test_search_matches_brute_force_across_multiple_blocks(spark, spread):
    rows = list(
        enumerate(np.random.default_rng(11).normal(0, spread, (300, 5)).tolist(), -20)
    )
    quantised_df = quantise(vectors(spark, rows))
    result_df = search(
        build_index(quantised_df, 70),
        quantised_df.filter("id % 7 = 0"),
        5,
        block_queries=16,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, 7, 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1, -0.001]), (1, [-1, -1, 5]), (2, []), (3, [0, 0]), (4, [-0.5])]
    invalid_rows = [
        *enumerate([None, [None], [math.nan], [-math.inf], [1e200]], 5),
        (None, [1]),
    ]
    quantised_df = quantise(
        vectors(spark, [*valid_rows, *invalid_rows, valid_rows[0], (4, [7])])
    )
    assert dict(collect_tuples(quantised_df))[0] == [256, -1]
    index = build_index(quantised_df, 1)
    assert to_multiset(search(index, quantised_df, 5, block_queries=1)) == to_multiset(
        brute_force_top_k(valid_rows, 1, 5)
    )
    assert collect_dicts(search(index, quantised_df.limit(0), 5)) == []
    assert (
        collect_dicts(
            search(build_index(quantise(vectors(spark, []))), quantised_df, 5)
        )
        == []
    )
