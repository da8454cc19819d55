"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from lotledger.llm.embedding_dedup import find_near_duplicate_vectors
from tests.helpers import to_multiset, collect_dicts, make_df
from tests.llm.samples import find_connected_components, with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


@pytest.mark.parametrize(
    ("dims", "block_dims", "tile_vectors"), [(64, 8, 150), (7, 2, 30)]
)
def test_link_counts_and_components_match_brute_force(
    spark, dims, block_dims, tile_vectors
):
    rng = np.random.default_rng(10)
    centres = rng.standard_normal((60, dims))[[0] * 200 + list(range(60)) * 5]
    matrix = centres + 0.35 * rng.standard_normal(centres.shape)
    matrix = np.vstack([matrix, matrix[:20], 3 * matrix[-20:]])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(members), n == min(members))
        for n, members in components.items()
    ]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    assert to_multiset(
        find_near_duplicate_vectors(vectors_df, 0.9, block_dims, tile_vectors)
    ) == to_multiset(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3, 4]),
        (11, [3e300, 4e300, 0]),
        (12, [0, 1e-300]),
        (None, [0, 2]),
        (20, [-1]),
        (20, [-1]),
    ]
    assert to_multiset(
        find_near_duplicate_vectors(vectors(spark, rows), threshold=0.75)
    ) == to_multiset(
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            *((n, 3, 10, n == 10) for n in (10, 11, 12, None)),
            *[(20, 1, 20, True)] * 2,
        ]
    )


def test_similarity_threshold_is_inclusive(spark):
    result_df = find_near_duplicate_vectors(
        vectors(spark, [(1, [3, 4]), (2, [0, 1])]), threshold=0.8
    )
    assert to_multiset(result_df) == to_multiset([(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_empty_result(spark):
    assert collect_dicts(find_near_duplicate_vectors(vectors(spark, []))) == []
