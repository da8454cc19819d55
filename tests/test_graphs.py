"""Compare graph operators with pure-Python results on long chains, hubs, cycles and empty graphs."""

import random

import pytest

from lotledger.operators.graphs import (
    find_chain_ends,
    connected_components,
    find_nearest_sources,
)
from tests.helpers import to_multiset, make_df, settings


def pairs(spark, rows):
    return make_df(spark, "a string, b string", rows).repartition(8)


def propagate_min_labels(edges) -> list[tuple]:
    """Return each node paired with the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(labels.items())


def make_mixed_graph(chain_length: int) -> list[tuple]:
    rng = random.Random(5)
    chain_nodes = [f"c{i}" for i in rng.sample(range(1000), chain_length)]
    hub_edges = [("hub", f"h{i}") for i in range(200)]
    corner_cases = [
        ("self", "self"),
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("\uffff", "😀"),
        ("", "e"),
    ]
    return [*zip(chain_nodes, chain_nodes[1:]), *hub_edges, *corner_cases]


@pytest.mark.parametrize("edges", [[], make_mixed_graph(300)], ids=["empty", "mixed"])
def test_connected_components_match_label_propagation(spark, edges):
    assert to_multiset(connected_components(pairs(spark, edges))) == to_multiset(
        propagate_min_labels(edges)
    )


@pytest.mark.parametrize(
    ("chain_length", "broadcast_limit"), [(300, "10MB"), (12, "-1")]
)
def test_connected_components_across_partitions(
    spark, as_if_large, chain_length, broadcast_limit
):
    edges = make_mixed_graph(chain_length)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert to_multiset(connected_components(pairs(spark, edges))) == to_multiset(
            propagate_min_labels(edges)
        )


def test_finds_chain_ends_and_returns_null_for_cycles(spark):
    chain_edges = [(f"n{i + 1}", f"n{i}") for i in range(130)]
    cyclic_edges = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    assert to_multiset(
        find_chain_ends(pairs(spark, chain_edges + cyclic_edges))
    ) == to_multiset(
        [(*edge, "n0", hops) for hops, edge in enumerate(chain_edges, 1)]
        + [(*edge, None, None) for edge in cyclic_edges]
    )
    assert find_chain_ends(pairs(spark, [])).count() == 0


def test_nearest_sources_match_brute_force_search(spark):
    rng = random.Random(6)
    producers, consumers = (
        [(f"n{rng.randrange(80)}", f"t{rng.randrange(70)}") for _ in range(90)]
        for _ in range(2)
    )
    producers += [(f"deep{i}", f"step{i}") for i in range(18)]
    consumers += [(f"deep{i + 1}", f"step{i}") for i in range(18)]
    sources = ["n1", "n2", "n3", "n3", "deep0", "alone"]
    edges = {
        (a, b)
        for a, produced_key in producers
        for b, consumed_key in consumers
        if produced_key == consumed_key
    }
    nearest = {source: (0, source) for source in sources}
    for _ in edges:
        for a, b in edges:
            if a in nearest:
                candidate = (nearest[a][0] + 1, nearest[a][1])
                nearest[b] = min(nearest.get(b, candidate), candidate)
    sources_df = make_df(spark, "node string", [(source,) for source in sources])
    reachable_df = find_nearest_sources(
        sources_df, pairs(spark, producers), pairs(spark, consumers)
    )
    assert to_multiset(reachable_df) == to_multiset(
        (node, source, hops) for node, (hops, source) in nearest.items()
    )
