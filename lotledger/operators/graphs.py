"""Iterative algorithms for graphs of any size and depth.

Each iteration runs a few joins and aggregations and materializes the result to shared storage.
This truncates the query plan, and losing an executor costs at most one iteration. There is no
iteration limit: every algorithm runs until it converges.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, pmod, xxhash64

from lotledger import tasks
from lotledger.operators.joins import SizedTable, lookup_join, measure
from lotledger.sinks.buckets import materialize_in_buckets
from lotledger.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_shuffle_partitions,
)

# Additional pointer jumps against an already broadcast table need no shuffle.
_JUMPS_PER_BROADCAST = 7
# Prune visited nodes from the routing tables at this interval to make later hops cheaper.
_HOPS_PER_PRUNING = 6


def _large_star(edges: DataFrame, neighbour_stats: SizedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges.toDF("greater", "node"), neighbour_stats, ["node"], spread_by="greater"
    )
    return joined.selectExpr(
        "greater AS node", "least(node, lowest) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = measure(
        edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    )
    return (
        lookup_join(edges, min_neighbours, ["node"], spread_by="neighbour")
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _summarize_neighbours(edges: DataFrame) -> SizedTable:
    """Compute each node's `lowest` and `highest` neighbour, and count the unconverged nodes.

    A node counts as `unsettled` if it has a smaller neighbour and at least one other neighbour.
    """
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    min_max_aggs = (
        F.min("neighbour").alias("lowest"),
        F.max("neighbour").alias("highest"),
    )
    unconverged_count = expr("count_if(lowest < node AND lowest != highest)")
    return measure(
        symmetric_edges.groupBy("node").agg(*min_max_aggs), unsettled=unconverged_count
    )


def _find_partition_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `leader` per partition: the minimum node in its local component."""
    contracted = edges.toDF("a", "b").mapInArrow(
        tasks.contract_edges, "a string, b string"
    )
    return materialize(contracted.toDF("node", "leader"))


def _star_components(edges: DataFrame) -> SizedTable:
    """Find connected components by alternating large-star and small-star. Assumes no self-loops."""
    # Every edge points from the larger node to the smaller, and both steps preserve this invariant.
    star_edges = (
        _find_partition_roots(edges).filter("node != leader").toDF("node", "neighbour")
    )
    while (neighbour_stats := _summarize_neighbours(star_edges)).metrics["unsettled"]:
        star_edges = materialize(_large_star(star_edges, neighbour_stats))
        star_edges = materialize(_small_star(star_edges))
    components = neighbour_stats.rows.selectExpr(
        "node", "least(node, lowest) AS component"
    )
    return neighbour_stats.bounding(components)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (minimum node id) for undirected edges of string ids.

    Components are first computed within each partition. A node with several local roots bridges
    them, and only these bridge edges go through large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of steps grows
    logarithmically with component size.
    """
    local_roots = _find_partition_roots(edges)
    nodes, metrics = materialize_with_metrics(
        local_roots.groupBy("node").agg(
            F.min("leader").alias("first"), F.max("leader").alias("last")
        ),
        bridges=expr("count_if(first != last)"),
    )
    if not metrics["bridges"]:
        return nodes.selectExpr("node", "first AS component")
    bridges = local_roots.join(nodes.filter("first != last"), "node").filter(
        "leader != first"
    )
    root_components = _star_components(bridges.select("leader", "first").distinct())
    component_lookup = root_components.bounding(
        root_components.rows.toDF("first", "component")
    )
    labelled = lookup_join(nodes, component_lookup, ["first"], spread_by="node")
    return labelled.selectExpr("node", "coalesce(component, first) AS component")


def _pointer_jump(paths: DataFrame, known_paths: SizedTable) -> DataFrame:
    """Extend each path with the known path from its end node, or mark it done if there is none."""
    extensions = known_paths.rows.drop("next").toDF(
        "end", "further_end", "further_hops", "further_done"
    )
    return lookup_join(
        paths, known_paths.bounding(extensions), ["end"], spread_by="node"
    ).selectExpr(
        "node",
        "next",
        "coalesce(further_end, end) AS end",
        "hops + coalesce(further_hops, 0) AS hops",
        "coalesce(further_done, true) AS done",
    )


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Add each chain's `end` node and the `hops` to reach it to (node, next) rows, one per node.

    The end is the first id without a successor. Both columns are null if the chain enters a cycle.
    Each pointer-jumping iteration at least doubles the path length. A chain has a node at every
    distance from its end, so once an iteration completes no new path, only cycles remain.
    """
    initial_paths = edges.toDF("node", "next").selectExpr(
        "*", "next AS end", "1L AS hops", "false AS done"
    )
    known_paths = measure(initial_paths)
    prev_done_count = 0
    while True:
        active_paths = known_paths.rows.filter("NOT done")
        for _ in range(_JUMPS_PER_BROADCAST if known_paths.fits_broadcast else 1):
            active_paths = _pointer_jump(active_paths, known_paths)
        known_paths = measure(
            active_paths.union(known_paths.rows.filter("done")), done=count_if("done")
        )
        if known_paths.metrics["done"] == prev_done_count:
            break
        prev_done_count = known_paths.metrics["done"]
    return known_paths.rows.selectExpr(
        "node", "next", "if(done, end, NULL) AS end", "if(done, hops, NULL) AS hops"
    )


class _RoutingTables(NamedTuple):
    """Adjacency tables for graph traversal, each bucketed by its join key.

    Tokens in `needs` are salted to mitigate skew, and `routes` lists the salts of each token.
    """

    offers: DataFrame
    routes: DataFrame
    needs: DataFrame

    @classmethod
    def stored(cls, offers: DataFrame, needs: DataFrame) -> _RoutingTables:
        """Materialize the tables from distinct (node, token) offers and (node, token, salt) needs."""
        tables = run_concurrently(
            offers.sparkSession,
            partial(materialize_in_buckets, offers, "node"),
            partial(
                materialize_in_buckets,
                needs.select("token", "salt").distinct(),
                "token",
            ),
            partial(materialize_in_buckets, needs, "token", "salt"),
        )
        return cls(*tables)

    def without(self, visited: DataFrame) -> _RoutingTables:
        """Return new routing tables with the visited nodes removed."""
        pruned = (
            table.join(visited, "node", "left_anti")
            for table in (self.offers, self.needs)
        )
        return self.stored(*pruned)

    def step(self, frontier: DataFrame) -> DataFrame:
        """Return next-hop nodes with their minimum `source`. Only reached rows are shuffled."""
        min_source = F.min("source").alias("source")
        tokens = self.offers.join(frontier, "node").groupBy("token").agg(min_source)
        reached = self.needs.join(self.routes.join(tokens, "token"), ["token", "salt"])
        return reached.groupBy("node").agg(min_source)


def find_nearest_sources(
    sources: DataFrame, offers: DataFrame, needs: DataFrame
) -> DataFrame:
    """Return each reachable `node`, its distance in `hops` and its nearest `source` (lowest on ties).

    `offers` and `needs` hold (node, token) rows; a node has an edge to every node that needs a
    token it offers. The multi-source breadth-first search joins through the tokens, which avoids a
    cross product of the nodes that share a token.
    """
    spark = sources.sparkSession
    salt = pmod(xxhash64("node"), get_shuffle_partitions(spark))
    distinct_offers, distinct_needs = (
        table.toDF("node", "token").distinct() for table in (offers, needs)
    )
    initial_frontier = (
        sources.toDF("node")
        .distinct()
        .selectExpr("node", "node AS source", "0L AS hops")
    )
    frontier, routing_tables = run_concurrently(
        spark,
        partial(measure, initial_frontier),
        partial(
            _RoutingTables.stored,
            distinct_offers,
            distinct_needs.withColumn("salt", salt),
        ),
    )
    pruned_batches = []
    recently_visited = frontier.rows
    hops = 0
    while frontier.size_bytes:
        hops += 1
        new_nodes = routing_tables.step(frontier.join_side).join(
            recently_visited, "node", "left_anti"
        )
        frontier = measure(new_nodes.withColumn("hops", lit(hops).cast("bigint")))
        if frontier.size_bytes and hops % _HOPS_PER_PRUNING == 0:
            pruned_batches.append(materialize(recently_visited))
            routing_tables = routing_tables.without(pruned_batches[-1])
            recently_visited = frontier.rows
        else:
            recently_visited = recently_visited.union(frontier.rows)
    return reduce(DataFrame.union, pruned_batches, recently_visited)
