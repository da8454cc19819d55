"""Connected components via distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from lotledger.llm.frames import store, materialize_with_metrics


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the `lesser` one; drop self-loops and duplicates."""
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lesser"
    )
    return store(oriented.filter("node != lesser").distinct())


def _find_parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return (node, parent) rows and whether the algorithm has converged.

    A node's parent is its smallest neighbour, provided that is smaller than the node itself. The
    algorithm has converged once every node with a parent is a leaf.
    """
    symmetric_edges = edges.union(edges.select("lesser", "node")).toDF(
        "node", "neighbour"
    )
    parents, metrics = materialize_with_metrics(
        symmetric_edges.groupBy("node")
        .agg(F.min("neighbour").alias("parent"), F.max("neighbour").alias("highest"))
        .filter("parent < node"),
        inner_nodes=expr("count_if(parent != highest)"),
    )
    return parents.select("node", "parent"), not metrics["inner_nodes"]


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of an undirected graph.

    The root is the smallest node in the component. Each iteration links every node to its smallest
    neighbour, shortcuts it to that neighbour's parent, and rewires its other edges to the parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The
    edge count never grows, and path lengths halve with each iteration.
    """
    edges = _orient_edges(edges)
    while True:
        parents, converged = _find_parents(edges)
        if converged:
            return parents.toDF("node", "root")
        edges = _orient_edges(
            edges.join(parents, "node")
            .join(parents.toDF("lesser", "further"), "lesser", "left")
            .selectExpr(
                "if(lesser = parent, node, parent)", "coalesce(further, lesser)"
            )
        )


def with_root(
    df: DataFrame, node_column: str, roots: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with each node's root, or the node itself if it is not in `roots`."""
    joined = df.join(roots.toDF(node_column, "root"), node_column, "left")
    return joined.withColumn(output_column, coalesce("root", node_column)).drop("root")


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `id` in each row's connected component.

    `df` must have `id` and `node` columns. Rows with the same node share a component, and a row
    with a null node forms its own.
    """
    components = store(with_root(df, "node", find_roots(edges), "component"))
    min_ids = store(components.groupBy("component").agg(F.min("id").alias("least_id")))
    labelled = components.join(min_ids, "component", "left")
    return labelled.select(
        *df.columns, coalesce("least_id", "id").alias("component_id")
    )
