"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A random rotation preserves that
distance and spreads it evenly over the coordinates. If the coordinates are split into blocks, at
least one block contributes no more than an equal share of the distance. Each block is therefore
range-joined independently on a grid, and candidate pairs are verified against the full vectors. A
pair is counted only in the first block that finds it.

Pairs are never shuffled: each task emits only per-vector link counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from lotledger.llm import tiles
from lotledger.llm.batches import to_padded_matrix
from lotledger.llm.components import with_component_id
from lotledger.llm.frames import store, materialize_with_metrics
from lotledger.operators.joins import lookup_join, measure
from lotledger.tasks import contract_edges

# Coordinates are quantised to this many steps per unit. This makes squared distances exact in
# single precision, so all tasks agree on which block finds a pair first.
_GRID_STEPS = 2000
_VECTORS_PER_BATCH = 1024
_PROBES_PER_BATCH = 32
# Every vector in a cell is a probe, including replicas from nearby cells, so a tile allows more
# probes than indexed vectors.
_PROBES_PER_INDEXED_VECTOR = 3
_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "leader": pa.int64(), "links": pa.int64()}
)


def _spanning_edges(
    row_nodes: np.ndarray, col_nodes: np.ndarray, is_link: np.ndarray
) -> pa.RecordBatch:
    """Return edges with the same connectivity as `is_link`, using one edge per linked column."""
    has_link = is_link.any(axis=0)
    adjacency = is_link.astype(np.float32)
    src_idx, dst_idx = np.nonzero(adjacency @ adjacency.T)
    sources = np.concatenate(
        [row_nodes[is_link.argmax(axis=0)][has_link], row_nodes[src_idx]]
    )
    return pa.record_batch(
        {"a": sources, "b": np.concatenate([col_nodes[has_link], row_nodes[dst_idx]])}
    )


@dataclass(frozen=True)
class _SubspaceGrid:
    """A split of the rotated space into coordinate blocks, each partitioned into grid cells."""

    threshold: float
    rotation: np.ndarray
    block_dims: int
    budget: float  # maximum squared distance per block, in grid steps, with a rounding tolerance
    walls: list[np.ndarray]  # cell boundaries along the leading axes of a block

    @classmethod
    def fitting(
        cls, threshold: float, dims: int, block_dims: int, min_cells: float
    ) -> _SubspaceGrid:
        """Build a grid for up to `dims` dimensions, with at least `min_cells` cells per block."""
        num_blocks = math.ceil(dims / block_dims)
        dims = num_blocks * block_dims
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dims, dims))
        )
        radius = _GRID_STEPS * math.sqrt((2 - 2 * threshold) / num_blocks) + math.sqrt(
            block_dims
        )
        num_splits = math.ceil(math.log2(max(min_cells, 1)))
        normal = NormalDist(0, _GRID_STEPS / dims**0.5)
        bins_per_axis = [
            2 ** len(range(axis, num_splits, block_dims)) for axis in range(block_dims)
        ]
        boundaries = [
            np.array(
                [
                    -np.inf,
                    *(normal.inv_cdf(i / num_bins) for i in range(1, num_bins)),
                    np.inf,
                ]
            )
            for num_bins in bins_per_axis
            if num_bins > 1
        ]
        return cls(threshold, rotation, block_dims, math.ceil(radius**2), boundaries)

    def vectors(self, column: pa.Array) -> np.ndarray:
        """Return the vectors as a matrix, each scaled by a power of two so no square overflows."""
        matrix = to_padded_matrix(column, np.float64, len(self.rotation))
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors into an array of shape (vector, block, axis)."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rounded = np.rint(unit_vectors @ self.rotation * _GRID_STEPS).astype(np.float32)
        return rounded.reshape(len(vectors), -1, self.block_dims)

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point index, cell, is_home) for each point's home cell and nearby cells.

        The home cell contains the point. Other cells are included only if they are within range
        and have a higher cell number.
        """
        point_idx = np.arange(len(points))
        partial_distances = np.zeros(len(points))
        home_cell = cell = np.zeros(len(points), np.int64)
        for coords, boundaries in zip(points.T, self.walls):
            home_cell = (
                home_cell * (len(boundaries) - 1)
                + np.searchsorted(boundaries, coords)
                - 1
            )
            gaps = np.maximum(
                boundaries[:-1] - coords[:, None], coords[:, None] - boundaries[1:]
            ).clip(0)
            distances = partial_distances[:, None] + gaps[point_idx] ** 2
            in_range_idx, bin_idx = np.nonzero(distances <= self.budget)
            point_idx = point_idx[in_range_idx]
            partial_distances = distances[in_range_idx, bin_idx]
            cell = cell[in_range_idx] * (len(boundaries) - 1) + bin_idx
        mask = cell >= home_cell[point_idx]
        return point_idx[mask], cell[mask], (cell == home_cell[point_idx])[mask]

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row to its home cell and the nearby cells it probes, in every block."""
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                points = self.points(self.vectors(chunk["vector"]))
                for block in range(points.shape[1]):
                    point_idx, cell, is_home = self.cells(points[:, block])
                    columns = [
                        *chunk.take(point_idx).columns,
                        np.full(len(cell), block),
                        cell,
                        is_home,
                    ]
                    yield pa.record_batch(
                        columns, [*chunk.schema.names, "block", "cell", "is_home"]
                    )

    def _candidates(
        self, points: np.ndarray, probes: np.ndarray, row_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (probe indices, nearby row indices, candidate mask) for each batch of probes.

        The mask selects pairs that are within range in the last block and in no earlier one. Each
        probe is compared only with rows whose index is below its entry in `row_limits`.
        """
        points = points.transpose(1, 0, 2)
        squared_norms = (points**2).sum(axis=2, keepdims=True)
        ones = np.ones_like(points[..., :1])
        left = np.dstack([-2 * points, squared_norms, ones])
        right = np.dstack([points, ones, squared_norms])
        last_block = np.ascontiguousarray(right[-1].T)
        for start in range(0, len(probes), _PROBES_PER_BATCH):
            batch_slice = slice(start, start + _PROBES_PER_BATCH)
            probe_idx = probes[batch_slice]
            limits = row_limits[batch_slice]
            min_distances = (left[-1, probe_idx] @ last_block[:, : limits.max()]).min(
                axis=0
            )
            nearby_idx = np.flatnonzero(min_distances <= self.budget)
            in_range = left[:, probe_idx] @ right[:, nearby_idx].mT <= self.budget
            yield probe_idx, nearby_idx, in_range[-1] & ~in_range[:-1].any(axis=0) & (
                nearby_idx < limits[:, None]
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Join a tile's probes with its indexed vectors (`is_resident`).

        When both vectors are in their home cell, only the one with the larger node id probes, so
        the pair is counted once.
        """
        sort_keys = {
            "is_resident": "descending",
            "is_home": "descending",
            "node": "ascending",
        }
        tile = tile.sort_by(list(sort_keys.items()))
        is_indexed, is_home, nodes, is_probe, copies = (
            tile[name].to_numpy() for name in (*sort_keys, "is_probe", "copies")
        )
        block = tile["block"][0].as_py()
        vectors = self.vectors(tile["vector"])
        points = self.points(vectors)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        probes = np.flatnonzero(is_probe)
        indexed_nodes = nodes[is_indexed]
        row_limits = np.where(
            is_home[probes],
            np.searchsorted(indexed_nodes, nodes[probes]),
            len(indexed_nodes),
        )
        link_counts = np.zeros(len(tile), np.int64)

        def verify_candidates() -> Iterator[pa.RecordBatch]:
            for a, b, is_link in self._candidates(
                points[:, : block + 1], probes, row_limits
            ):
                if is_link.any():
                    cosines = (
                        vectors[a]
                        @ vectors[b].T
                        / np.sqrt(np.outer(squared_norms[a], squared_norms[b]))
                    )
                    is_link &= cosines >= self.threshold
                if is_link.any():
                    link_counts[a] += is_link @ copies[b]
                    link_counts[b] += copies[a] @ is_link
                    yield _spanning_edges(nodes[a], nodes[b], is_link)

        forest = [
            pa.record_batch(
                [*edges.columns, np.zeros(len(edges), np.int64)], _LINKS_SCHEMA
            )
            for edges in contract_edges(verify_candidates())
        ]
        counts_batch = pa.record_batch(
            [nodes, nodes, link_counts], _LINKS_SCHEMA
        ).filter(link_counts > 0)
        return pa.Table.from_batches([counts_batch, *forest])


def _find_similarity_links(
    distinct_vectors: DataFrame, grid: _SubspaceGrid, tile_vectors: int
) -> DataFrame:
    """Return (node, leader, links) rows: spanning edges and partial link counts to sum by node."""
    schema = (
        f"{distinct_vectors.schema.toDDL()}, block long, cell long, is_home boolean"
    )
    replicated = distinct_vectors.mapInArrow(grid.deal, schema)
    tile_counts = measure(
        replicated.groupBy("block", "cell").agg(
            tiles.part_count(count_if("is_home"), tile_vectors).alias("rows"),
            tiles.part_count(
                count("*"), _PROBES_PER_INDEXED_VECTOR * tile_vectors
            ).alias("columns"),
        )
    )
    replicated = lookup_join(
        replicated, tile_counts, ["block", "cell"], spread_by="node", how="inner"
    )
    num_rows = col("rows")
    num_cols = col("columns")
    tile_row = tiles.assign_part("node", num_rows)
    tile_col = tiles.assign_part("node", num_cols)
    # In the tile where a vector's row and column intersect, one copy is both probe and indexed.
    is_intersection = col("tile") == tile_row * num_cols + tile_col
    probes = replicated.withColumn(
        "tile", tiles.tiles_in_column(tile_col, num_rows, num_cols)
    ).withColumns(
        {"is_probe": lit(True), "is_resident": col("is_home") & is_intersection}
    )
    indexed = (
        replicated.filter("is_home")
        .withColumn("tile", tiles.tiles_in_row(tile_row, num_cols))
        .filter(~is_intersection)
        .withColumns({"is_probe": lit(False), "is_resident": lit(True)})
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return grid.link(tile)

    return (
        probes.union(indexed)
        .drop("rows", "columns")
        .groupBy("block", "cell", "tile")
        .applyInArrow(link_tile, "node long, leader long, links long")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_dims: int = 8,
    tile_vectors: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, `n_links`, `component_id`, `kept`.

    Two rows are linked if their cosine similarity, computed in double precision, is at least
    `threshold`. `n_links` counts the other rows linked directly, `component_id` is the smallest id
    in the connected component, and `kept` flags the rows with that id. `tile_vectors` controls the
    cell size and the work per task, and does not affect the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Duplicate rows are linked to each other, and `component_id` is
    null only if every id in the component is null. An empty input gives an empty result, and other
    columns are ignored.
    """
    is_valid = forall(vector_column, lambda x: F.abs(x) < math.inf) & exists(
        vector_column, lambda x: x != 0
    )
    df = vectors.select(id_column, when(is_valid, col(vector_column))).toDF(
        "id", "vector"
    )
    distinct_vectors, metrics = materialize_with_metrics(
        df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        count=count("*"),
        dims=F.max(size("vector")),
    )
    min_cells = metrics["count"] / tile_vectors
    grid = _SubspaceGrid.fitting(threshold, metrics["dims"] or 1, block_dims, min_cells)
    links = store(_find_similarity_links(distinct_vectors, grid, tile_vectors))
    link_totals = distinct_vectors.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    row_link_counts = df.join(link_totals, "vector", "left").selectExpr(
        "id", "node", "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"
    )
    return (
        with_component_id(row_link_counts, links.select("node", "leader"))
        .selectExpr("id", "n_links", "component_id", "id <=> component_id AS kept")
        .withColumnRenamed("id", id_column)
    )
