"""Test union-find and the tiling of skewed groups."""

import random
from itertools import combinations_with_replacement, pairwise, product

from pyspark.sql.functions import col, lit

from lotledger.llm import tiles
from lotledger.llm.components import find_roots
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import find_connected_components


def test_find_roots_handles_paths_stars_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)),
        *[(-5, 400), (400, -5), (500, 500), (None, 600)],
    ]
    valid_edges = [edge for edge in edges if None not in edge]
    components = find_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        dict(collect_tuples(find_roots(make_df(spark, "a long, b long", edges))))
        == expected
    )


def _collect_tiles_by_partition(spark, num_partitions: int, generator) -> list[set]:
    rows = collect_tuples(spark.range(num_partitions).select("id", generator))
    return [
        {tile for row_partition, tile in rows if row_partition == partition}
        for partition in range(num_partitions)
    ]


def test_left_and_right_partitions_share_exactly_one_tile(spark):
    rows = _collect_tiles_by_partition(spark, 3, tiles.tiles_in_row(col("id"), lit(4)))
    columns = _collect_tiles_by_partition(
        spark, 4, tiles.tiles_in_column(col("id"), lit(3), lit(4))
    )
    assert [row & column for row, column in product(rows, columns)] == [
        {n} for n in range(12)
    ]


def test_self_join_tiles_cover_all_pairs_with_at_most_two_partitions_each(spark):
    tile_sets = _collect_tiles_by_partition(
        spark, 4, tiles.tiles_within(col("id"), lit(4))
    )
    assert all(a & b for a, b in combinations_with_replacement(tile_sets, 2))
    assert all(
        sum(tile in tile_set for tile_set in tile_sets) <= 2
        for tile in set.union(*tile_sets)
    )
