"""Exact top-k search by inner product over a bit-sliced index.

The index stores each block of rows as one bitmap per dimension and bit. Query scores are
accumulated in the same form, 64 rows per machine word, and the top rows are selected from the most
significant slice downward (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
Numbers are in two's complement, and slice arrays have shape (bit, query, word).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from lotledger.llm import tiles
from lotledger.llm.batches import to_padded_matrix
from lotledger.llm.frames import store
from lotledger.workspace import get_shuffle_partitions

# Inner products of vectors with a squared norm below this limit fit in 64 bits.
_MAX_SQUARED_NORM = 9e18


class BitSlicedIndex(NamedTuple):
    """A materialized table of (block, ids, dims, bits, slices) and its block count."""

    blocks: DataFrame
    block_count: int


def quantise(
    vectors: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise each component to floor(scale * x) and return a materialized (id, values) table.

    Drops rows with a null id, vectors that are null or have a null or non-finite component, and
    vectors large enough to overflow a score. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    return store(
        vectors.select(col(id_column).cast("long").alias("id"), scaled.alias("scaled"))
        .filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy("id")
        .agg(F.min(transform("scaled", lambda x: floor(x))).alias("values"))
    )


def _group_into_blocks(quantised: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return (block, members) rows of about `block_rows` id-sorted vectors, and the block count."""
    num_blocks = quantised.count() // block_rows + 1
    members = sort_array(collect_list(struct("id", "values"))).alias("members")
    return (
        quantised.groupBy(tiles.assign_part("id", lit(num_blocks)).alias("block")).agg(
            members
        ),
        num_blocks,
    )


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, values = block.values.flatten()
    return ids.to_numpy(), to_padded_matrix(values, np.int64)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into a bitmap of 64-bit words."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").view(bool)


def _bit_slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, members in zip(batch["block"].to_pylist(), batch["members"]):
            ids, values = _unpack_block(members)
            bits = int(np.abs(values).max(initial=0)).bit_length() + 1
            slices = np.stack(
                [_pack_bits(values.T >> bit & 1) for bit in range(bits)], axis=1
            )
            row = (block, ids, values.shape[1], bits, slices.tobytes())
            yield pa.record_batch(
                [[x] for x in row], ["block", "ids", "dims", "bits", "slices"]
            )


def build_index(quantised: DataFrame, block_rows: int = 8192) -> BitSlicedIndex:
    """Build a bit-sliced index over the output of `quantise`, in blocks of about `block_rows`."""
    blocks, num_blocks = _group_into_blocks(quantised, block_rows)
    schema = "block long, ids array<long>, dims long, bits long, slices binary"
    return BitSlicedIndex(
        store(blocks.mapInArrow(_bit_slice_blocks, schema)), num_blocks
    )


def _add_in_place(total: np.ndarray, addend: np.ndarray) -> None:
    """Add bit-sliced `addend` to `total` with ripple-carry addition, vectorized over all rows."""
    carry = np.zeros_like(total[0])
    for total_slice, addend_slice in zip(total, addend):
        carry_out = total_slice & addend_slice
        total_slice ^= addend_slice
        carry_out |= total_slice & carry
        total_slice ^= carry
        carry = carry_out


def _multiply_by_factors(attribute: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a bit-sliced attribute by each factor using shift-and-add.

    Factors with the same leading bits share their partial products.
    """
    unique_factors, inverse = np.unique(factors, return_inverse=True)
    odd_mask = (-(unique_factors & 1)).view(np.uint64)[:, None]
    products = np.zeros(
        (len(attribute), len(unique_factors), attribute.shape[-1]), np.uint64
    )
    if -1 <= unique_factors[0] and unique_factors[-1] <= 0:
        products[0] = odd_mask
        _add_in_place(products, ~attribute & odd_mask)
    else:
        products[1:] = _multiply_by_factors(attribute, unique_factors >> 1)[:-1]
        _add_in_place(products, attribute & odd_mask)
    return products.take(inverse, axis=1)


def _score_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the bit-sliced inner product of each row of `weights` with each row of the block."""
    _, num_bits, num_words = slices.shape
    width = min(int(np.abs(weights).sum(axis=1).max()).bit_length() + num_bits, 64)
    sign_extended = np.minimum(np.arange(width), num_bits - 1)
    scores = np.zeros((width, len(weights), num_words), np.uint64)
    for attribute, factors in zip(slices, weights.T):
        _add_in_place(
            scores, _multiply_by_factors(attribute[sign_extended, None], factors)
        )
    return scores


def _top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top k rows, breaking ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for is_higher in (~scores[-1], *scores[-2::-1]):
        candidates = selected | tied & is_higher
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~is_higher, is_higher)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )


def _decode_scores(
    scores: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    bits = scores[:, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
    bits[-1] *= -1
    return (bits << np.arange(len(scores))[:, None]).sum(axis=0)


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            ids, (query_ids, weights) = tile["ids"].values.to_numpy(), _unpack_block(
                tile["members"]
            )
            eligible = _pack_bits(query_ids[:, None] != ids)
            shape = (tile["dims"].as_py(), tile["bits"].as_py(), eligible.shape[1])
            slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(shape)
            scores = _score_slices(slices, weights)
            query_idx, row_idx = _top_k_rows(scores, eligible, k)
            hits = [
                query_ids[query_idx],
                ids[row_idx],
                _decode_scores(scores, query_idx, row_idx),
            ]
            yield pa.record_batch(hits, ["query_id", "id", "score"])


def search(
    index: BitSlicedIndex, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return (query_id, rank, id, score) for the top `k` inner products of each quantised query.

    Every query block is joined with every index block to compute a local top k, and the results
    are then ranked per query. The row with the query's own id is excluded, ties go to the smaller
    id, and a query with fewer than k candidates returns all of them. Shorter or empty vectors are
    zero-padded. The result is empty if either input is empty.
    """
    query_blocks, num_query_blocks = _group_into_blocks(queries, block_queries)
    block = col("block")
    num_rows = lit(num_query_blocks)
    num_cols = lit(index.block_count)
    query_tiles = query_blocks.select(
        tiles.tiles_in_row(block, num_cols).alias("tile"), "members"
    )
    index_tiles = index.blocks.withColumn(
        "tile", tiles.tiles_in_column(block, num_rows, num_cols)
    )
    # Tiles are small but CPU-heavy, so their partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    query_tiles, index_tiles = (
        df.repartition(num_partitions, "tile") for df in (query_tiles, index_tiles)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        index_tiles.join(query_tiles.hint("merge"), "tile")
        .mapInArrow(partial(_search_tiles, k), "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )
