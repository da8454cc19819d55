"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are deduplicated first, so exact copies are processed as a single row. Fingerprints
within the Hamming radius match under at least one covering mask, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lotledger.llm import tiles
from lotledger.llm.batches import iter_values, split_by_size
from lotledger.llm.components import find_roots, with_component_id, with_root
from lotledger.llm.frames import unique_column_name, store
from lotledger.llm.occurrences import document_key
from lotledger.tasks import contract_edges

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_TILE_FINGERPRINTS = 256
_FINGERPRINTS_PER_BATCH = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. On bytes, `lower` and `split` handle only ASCII case and spacing."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the word shingles, including
    duplicates. A text with fewer than `shingle_words` words forms a single shingle. Null texts and
    texts without words hash to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [_simhash(text or b"", shingle_words) for text in iter_values(texts)]
        return pa.array(hashes, pa.int64())

    return simhash((col(text) if isinstance(text, str) else text).cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius+1) - 1 signed 64-bit masks such that any `radius` bits are unset in some mask.

    Each bit position gets a non-zero code of radius + 1 bits, and a vector's mask keeps the bits
    whose code is not orthogonal to it. No `radius` codes can span the space, so some vector is
    orthogonal to all of them (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).
    """
    num_masks = 2 ** (radius + 1) - 1
    masks = (
        sum(
            (((bit % num_masks + 1) & vector).bit_count() % 2) << bit
            for bit in range(64)
        )
        for vector in range(1, num_masks + 1)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _find_pairs_within_radius(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's (a, b) pairs within the Hamming radius, vectorised per index offset."""
    for batch in batches:
        tile_sizes = pc.list_value_length(batch["nodes"])
        for chunk in split_by_size(batch["nodes"], tile_sizes, _FINGERPRINTS_PER_BATCH):
            nodes = chunk.flatten().to_numpy()
            lengths = chunk.value_lengths().to_numpy()
            tile_ends = np.repeat(np.cumsum(lengths), lengths)
            indices = np.arange(len(nodes))
            for offset in range(1, lengths.max(initial=0)):
                indices = indices[indices + offset < tile_ends[indices]]
                a, b = nodes[indices], nodes[indices + offset]
                within_radius = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
                if within_radius.any():
                    yield pa.record_batch(
                        {"a": a[within_radius], "b": b[within_radius]}
                    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_edges(_find_pairs_within_radius(radius, batches))


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (a, b) edges with the same connected components as all pairs within `radius` bits.

    `fingerprints` must have one column. Each task emits a spanning forest of the pairs it finds.
    """
    node, num_parts = col("node"), col("parts")
    buckets = (
        xxhash64(lit(mask), node.bitwiseAND(mask)) for mask in covering_masks(radius)
    )
    distinct_nodes = fingerprints.toDF("node").distinct()
    bucketed_nodes = distinct_nodes.withColumn("bucket", explode(array(*buckets)))
    candidate_buckets = store(
        bucketed_nodes.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select(
            "bucket", tiles.part_count(col("count"), _TILE_FINGERPRINTS).alias("parts")
        )
    )
    return (
        bucketed_nodes.join(candidate_buckets, "bucket")
        .withColumn(
            "tile", tiles.tiles_within(tiles.assign_part(node, num_parts), num_parts)
        )
        .groupBy(xxhash64("bucket", "tile"))
        .agg(collect_list(node).alias("nodes"))
        .select("nodes")
        .mapInArrow(partial(_find_spanning_edges, radius), "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts may have any
    length; null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows
    each produce an output row, and `component_id` is null only if all ids in the group are null.
    Other columns are ignored, and empty input produces an empty result.
    """
    node = fingerprint(text_column, shingle_words)
    fingerprints = store(docs.select(col(id_column).alias("id"), node.alias("node")))
    components = with_component_id(
        fingerprints, link_fingerprints(fingerprints.select("node"), radius)
    )
    return components.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each group in `find_near_duplicate_groups`.

    The first row by `document_key` is kept, so it has the minimum id. If several rows share that
    id and text, only one is kept.
    """
    doc_key = document_key(id_column, text_column)
    node = fingerprint(text_column, shingle_words)
    fingerprints = store(docs.select(doc_key.alias("document"), node.alias("node")))
    roots = find_roots(link_fingerprints(fingerprints.select("node"), radius))
    key_column = unique_column_name(docs, "document")
    groups = with_root(fingerprints, "node", roots, "component").groupBy("component")
    keys_to_keep = store(
        groups.agg(F.min("document").alias(key_column)).select(key_column)
    )
    deduplicated = docs.withColumn(key_column, doc_key).dropDuplicates([key_column])
    return deduplicated.join(keys_to_keep, key_column, "left_semi").drop(key_column)
