"""Column expressions and aggregations for character shingling and MinHash LSH."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from lotledger.functions.columns import evaluate_once, let
from lotledger.llm.frames import store

# UTF-32 is fixed-width, so shingles can be sliced by byte offset without scanning the string.
_BYTES_PER_CHARACTER = 4
# Shingles are batched per exploded row, so each batch needs only one aggregate update.
_SHINGLES_PER_ROW = 16
# Expected number of a line's hashes below its ceiling. The chance of none is about 1 in 8,000.
_SHINGLES_UNDER_CEILING = 9
_PARITY_WORDS = 32


def _to_lower_utf32(text: Column) -> Column:
    return encode(lower(text), "UTF-32")


def _last_shingle_offset(encoded: Column, size: int) -> Column:
    return greatest(length(encoded) - size * _BYTES_PER_CHARACTER + 1, lit(1))


def _shingle_offsets(encoded: Column, size: int, step: int = 1) -> Column:
    return sequence(
        lit(1), _last_shingle_offset(encoded, size), lit(step * _BYTES_PER_CHARACTER)
    )


def _hash_shingle(encoded: Column, start: Column, size: int) -> Column:
    return xxhash64(substring(encoded, start, lit(size * _BYTES_PER_CHARACTER)))


def shingle_hashes(text: Column, size: int) -> Column:
    """Hash each lowercased shingle of `size` characters. A shorter text is a single shingle.

    Higher-order functions disable codegen for the enclosing expression, so processing the result
    in a separate step is much faster.
    """

    def hash_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_offsets(encoded, size),
            lambda pos: _hash_shingle(encoded, pos, size),
        )

    return let(_to_lower_utf32(text), hash_shingles)


def _min_hash_ceiling(count: Column) -> Column:
    """Return a high-probability int64 upper bound on the minimum of `count` distinct hashes."""
    bound = (_SHINGLES_UNDER_CEILING / count - 0.5) * 2.0**64
    return coalesce(bound.try_cast("long"), lit(2**63 - 1))


def _explode_shingles(lines: DataFrame, size: int) -> DataFrame:
    """Explode lines into rows of `line`, `ceiling` and a batch of shingle hashes.

    The final batch is padded by repeating the last shingle.
    """
    encoded = col("characters")
    start = col("start")
    last = col("last")
    offsets = (
        least(start + n * _BYTES_PER_CHARACTER, last) for n in range(_SHINGLES_PER_ROW)
    )
    hashes = (
        _hash_shingle(encoded, pos, size).alias(f"hash{n}")
        for n, pos in enumerate(offsets)
    )
    return (
        lines.select("line", _to_lower_utf32(col("text")).alias("characters"))
        .withColumn("last", _last_shingle_offset(encoded, size))
        .withColumn("ceiling", _min_hash_ceiling(last / _BYTES_PER_CHARACTER))
        .withColumn(
            "start", explode(_shingle_offsets(encoded, size, _SHINGLES_PER_ROW))
        )
        .select("line", "ceiling", *hashes)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays, treated as sets."""
    return F.size(array_intersect(left, right)) / F.size(array_union(left, right))


def _minhash_bands(num_bands: int, rows: int, use_ceiling: bool) -> list[list[Column]]:
    """Build the MinHash signature as aggregate expressions over exploded rows, grouped by band.

    Each shingle is hashed only once. Each row of a band orders the shingles by different bits of
    that hash, and each band XORs those bits with its own mask.
    """
    initial_values = ["ceiling"] if use_ceiling else []

    def min_hash(band: int, row: int) -> Column:
        mask = (band << 64) // num_bands - (1 << 63) + 1
        shift = row * (48 // rows)
        values = (
            f"shiftleft(hash{n}, {shift}) ^ {mask}L" for n in range(_SHINGLES_PER_ROW)
        )
        return expr(f"min(least({', '.join([*initial_values, *values])}))")

    return [[min_hash(band, row) for row in range(rows)] for band in range(num_bands)]


def _hash_bands(bands: list[list[Column]]) -> Column:
    return array(*(xxhash64(lit(index), *band) for index, band in enumerate(bands)))


def compute_lsh_buckets(
    lines: DataFrame, size: int, num_bands: int, rows: int
) -> DataFrame:
    """Map (line, text) to materialized (line, buckets), with one hash per MinHash band.

    Initialising the running minimum to a low ceiling means it is rarely updated, which avoids most
    branch mispredictions. The few lines with a minimum at or above their ceiling, mostly
    repetitive ones, are recomputed without it, so every signature is exact. Input already
    partitioned by `line` is not shuffled.
    """
    capped, uncapped = (
        _minhash_bands(num_bands, rows, use_ceiling) for use_ceiling in (True, False)
    )
    is_exact = array_max(array(*chain(*capped))) < F.min("ceiling")
    first_pass = store(
        _explode_shingles(lines, size)
        .groupBy("line")
        .agg(when(is_exact, _hash_bands(capped)).alias("buckets"))
    )
    inexact_lines = (
        first_pass.filter("buckets IS NULL").select("line").hint("shuffle_hash")
    )
    fallback_shingles = _explode_shingles(
        lines.join(inexact_lines, "line", "left_semi"), size
    )
    second_pass = store(
        fallback_shingles.groupBy("line").agg(_hash_bands(uncapped).alias("buckets"))
    )
    return first_pass.filter("buckets IS NOT NULL").union(second_pass)


def compute_parity_sketches(lines: DataFrame, size: int) -> DataFrame:
    """Map (line, text) to a distinct `shingles` count and a bitmap where each shingle flips a bit.

    The bitmap's 64-bit words are separate columns, which keeps the generated comparison code small
    enough to compile.
    """
    words = (
        expr(f"bit_xor(if(word = {n}, bits, 0L)) AS word{n}")
        for n in range(_PARITY_WORDS)
    )
    return (
        lines.select(
            "line", evaluate_once(shingle_hashes(col("text"), size)).alias("hashes")
        )
        .select("line", explode(array_distinct("hashes")).alias("hash"))
        .groupBy("line", expr(f"shiftright(hash, 6) & {_PARITY_WORDS - 1} AS word"))
        .agg(
            expr("bit_xor(shiftleft(1L, int(hash & 63))) AS bits"),
            F.count("*").alias("flips"),
        )
        .groupBy("line")
        .agg(F.sum("flips").alias("shingles"), *words)
    )


def may_reach(left: str, right: str, threshold: float) -> Column:
    """Build a prefilter that is false only if the sketches prove a similarity below `threshold`.

    `left` and `right` are the aliases of the two sketch tables. Each differing bit implies a
    shingle present in only one of the texts (Sandes et al., "Bitmap Filter: Speeding up Exact Set
    Similarity Joins with Bitwise Operations", 2017).
    """
    hamming_terms = (
        f"bit_count({left}.word{n} ^ {right}.word{n})" for n in range(_PARITY_WORDS)
    )
    max_distance = expr(f"{left}.shingles + {right}.shingles") * (
        (1 - threshold) / (1 + threshold)
    )
    return expr(" + ".join(hamming_terms)) <= ceil(max_distance)
