"""Bin packing of documents into as few training sequences as possible, without needless splits.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram whose
size depends only on the capacity. Each piece is then assigned a position from its rank among
pieces of the same length. The result is equivalent to packing the whole corpus at once,
regardless of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from lotledger.llm.frames import store
from lotledger.workspace import get_shuffle_partitions

_TOKEN_ID_BYTES = 4
# Slices are hash-partitioned, so each partition needs several small ones to avoid skew.
_SLICES_PER_PARTITION = 8


class Placement(NamedTuple):
    """A rank range of same-length pieces, assigned `per_sequence` each to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _PackingPlan:
    """Builder for a packing plan. Identically filled sequences are tracked as one range."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._left = Counter(length_counts)
        self._capacity = capacity
        self._ranges_by_gap: list[list[range]] = [[] for _ in range(capacity + 1)]
        self._opened = 0

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _place(self, length: int, per_sequence: int, sequences: range, gap: int) -> int:
        """Assign `per_sequence` pieces to each sequence and return the remaining gap in tokens."""
        rank = self._counts[length] - self._left[length]
        num_pieces = per_sequence * len(sequences)
        offset = self._capacity - gap
        self.placements.append(
            Placement(length, rank, num_pieces, sequences.start, per_sequence, offset)
        )
        self._left[length] -= num_pieces
        return gap - per_sequence * length

    def match(self, length: int) -> None:
        """Open a sequence per remaining piece, pairing it with the longest large piece that fits."""
        while remaining := self._left[length]:
            partner_lengths = range(
                min(length, self._capacity - length), self._capacity // 3, -1
            )
            pair_counts = (
                (n, self._left[n] // 2 if n == length else self._left[n])
                for n in partner_lengths
            )
            partner_length, num_pairs = next(
                ((n, count) for n, count in pair_counts if count), (0, remaining)
            )
            sequences = self._open(min(remaining, num_pairs))
            gap = self._place(length, 1, sequences, self._capacity)
            if partner_length:
                gap = self._place(partner_length, 1, sequences, gap)
            self._ranges_by_gap[gap].append(sequences)

    def best_fit(self, length: int) -> None:
        """Assign each remaining piece to the smallest gap that fits it, or to a new sequence."""
        while remaining := self._left[length]:
            gaps = (
                gap for gap in range(length, self._capacity) if self._ranges_by_gap[gap]
            )
            gap = next(gaps, self._capacity)
            per_sequence = min(gap // length, remaining)
            ranges = self._ranges_by_gap[gap]
            num_sequences = remaining // per_sequence
            sequences = ranges.pop() if ranges else self._open(num_sequences)
            if sequences[num_sequences:]:
                ranges.append(sequences[num_sequences:])
            gap = self._place(length, per_sequence, sequences[:num_sequences], gap)
            self._ranges_by_gap[gap].append(sequences[:num_sequences])


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths between 1 and `capacity`.

    Pieces longer than a third of the capacity fit at most two per sequence and are paired
    greedily, longest first. The rest are packed with best-fit decreasing.
    """
    plan = _PackingPlan(length_counts, capacity)
    for length in sorted(length_counts, reverse=True):
        if 3 * length > capacity:
            plan.match(length)
        else:
            plan.best_fit(length)
    return plan.placements


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
) -> DataFrame:
    """Append `eos_token_id` to each document and split it into pieces of up to `capacity` tokens.

    Returns the id column, `piece`, `start`, `length` and `ids`. Input and output tokens are
    little-endian 32-bit integers (see `bpe.encode_token_stream`). Only documents that exceed the
    capacity are split, and only the first piece may be short. Null or empty tokens yield just
    `eos_token_id`. Rows are split independently, regardless of id, and other columns are dropped.
    """
    eos_bytes = lit(eos_token_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    stream = concat(coalesce(tokens_column, lit(b"")), eos_bytes)
    return (
        docs.select(col(id_column).alias("id"), stream.alias("stream"))
        .selectExpr("*", f"length(stream) div {_TOKEN_ID_BYTES} AS total")
        .selectExpr(
            "*", f"explode(sequence(0, int((total - 1) div {capacity}))) AS piece"
        )
        .selectExpr(
            "*", f"(total - 1) % {capacity} + 1 + bigint(piece) * {capacity} AS stop"
        )
        .selectExpr("*", f"greatest(stop - {capacity}, 0) AS start")
        .selectExpr(
            "id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(stream, start * {_TOKEN_ID_BYTES} + 1, (stop - start) * {_TOKEN_ID_BYTES}) AS ids",
        )
        .withColumnRenamed("id", id_column)
    )


def _create_broadcast_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create an int64 DataFrame with a broadcast hint. The capacity bounds its row count."""
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def compute_slice_counts(
    length_counts: Mapping[int, int], num_partitions: int
) -> dict[int, int]:
    """Return the number of slices (salt buckets) per length needed to avoid partition skew.

    Each slice holds only a small share of a partition's pieces and tokens. The counts depend on
    the length distribution and the number of partitions, not on the corpus size.
    """
    target_slices = num_partitions * _SLICES_PER_PARTITION
    total_pieces = sum(length_counts.values())
    total_tokens = max(
        sum(length * count for length, count in length_counts.items()), 1
    )
    return {
        length: max(
            target_slices * count // total_pieces,
            target_slices * count * length // total_tokens,
        )
        + 1
        for length, count in length_counts.items()
    }


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based `rank` within each `length`, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    slice_counts = list(
        compute_slice_counts(length_counts, get_shuffle_partitions(spark)).items()
    )
    salted = pieces.join(
        _create_broadcast_table(spark, ["length", "slices"], slice_counts), "length"
    ).withColumn("slice", pmod(xxhash64("key"), col("slices")))
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "slice").count().withColumn("earlier", slice_offset)
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("key")
    )
    joined = salted.join(broadcast(offsets), ["length", "slice"])
    return joined.withColumn("rank", col("earlier") + rank_in_slice - 1)


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, according to `plan_packing`.

    Sequences are numbered from 0 and filled contiguously from offset 0. `key_columns` break ties
    between equal lengths and may contain nulls; duplicate rows each get their own position. Rows
    whose length is null or outside 1 to `capacity` get nulls. Empty input gives an empty result.
    Other columns pass through and are shuffled once.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    keyed_pieces = store(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            struct(*key_columns).alias("key"),
            length.alias("length"),
        )
    )
    length_counts = dict(keyed_pieces.groupBy("length").count().collect())
    plan = plan_packing(
        {length: count for length, count in length_counts.items() if length}, capacity
    )
    placements = _create_broadcast_table(
        pieces.sparkSession, ["planned", *Placement._fields[1:]], plan
    )
    join_condition = expr(
        "length = planned AND rank >= first_rank AND rank < first_rank + pieces"
    )
    return (
        _rank_within_length(keyed_pieces, length_counts)
        .join(placements, join_condition, "left")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
