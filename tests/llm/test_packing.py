"""Test sequence packing against a reference implementation that places one piece at a time."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.packing import (
    split_into_pieces,
    pack_pieces,
    plan_packing,
    compute_slice_counts,
)
from lotledger.llm.queries import packing_layout
from tests.helpers import to_multiset, collect_dicts, make_df, read_parquet_rows
from tests.llm.samples import preserves_clashing_columns, with_clashing_columns


def stream(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_fill_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted fill lengths of the sequences."""
    fill_lengths = []
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    while large_lengths:
        fill_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if fill_lengths[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            fill_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (fill for fill in fill_lengths if fill + length <= capacity), default=0
        ):
            fill_lengths.remove(best_fit)
        fill_lengths.append(best_fit + length)
    return sorted(fill_lengths)


def validate_and_get_fill_lengths(placements) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous; return sorted fill lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


def get_placements(rows):
    return [(row["sequence_id"], row["offset"], row["length"]) for row in rows]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_from_length_counts_matches_reference_packing(counts):
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.first_offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(counts, 30)
        for n in range(p.pieces)
    ]
    assert Counter(length for _, _, length in placements) == counts
    assert validate_and_get_fill_lengths(placements) == reference_fill_lengths(
        list(Counter(counts).elements()), 30
    )


def test_splits_only_long_documents_with_remainder_first(spark):
    rows = [
        (1, stream([7, 8, 9])),
        (2, stream(range(10, 18))),
        (3, None),
        (None, b""),
        (None, b""),
    ]
    assert to_multiset(
        split_into_pieces(make_df(spark, "doc_id long, tokens binary", rows), 4, 2)
    ) == to_multiset(
        [
            (1, 0, 0, 4, stream([7, 8, 9, 2])),
            (2, 0, 0, 1, stream([10])),
            (2, 1, 1, 4, stream([11, 12, 13, 14])),
            (2, 2, 5, 4, stream([15, 16, 17, 2])),
            (3, 0, 0, 1, stream([2])),
            (None, 0, 0, 1, stream([2])),
            (None, 0, 0, 1, stream([2])),
        ]
    )


def test_handles_skewed_lengths_duplicates_and_invalid_lengths(spark):
    rng = random.Random(9)
    valid_rows = [(n, 0, rng.choice([7, rng.randint(1, 60)])) for n in range(600)] + [
        (None, 0, 5)
    ] * 3
    rows = [*valid_rows, (1, 1, None), (1, 2, 0), (1, 3, 61)]
    pieces_df = with_clashing_columns(
        make_df(spark, "doc_id long, piece int, length long", rows)
    )
    packed_rows = collect_dicts(pack_pieces(pieces_df.repartition(3), 60))
    assigned_rows = [row for row in packed_rows if row["sequence_id"] is not None]
    assert len(packed_rows) == len(rows) and all(
        preserves_clashing_columns(row, "sequence_id") for row in packed_rows
    )
    assert to_multiset(
        (row["doc_id"], row["piece"], row["length"]) for row in assigned_rows
    ) == to_multiset(valid_rows)
    assert validate_and_get_fill_lengths(
        get_placements(assigned_rows)
    ) == reference_fill_lengths([row[2] for row in valid_rows], 60)
    assert collect_dicts(pack_pieces(pieces_df.limit(0), 60)) == []


def test_packs_sample_documents_losslessly_with_little_padding(
    spark, data_root, tokenizer
):
    input_dir = str(data_root / "sf0.001")
    token_ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in read_parquet_rows(input_dir, "documents")
    }
    rows = collect_dicts(packing_layout(spark, input_dir))
    for row in rows:
        piece_token_ids = token_ids_by_doc[row["doc_id"]][
            row["start"] : row["start"] + row["length"]
        ]
        assert row["ids_crc32"] == zlib.crc32(stream(piece_token_ids))
    fill_lengths = validate_and_get_fill_lengths(get_placements(rows))
    assert (
        sum(fill_lengths) == sum(map(len, token_ids_by_doc.values()))
        and max(fill_lengths) <= 1024
    )
    assert len(fill_lengths) <= 1.05 * math.ceil(sum(fill_lengths) / 1024)


def test_slice_counts_balance_rows_and_tokens_across_partitions():
    counts = {1024: 10**8, 5: 10**9, 300: 7, 0: 3}
    num_partitions = 1_000
    slice_counts = compute_slice_counts(counts, num_partitions)
    total_tokens = sum(length * count for length, count in counts.items())
    for length, count in counts.items():
        assert count / slice_counts[length] <= sum(counts.values()) / num_partitions / 8
        assert (
            count * length / slice_counts[length] <= total_tokens / num_partitions / 8
        )
    assert sum(slice_counts.values()) <= len(counts) + 16 * num_partitions
