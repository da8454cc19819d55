"""Find every repeated window of consecutive words without generating one row per window.

A window's anchor (its minimizer) is the minimum hash of its shorter n-grams, so identical windows
have the same anchor. Consecutive windows anchored at the same position form a segment. If a segment
occurred earlier, so did all its windows. Windows are compared individually only when different
segments share an anchor, which mostly happens at the boundaries of a duplicated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, inline_outer, struct
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lotledger.llm.batches import iter_values
from lotledger.llm.frames import store, with_lookup_value
from lotledger.llm.occurrences import find_repeat_occurrences
from lotledger.llm.words import extract_normalised_words

_WINDOWS_PER_BATCH = 1 << 14
_WINDOW_FIELDS = {"unit": pa.binary(), "position": pa.int32(), "words": pa.int32()}
_WINDOWS_TYPE = pa.list_(pa.struct(_WINDOW_FIELDS))
_SEGMENTS_TYPE = pa.list_(pa.struct({**_WINDOW_FIELDS, "anchor": pa.int64()}))


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def _hash_segments(
    text: str, window_size: int, weights: np.ndarray
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield (digest, start position, word count, anchor) for each segment of a text."""
    words = extract_normalised_words(text)
    if len(words) < window_size:
        return
    word_hashes = _hash_words(words)
    ngram_hashes = np.correlate(word_hashes, weights).view(np.int64)
    windows = sliding_window_view(ngram_hashes, window_size - len(weights) + 1)
    chunks = (
        windows[i : i + _WINDOWS_PER_BATCH]
        for i in range(0, len(ngram_hashes), _WINDOWS_PER_BATCH)
    )
    anchor_positions = np.concatenate(
        [chunk.argmin(axis=1) for chunk in chunks]
    ) + np.arange(len(windows))
    starts = [
        0,
        *(np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1).tolist(),
    ]
    anchors = ngram_hashes[anchor_positions[starts]].tolist()
    for start, stop, anchor in zip(starts, [*starts[1:], len(windows)], anchors):
        segment = word_hashes[start : stop + window_size - 1]
        yield xxh3_128_digest(segment.tobytes()), start, len(segment), anchor


def _hash_windows(
    text: str, segments: list[dict], window_size: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield (digest, start position, word count) for each window in the given segments."""
    word_hashes = _hash_words(extract_normalised_words(text))
    for segment in segments:
        for start in range(
            segment["position"],
            segment["position"] + segment["words"] - window_size + 1,
        ):
            yield xxh3_128_digest(
                word_hashes[start : start + window_size].tobytes()
            ), start, window_size


def _materialize_units(texts: DataFrame, units: Column) -> DataFrame:
    hashed = texts.select("document", units.alias("units"))
    return store(
        hashed.select("document", inline_outer("units")).where("unit IS NOT NULL")
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = store(
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return segments.join(shared_anchors, "anchor")


def find_repeated_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ranges that cover exactly the windows of `window_size` words that occurred earlier.

    `texts` must have a `document` key and a non-null `text`. Each range has a `document`, a start
    `position` in the output of `extract_normalised_words`, and a length in `words`. Ranges may
    overlap, and windows can span line breaks.
    """
    if window_size < 1:
        raise ValueError(f"a window has at least one word, not {window_size}")
    # Anchor n-grams of a third of the window size rarely match by chance and keep segments long.
    weights = _hash_words(
        [str(i) for i in range(max(window_size // 3, 1))]
    ) | np.uint64(1)

    @arrow_udf(from_arrow_type(_SEGMENTS_TYPE))
    def hash_segments(batch: pa.Array) -> pa.Array:
        segments = [
            list(_hash_segments(text, window_size, weights))
            for text in iter_values(batch)
        ]
        return pa.array(segments, _SEGMENTS_TYPE)

    @arrow_udf(from_arrow_type(_WINDOWS_TYPE))
    def hash_windows(batch: pa.Array, segments: pa.Array) -> pa.Array:
        pairs = zip(iter_values(batch), iter_values(segments))
        chunks = (
            pa.array([list(_hash_windows(*pair, window_size))], _WINDOWS_TYPE)
            for pair in pairs
        )
        return pa.chunked_array(chunks, _WINDOWS_TYPE).combine_chunks()

    candidate_segments = store(
        _filter_shared_anchors(_materialize_units(texts, hash_segments("text")))
    )
    distinct_segments = store(
        candidate_segments.groupBy("anchor", "unit")
        .agg(F.min(struct("document", "position", "words")).alias("first"))
        .select("anchor", "first.*")
    )
    unresolved_segments = store(
        _filter_shared_anchors(distinct_segments)
        .groupBy("document")
        .agg(collect_list(struct("position", "words")).alias("stretches"))
    )
    texts_with_segments = with_lookup_value(
        texts, col("document"), unresolved_segments, "stretches"
    )
    unresolved_texts = texts_with_segments.where("stretches IS NOT NULL")
    windows = _materialize_units(unresolved_texts, hash_windows("text", "stretches"))
    repeated_segments = find_repeat_occurrences(candidate_segments.drop("anchor"))
    return repeated_segments.unionByName(find_repeat_occurrences(windows)).drop("unit")
