"""Passage deduplication by hashing normalised lines, paragraphs and word windows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline_outer,
    isnotnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from lotledger.functions.columns import evaluate_once
from lotledger.llm.batches import iter_values
from lotledger.llm.frames import (
    unique_column_name,
    store,
    sanitize_text,
    with_lookup_value,
)
from lotledger.llm.occurrences import document_key, find_repeat_occurrences
from lotledger.llm.word_windows import find_repeated_windows
from lotledger.llm.words import extract_normalised_words, word_spans

# A line ends at a line feed, a paragraph at blank lines. The delimiter is removed with its unit.
_UNIT_DELIMITERS = {
    "line": re.compile(r"\n|\Z"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+|\Z"),
}
_POSITION_FIELDS = dict.fromkeys(["position", "start", "end", "words"], pa.int32())
_UNITS_TYPE = pa.list_(pa.struct({"unit": pa.binary(), **_POSITION_FIELDS}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DEDUPED_TEXT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


def _hash_units(
    text: str, delimiter: re.Pattern
) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Yield (digest, position, start, end, word count) for each unit with a letter or digit."""
    start = position = 0
    for end in map(re.Match.end, delimiter.finditer(text)):
        if words := extract_normalised_words(text[start:end]):
            yield xxh3_128_digest(" ".join(words).encode()), position, start, end, len(
                words
            )
            position += 1
        start = end


def _find_passage_spans(
    repeats: list[dict], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the span of each run of consecutive repeated units with at least `min_words` words."""
    for _, indexed_units in groupby(
        enumerate(repeats), lambda item: item[1]["position"] - item[0]
    ):
        run = [unit for _, unit in indexed_units]
        if sum(unit["words"] for unit in run) >= min_words:
            yield run[0]["start"], run[-1]["end"]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_window_spans(text: str, windows: list[dict]) -> Iterator[tuple[int, int]]:
    """Yield the character spans covered by the word windows.

    A span is extended to whole lines if those lines contain no other words.
    """
    word_offsets = word_spans(text)
    word_ranges = [
        (window["position"], window["position"] + window["words"]) for window in windows
    ]
    for first, stop in _merge_spans(word_ranges):
        start = word_offsets[first][0]
        end = word_offsets[stop - 1][1]
        line_start = (
            text.rfind("\n", word_offsets[first - 1][1] if first else 0, start) + 1
        )
        if stop < len(word_offsets):
            line_end = text.find("\n", end, word_offsets[stop][0]) + 1
        else:
            line_end = text.find("\n", end) + 1 or len(text)
        yield (
            (line_start, line_end)
            if line_end and (line_start or not first)
            else (start, end)
        )


def _remove_repeated_passages(
    text: str | None, repeats: list[dict] | None, min_words: int
) -> tuple:
    """Return (deduplicated text, removed spans). The text is None if nothing was removed."""
    units = [repeat for repeat in repeats or [] if repeat["start"] is not None]
    spans = list(_find_passage_spans(units, min_words))
    # Windows carry only word positions, so their character offsets are resolved here.
    if windows := [repeat for repeat in repeats or [] if repeat["start"] is None]:
        spans = _merge_spans([*spans, *_find_window_spans(text, windows)])
    if not spans:
        return None, spans
    starts, ends = zip(*spans)
    return (
        "".join(text[end:start] for end, start in zip([0, *ends], [*starts, None])),
        spans,
    )


def dedupe_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int | None = None,
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each.

    `unit` is 'line' or 'paragraph'. Units match if they have the same words, ignoring case,
    Unicode normalisation form, punctuation and whitespace. A passage is a run of previously seen
    units totalling at least `min_words` words; `min_words=1` removes every repeated unit.
    Occurrences are ordered by document id, then by position within the document.

    If `window_words` is set, any previously seen run of at least that many words is also removed,
    regardless of unit boundaries and line wrapping.

    Returns every row with its text rewritten and `removed_spans`, the zero-based `start` and
    exclusive `end` character offsets of each removed span in the original text.

    Null and empty texts are unchanged, and texts may have any length. Units without words are
    never matched and do not interrupt a passage. See `document_key` for the ordering of null ids,
    tied ids and duplicate rows. Empty input gives an empty result, and other columns pass through.
    """
    delimiter = _UNIT_DELIMITERS[unit]
    doc_key = document_key(id_column, text_column)

    @arrow_udf(from_arrow_type(_UNITS_TYPE))
    def hash_units(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_hash_units(text, delimiter)) for text in iter_values(texts)],
            _UNITS_TYPE,
        )

    @arrow_udf(from_arrow_type(_DEDUPED_TEXT_TYPE))
    def remove_passages(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(iter_values(texts), iter_values(repeats))
        return pa.array(
            [_remove_repeated_passages(*pair, min_words) for pair in pairs],
            _DEDUPED_TEXT_TYPE,
        )

    hashed_docs = docs.select(doc_key, hash_units(sanitize_text(text_column))).toDF(
        "document", "units"
    )
    # With a non-outer explode, the optimizer would infer a filter that hashes every text again.
    units = hashed_docs.select("document", inline_outer("units")).where(
        "unit IS NOT NULL"
    )
    duplicates = find_repeat_occurrences(store(units))
    min_repeated_words = min_words
    if window_words is not None:
        texts = docs.select(doc_key, sanitize_text(text_column)).toDF(
            "document", "text"
        )
        duplicates = duplicates.unionByName(
            find_repeated_windows(texts, window_words), allowMissingColumns=True
        )
        min_repeated_words = min(min_words, window_words)
    repeats_by_doc = store(
        duplicates.groupBy("document")
        .agg(
            sort_array(collect_set(struct(*_POSITION_FIELDS))).alias("repeats"),
            F.sum("words"),
        )
        .where(col("sum(words)") >= min_repeated_words)
        .select("document", "repeats")
    )
    repeats_column = unique_column_name(docs, "repeats")
    result_column = unique_column_name(docs, "cut")
    affected_text = when(isnotnull(repeats_column), sanitize_text(text_column))
    return (
        with_lookup_value(docs, doc_key, repeats_by_doc, repeats_column)
        .withColumn(
            result_column,
            evaluate_once(remove_passages(affected_text, col(repeats_column))),
        )
        .withColumn(text_column, coalesce(col(result_column)["text"], text_column))
        .withColumn("removed_spans", col(result_column)["spans"])
        .drop(repeats_column, result_column)
    )
