"""Compression-based language identification.

A text compresses best with a dictionary built from text in the same language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lotledger.llm.batches import iter_values
from lotledger.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 6
_EXCERPT_CHARACTERS = 1024
# Compress in chunks, or a long text would match its own earlier content better than any dictionary.
_CHUNK_BYTES = 2048
# Without padding, very short texts would be stored uncompressed, at one size for every language.
_PADDING = bytes(64)
_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which all languages share."""
    return b" %s " % b" ".join(text.lower().encode().translate(_TO_SPACES).split())


def fit_dictionaries(
    docs: DataFrame,
    samples_per_language: int = 256,
    dictionary_bytes: int = 112 * 1024,
    max_languages: int = 256,
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from up to `samples_per_language` text excerpts.

    Texts are hashed into that many buckets and the one with the smallest hash in each is sampled,
    so duplicates count once and the result is independent of partitioning. Rows with a null label
    or no letters are ignored. Raises ValueError if the sample is too large for `max_languages`
    languages.
    """
    text = col("text")
    excerpt_start = greatest((length(text) - _EXCERPT_CHARACTERS) / 2, lit(1)).cast(
        "int"
    )
    hashed_excerpt = struct(
        xxhash64(text),
        substring(text, excerpt_start, _EXCERPT_CHARACTERS).alias("text"),
    )
    max_samples = samples_per_language * max_languages
    sample = (
        docs.select(col(label_column).cast("string"), sanitize_text(text_column))
        .toDF("language", "text")
        .where(col("language").isNotNull() & text.rlike(r"\p{L}"))
        .groupBy("language", pmod(xxhash64(text), samples_per_language).alias("slot"))
        .agg(F.min(hashed_excerpt)["text"].alias("excerpt"))
        .orderBy("language", "slot")
        .take(max_samples + 1)
    )
    if len(sample) > max_samples:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")
    excerpts_by_language = defaultdict(list)
    for row in sample:
        excerpts_by_language[row.language].append(_normalise_text(row.excerpt))
    return {
        language: b"".join(
            excerpt[: dictionary_bytes // len(excerpts)] for excerpt in excerpts
        )
        for language, excerpts in excerpts_by_language.items()
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses `content` as its dictionary and writes minimal frame headers."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _LanguageClassifier:
    """A per-task classifier that holds one compressor for each language."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._languages = {
            name: _build_compressor(content) for name, content in dictionaries.items()
        }
        self._no_language = _build_compressor(b"")
        self._min_margin = min_margin

    def judge(self, text: str) -> tuple[str, float, bool]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = _normalise_text(text)
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        chunks[-1] += _PADDING

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, chunks)))

        (best_size, language), *rest = sorted(
            (compressed_size(c), name) for name, c in self._languages.items()
        )
        runner_up_size = rest[0][0] if rest else compressed_size(self._no_language)
        margin = max(0.0, 1 - best_size / runner_up_size)
        return language, margin, margin < self._min_margin


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Predict each row's language from its full text, adding `lang_pred`, `score` and `rejected`.

    `lang_pred` is the language whose dictionary gives the smallest compressed size. `score`, from
    0 to 1, is the fraction of bytes saved relative to the runner-up, or relative to no dictionary
    if there is only one language. Rows scoring below `min_margin` are flagged as `rejected` but
    keep their best prediction in `lang_pred`.

    Ties go to the first language by name, with score 0. If the text is null or has no letters, or
    there are no dictionaries, the row is labelled `und` with score 0 and rejected. Texts may have
    any length. Rows are classified independently without a shuffle, so duplicate rows and other
    columns are preserved, and an empty input gives an empty result.
    """

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(dictionaries, min_margin)
        for texts in batches:
            yield pa.array(
                [classifier.judge(text) for text in iter_values(texts)],
                _PREDICTION_TYPE,
            )

    return with_struct_fields(
        docs, classify(sanitize_text(text_column)), _PREDICTION_TYPE.names
    )
