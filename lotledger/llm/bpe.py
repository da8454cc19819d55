"""Byte-level BPE encoding and decoding, vectorized over Arrow batches.

No merge can span two bytes that are never adjacent in any token, so text can be split there and
the fragments encoded independently. Splitting also exposes duplicates: a batch is split into words,
the distinct words into pre-tokens, and the distinct pre-tokens at these forced boundaries. Merges
run only on the distinct fragments, whose token ids are then concatenated in the original order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce

from lotledger.llm.batches import iter_values, split_by_size
from lotledger.llm.frames import sanitize_text, with_struct_fields

# The regex that byte-level tokenizers use to split text into pre-tokens before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTES_PER_BATCH = 8 << 20
_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model stored as lookup tables."""

    tokens: pa.BinaryArray  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id of each single byte
    joinable: np.ndarray  # whether each pair of bytes is adjacent in any token
    pairs: (
        np.ndarray
    )  # token ids of each merge, packed as left << 32 | right and sorted ascending
    pair_ranks: np.ndarray  # merge rank of each entry in `pairs`
    merged_ids: np.ndarray  # resulting token id, indexed by merge rank
    added: dict[str, int]  # added tokens, matched whole before pre-tokenization


def _byte_alphabet() -> dict[str, int]:
    """Map each character used in a tokenizer file to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    return {chr(byte): byte for byte in printable} | remapped


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer.get("normalizer"))
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in tokenizer["added_tokens"]
        )
    )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a `tokenizers` JSON file, which only needs to exist on the driver.

    Raises ValueError unless the tokenizer is plain byte-level BPE. Truncation and padding settings
    are ignored.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    alphabet = _byte_alphabet()
    ids = tokenizer["model"]["vocab"]
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    tokens = {
        ids[token]: bytes(map(alphabet.get, token))
        for token in ids.keys() - added.keys()
    }
    joinable = np.zeros((256, 256), bool)
    for pair in {pair for token in tokens.values() for pair in zip(token, token[1:])}:
        joinable[pair] = True
    tokens |= {token_id: token.encode() for token, token_id in added.items()}
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    ]
    pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        ),
        byte_ids=np.array(
            [ids[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        ),
        joinable=joinable,
        pairs=np.sort(pairs),
        pair_ranks=np.argsort(pairs).astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        added=added,
    )


def _unpack_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and its zero-based value offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_at_boundaries(
    values: pa.BinaryArray, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each value between every pair of adjacent bytes flagged by `boundary_fn`."""
    data, offsets = _unpack_binary_array(values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_fn(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), _pack_binary_array(data, boundaries)
    )


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token ids within each list."""
    distinct = parts.values.dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _lookup_merge_ranks(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distinct = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    pairs = distinct.dictionary.to_numpy()
    pair_idx = np.searchsorted(vocabulary.pairs, pairs).clip(
        max=len(vocabulary.pairs) - 1
    )
    ranks = np.where(
        vocabulary.pairs[pair_idx] == pairs, vocabulary.pair_ranks[pair_idx], _NO_MERGE
    )
    return ranks[distinct.indices.to_numpy()]


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so 'aaa' merges only its first pair."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _encode_fragments(
    vocabulary: Vocabulary, fragments: pa.BinaryArray
) -> pa.ListArray:
    """Run BPE merges on all fragments at once.

    Each iteration applies each fragment's lowest-ranked merge wherever it occurs in that fragment.
    """
    data, offsets = _unpack_binary_array(fragments)
    result = np.full(len(data), -1, np.int32)
    ids, positions, lengths = (
        vocabulary.byte_ids[data],
        np.arange(len(data)),
        np.diff(offsets),
    )
    ranks, is_stale = np.empty(len(data), np.int32), np.ones(len(data), bool)
    while len(ids):
        stale_idx = np.flatnonzero(is_stale[:-1])
        ends = np.cumsum(lengths)
        ranks[stale_idx] = _lookup_merge_ranks(
            vocabulary, ids[stale_idx], ids[stale_idx + 1]
        )
        ranks[ends - 1] = _NO_MERGE
        min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
        is_active = min_ranks != _NO_MERGE
        finished_idx = np.flatnonzero(~is_active)
        result[positions[finished_idx]] = ids[finished_idx]
        merge_idx = _drop_overlapping_merges(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        ids[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        is_active[merge_idx + 1] = is_stale[:] = False
        is_stale[merge_idx] = is_stale[merge_idx - 1] = True
        lengths = np.add.reduceat(is_active, ends - lengths, dtype=np.int64)
        lengths, active_idx = lengths[lengths > 0], np.flatnonzero(is_active)
        ids, positions, ranks, is_stale = (
            arr[active_idx] for arr in (ids, positions, ranks, is_stale)
        )
    token_starts = np.flatnonzero(result >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), result[token_starts]
    )


def _encode_pretokens(vocabulary: Vocabulary, pieces: pa.StringArray) -> pa.ListArray:
    def is_forced_boundary(data: np.ndarray) -> np.ndarray:
        return ~vocabulary.joinable[data[:-1], data[1:]]

    ids = _encode_parts(
        _split_at_boundaries(pieces, is_forced_boundary),
        partial(_encode_fragments, vocabulary),
    )
    added_idx = pc.index_in(pieces, pa.array(list(vocabulary.added), pa.string()))
    added_ids = pa.array(
        [[token_id] for token_id in vocabulary.added.values()], _TOKEN_IDS_TYPE
    )
    return (
        pc.coalesce(added_ids.take(added_idx), ids)
        if added_idx.null_count < len(added_idx)
        else ids
    )


def _encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    added_tokens = sorted(vocabulary.added, key=len, reverse=True)
    added_pattern = re.compile(f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})")
    split = regex.compile(_PRETOKENIZE_PATTERN).findall

    def pretokenize(word: str) -> list[str]:
        if added_pattern.search(word):
            parts = enumerate(added_pattern.split(word))
            return [
                piece
                for i, part in parts
                for piece in ([part] if i % 2 else split(part))
            ]
        return [word] if word.removeprefix(" ").isalpha() else split(word)

    texts = words.view(pa.string()).to_numpy(zero_copy_only=False)
    parts = pa.array(map(pretokenize, texts), pa.list_(pa.string()), size=len(texts))
    return _encode_parts(parts, partial(_encode_pretokens, vocabulary))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag boundaries between a non-whitespace character and a space, which no pre-token spans.

    It is enough to detect the most common such characters: ASCII and U+00C0 to U+07FF.
    """
    is_non_whitespace = (data > 0x20) & (data < 0x80)
    is_non_whitespace[1:] |= data[:-1] >= 0xC3
    return is_non_whitespace[:-1] & (data[1:] == 0x20)


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text in an Arrow array as token ids. The array must not contain nulls."""
    words = _split_at_boundaries(texts.cast(pa.binary()), _find_word_boundaries)
    return _encode_parts(words, partial(_encode_words, vocabulary))


def decode_batch(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.StringArray:
    """The text of each list of known ids. Bytes that are not UTF-8 become U+FFFD."""
    data, offsets = _unpack_binary_array(vocabulary.tokens.take(ids.flatten()))
    list_offsets = ids.offsets.to_numpy()
    joined = _pack_binary_array(data, offsets[list_offsets - list_offsets[0]])
    return pa.array(
        [text.decode(errors="replace") for text in iter_values(joined)], pa.string()
    )


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for chunk in split_by_size(texts, pc.binary_length(texts), _BYTES_PER_BATCH):
            yield encode_batch(vocabulary, chunk)


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, without truncation.

    Null or empty text gives an empty array. No special tokens are added, but any that appear
    literally in the text are encoded with their own ids.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(vocabulary, batches)

    return encode(sanitize_text(text))


def encode_token_stream(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Like `encode_text`, but pack the ids as little-endian uint32, the format trainers read."""

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(vocabulary, batches):
            yield _pack_binary_array(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy() * 4
            )

    return encode(sanitize_text(text))


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, keeping special tokens and skipping null or unknown ids."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decode_batch(vocabulary, id_lists)

    valid_ids = F.filter(
        ids, lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    return decode(coalesce(valid_ids, array()))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add the columns `ids` (as returned by `encode_text`) and `decoded` (the ids decoded to text).

    Null text is treated as empty. Rows are encoded independently without a shuffle, so duplicate
    rows and other columns are preserved, and an empty input gives an empty result.
    """
    field_names = ["ids", "decoded"]

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [ids, decode_batch(vocabulary, ids)], field_names
            )

    return with_struct_fields(
        docs, encode_and_decode(sanitize_text(text_column)), field_names
    )
