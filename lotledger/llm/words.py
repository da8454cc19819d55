"""Word tokenisation and character offsets, ignoring case, Unicode form and punctuation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

_WORD_PATTERN = re.compile(r"\w+")
_NON_WHITESPACE_PATTERN = re.compile(r"\S+")


def _normalise_and_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def extract_normalised_words(text: str) -> list[str]:
    """Return the words of a text, NFKC-normalised and case-folded for comparison."""
    return _WORD_PATTERN.findall(_normalise_and_casefold(text))


def _character_cluster_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans that normalise independently, such as a letter and its combining marks."""
    start = 0
    for index, character in enumerate(text[1:], 1):
        if not unicodedata.combining(unicodedata.normalize("NFKD", character)[0]):
            if _normalise_and_casefold(
                text[start : index + 1]
            ) == _normalise_and_casefold(text[start:index]) + _normalise_and_casefold(
                character
            ):
                yield start, index
                start = index
    yield start, len(text)


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return each `extract_normalised_words` word's (start, end) character offsets in `text`."""
    normalised = _normalise_and_casefold(text)
    words = _WORD_PATTERN.finditer(normalised)
    if len(normalised) == len(text) and unicodedata.is_normalized("NFKC", text):
        return [word.span() for word in words]
    if _NON_WHITESPACE_PATTERN.fullmatch(text):
        source_spans = [
            span
            for span in _character_cluster_spans(text)
            for _ in _normalise_and_casefold(text[slice(*span)])
        ]
        return [
            (source_spans[word.start()][0], source_spans[word.end() - 1][1])
            for word in words
        ]
    tokens = (
        (match.start(), match[0]) for match in _NON_WHITESPACE_PATTERN.finditer(text)
    )
    return [
        (offset + start, offset + end)
        for offset, token in tokens
        for start, end in word_spans(token)
    ]
