"""String helpers for blank checks, count parsing, percentages and header normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))

# Maps each accented lowercase Latin letter to its ASCII base letter.
_BASE_LETTERS = {
    letter: base
    for block in _LATIN_BLOCKS
    for letter in map(chr, block)
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def is_not_blank(text: Column | str) -> Column:
    """Check whether `text` contains anything other than spaces. Return false for null."""
    return coalesce(trim(text) != "", lit(False))


def typed_count(text: Column | str) -> Column:
    """Parse a manually entered count (optional sign, 1 to 9 digits), or return null if invalid."""
    return regexp_extract(text, r"\A *([+-]?[0-9]{1,9}) *\z", 1).try_cast("bigint")


def percent_label(part: Column, total: Column) -> Column:
    """Format `part / total` as a percentage, e.g. '3.13%'; null if either is null or `total` is 0.

    Integer arithmetic gives exact half-up rounding, which floating point would not.
    """
    basis_points = call_function("div", part.cast("bigint") * 20_000 + total, total * 2)
    percent = (basis_points.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return when(total > 0, concat(percent.cast("string"), lit("%")))


def clean_header(header: Column) -> Column:
    """Convert a header to an identifier: trim, replace whitespace with '_' and drop punctuation."""
    stripped = regexp_replace(coalesce(header, lit("")), r"(?U)\A\s+|\s+\z", "")
    return regexp_replace(
        regexp_replace(stripped, r"(?U)\s+", "_"), r"[^\p{L}\p{N}_]", ""
    )


def column_name(clean_name: Column) -> Column:
    """Convert a cleaned header to its column name by lowercasing it and stripping accents."""
    return translate(
        lower(clean_name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
