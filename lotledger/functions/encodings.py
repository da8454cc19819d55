"""Strict cp1252 and UTF-8 decoding, and mojibake repair.

Spark supports cp1252 only through a legacy setting. The encoding matches ISO-8859-1 except for
bytes 0x80 to 0x9F, so those are translated here to avoid changing the session configuration.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    decode,
    encode,
    lit,
    octet_length,
    regexp_extract_all,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from lotledger.functions.columns import let

# Signs of incorrect decoding: the lead byte of a UTF-8 accent, and the replacement character.
MOJIBAKE_MARKERS = ("\u00c3", "\ufffd")

_DEFINED_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in b"\x81\x8d\x8f\x90\x9d"
)
_AS_LATIN1 = _DEFINED_BYTES.decode("latin-1")
_AS_CP1252 = _DEFINED_BYTES.decode("cp1252")


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 byte order mark, if present."""
    bom = codecs.BOM_UTF8
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    return when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def latin1_to_cp1252(text: Column) -> Column:
    """Reinterpret text that was decoded as ISO-8859-1 as cp1252."""

    def translate_chunk(chunk: Column) -> Column:
        is_passthrough = octet_length(chunk) > 2
        return when(is_passthrough, chunk).otherwise(
            translate(chunk, _AS_LATIN1, _AS_CP1252)
        )

    # `translate` has a high per-character cost, so skip it for long runs that need no change.
    chunks = regexp_extract_all(text, lit(r"[\x00-\x7f\xa0-\xff]+|[\x80-\x9f]"), 0)
    return array_join(transform(chunks, translate_chunk), "")


def decode_cp1252(content: Column) -> Column:
    """Decode bytes as cp1252, or return null if they include any of its five undefined bytes."""
    return let(
        decode(content, "ISO-8859-1"),
        lambda text: when(
            ~text.rlike(r"[\x81\x8d\x8f\x90\x9d]"), latin1_to_cp1252(text)
        ),
    )


DECODERS = {"cp1252": decode_cp1252, "utf-8": decode_utf8}


def has_mojibake(text: Column) -> Column:
    """Check whether `text` contains a mojibake marker."""
    return text.rlike(f"[{''.join(MOJIBAKE_MARKERS)}]")


def repair_garbled(text: Column) -> Column:
    """Reverse one round of decoding UTF-8 as cp1252; null if that could not have produced `text`."""
    is_encodable = ~text.rlike(rf"[^\x00-\x7f\xa0-\xff{_AS_CP1252}]")
    latin1 = when(is_encodable, translate(text, _AS_CP1252, _AS_LATIN1))
    return decode_utf8(encode(latin1, "ISO-8859-1"))
