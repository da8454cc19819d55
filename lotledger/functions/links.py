"""Parse links and lot references from missing-relationship messages.

A link has the format `SOURCE->TARGET (field: value, ...)`. The part before the space is the
relationship, in which `trace` refers to the rejected record itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    flatten,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lotledger.functions.columns import extract_first_group, let
from lotledger.rules.errors import MISSING, SECTION_PREFIXES

ARROW = "->"
UPSTREAM_PREFIX = "trace->"
LINE_SEPARATOR = ",\n"

# (?U) enables Unicode matching for word characters, boundaries and whitespace.
_LINK_PATTERN = r"(?U)\b\w++(?:-\w++)?->\w++(?:-\w++)? \([^)]++\)"
_ENTITY_PATTERN = r"(?U)\b[A-Z]+(?:-[A-Z]+)*\b"

# A lot field has one of these keywords in its name, listed in priority order.
_LOT_KEYWORDS = ("Number", "Code")
_LOT_NAME_PATTERN = r"(?U)\b([a-zA-Z]*{word}[a-zA-Z]*)\b"
_LOT_VALUE_PATTERN = r"(?U){word}\w*\s*:\s*([^\s)]+)"


def is_missing_link_message(message: Column) -> Column:
    """Check for a missing-relationship message, the only message type that contains links."""
    return message.startswith(SECTION_PREFIXES[MISSING])


def links_of(message: Column) -> Column:
    """Extract each link's full text in order, keeping duplicates; null for other message types."""
    return when(
        is_missing_link_message(message),
        regexp_extract_all(message, lit(_LINK_PATTERN), 0),
    )


def relationship_of(link: Column) -> Column:
    """Extract the `SOURCE->TARGET` part of a link."""
    return substring_index(link, " ", 1)


def extract_entity(relationship: Column) -> Column:
    """Extract the related record type: the first uppercase word, including hyphens, or ''."""
    return regexp_extract(relationship, _ENTITY_PATTERN, 0)


def get_link_direction(relationship: Column) -> Column:
    """Return 'amont' if the missing record is upstream, or 'aval' if it is downstream."""
    return when(relationship.contains(UPSTREAM_PREFIX), "amont").otherwise("aval")


def split_link_fields(link: Column) -> Column:
    """Split a link on commas so that each element contains one field."""
    return split(link, ",")


def _first_lot_match(field: Column, pattern: str) -> Column:
    matches = (
        when(
            field.contains(word), extract_first_group(field, pattern.format(word=word))
        )
        for word in _LOT_KEYWORDS
    )
    return coalesce(*matches, lit(""))


def extract_lot_name(field: Column) -> Column:
    """Extract the name of a lot or code field, or '' if there is no match."""
    return _first_lot_match(field, _LOT_NAME_PATTERN)


def lot_value(field: Column) -> Column:
    """Extract a lot or code field's value up to the first whitespace, or '' if there is no match."""
    return _first_lot_match(field, _LOT_VALUE_PATTERN)


def group_text_by_relationship(
    links: Column, format_link: Callable[[Column], Column]
) -> Column:
    """Map each relationship in `links`, in order, to the concatenated lines of its links.

    `format_link` converts one link to an array of lines. Grouping is per row and needs no shuffle.
    """

    def build_map(all_links: Column) -> Column:
        def build_entry(relationship: Column) -> Column:
            matching_links = F.filter(
                all_links, lambda link: relationship_of(link) == relationship
            )
            lines = flatten(transform(matching_links, format_link))
            return struct(relationship, array_join(lines, LINE_SEPARATOR))

        relationships = array_distinct(transform(all_links, relationship_of))
        return map_from_entries(transform(relationships, build_entry))

    return let(links, build_map)
