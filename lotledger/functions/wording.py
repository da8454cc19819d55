"""Client-facing descriptions of missing links: English for triage, French for lineage."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat_ws,
    from_json,
    lit,
    replace,
    transform,
    try_element_at,
    when,
)

from lotledger.functions import links
from lotledger.functions.columns import extract_first_group, let
from lotledger.rules.lineage import COMPONENT_RELATIONSHIPS, FIELD_REWRITES

_REWRITES_TYPE = (
    "map<string, array<struct<guard: string, find: string, replacement: string>>>"
)


def format_missing_lot(name: Column, value: Column, entity: Column) -> Column:
    """Such as 'lotNumber L1 not found in PRODUCTION'."""
    return concat_ws(" ", name, value, lit("not found in"), entity)


def missing_lot_sentences(link: Column) -> Column:
    """Return one English sentence for each lot or code field in a link."""

    def build_sentence(field: Column, entity: Column) -> Column:
        value = links.lot_value(field)
        return let(
            links.extract_lot_name(field),
            lambda name: when(name != "", format_missing_lot(name, value, entity)),
        )

    def build_sentences(entity: Column) -> Column:
        return transform(
            links.split_link_fields(link), lambda field: build_sentence(field, entity)
        )

    return array_compact(
        let(links.extract_entity(links.relationship_of(link)), build_sentences)
    )


def rewrite_link_fields(link: Column, trace_type: Column) -> Column:
    """Return a link's '(field: value, ...)' part, rewritten with the missing record's field names.

    Rules are selected by the row's `trace_type`. Multiline field lists are rendered as 'None'.
    """

    def apply_rule(fields: Column, rule: Column) -> Column:
        rewritten = replace(fields, rule["find"], rule["replacement"])
        return when(link.contains(rule["guard"]), rewritten).otherwise(fields)

    # Fold over the rules as one literal; nested conditions would double the expression per rule.
    rules_by_type = {
        kind: [rule._asdict() for rule in rules]
        for kind, rules in FIELD_REWRITES.items()
    }
    applicable_rules = try_element_at(
        from_json(lit(json.dumps(rules_by_type)), _REWRITES_TYPE), trace_type
    )
    fields = extract_first_group(link, r"(\([^\n)]*+\))")
    return coalesce(
        aggregate(coalesce(applicable_rules, array()), fields, apply_rule), lit("None")
    )


def lineage_gap_sentence(link: Column, trace_type: Column) -> Column:
    """Such as 'Absence MALTERIE-EXP amont dont (NumeroBL: 1)'."""
    relationship = links.relationship_of(link)
    return concat_ws(
        " ",
        lit("Absence"),
        links.extract_entity(relationship),
        links.get_link_direction(relationship),
        when(relationship.isin(*COMPONENT_RELATIONSHIPS), "dont un").otherwise("dont"),
        rewrite_link_fields(link, trace_type),
    )


def build_triage_descriptions(message: Column) -> Column:
    """Map each relationship in a message to its English description."""
    return links.group_text_by_relationship(
        links.links_of(message), missing_lot_sentences
    )


def build_lineage_descriptions(message: Column, trace_type: Column) -> Column:
    """Map each relationship in a message to its French description."""
    return links.group_text_by_relationship(
        links.links_of(message),
        lambda link: array(lineage_gap_sentence(link, trace_type)),
    )
