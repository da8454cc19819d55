"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots, arrows and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs. The first match wins."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def recode(value: Column, mapping: Mapping[str, Any], default: Any = None) -> Column:
    """Look up `value` in `mapping`, falling back to `default`."""
    return first_match(
        ((value == key, result) for key, result in mapping.items()), default
    )


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, or null. `regexp_substr` would search twice."""
    return get(regexp_extract_all(text, lit(f"{pattern}(?s:.*)")), 0)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Unlike `lit`, it is typed when empty and cheap when large."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator. Select it as a top-level column.

    Predicate pushdown copies a derived column's whole expression into any filter on that column,
    so it is evaluated again. Filters on generator output are not pushed down.
    """
    return explode(array(expr))
