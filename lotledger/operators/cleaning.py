"""Validation and cleaning for DataFrames without a fixed schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, transform

from lotledger.functions.columns import quoted
from lotledger.functions.text import clean_header, column_name


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Fail fast with a `MissingColumnsError` listing any required columns that are missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Normalise header labels into column names, using the same rules as for feed files."""
    names = transform(lit(df.columns), lambda label: column_name(clean_header(label)))
    return df.toDF(*df.sparkSession.range(1).select(names).first()[0])


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all of `columns` are null."""
    return df.filter(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def columns_have_values(columns: Sequence[str]) -> Column:
    """Return an aggregate with one boolean per column, true if it has any non-null value."""
    return expr(f"array({', '.join(f'count({quoted(name)}) > 0' for name in columns)})")


def find_matching_columns(
    columns: Iterable[str],
    prefixes: tuple[str, ...],
    substring: str,
    names: Sequence[str],
) -> list[str]:
    """Return the columns that start with one of `prefixes`, contain `substring` or are in `names`."""
    return [
        c for c in columns if c.startswith(prefixes) or substring in c or c in names
    ]
