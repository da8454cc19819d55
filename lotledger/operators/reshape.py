"""Pivot a map column into one column per key, ordered by first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import map_keys, posexplode, struct

from lotledger.functions.columns import quoted, sql_text

# Default limit on the number of keys collected, matching the spreadsheet column limit.
MAX_WIDTH = 16_384


class TooManyColumnsError(ValueError):
    """Raised when the data requires more columns than the caller allows."""


def find_first_key_occurrences(
    df: DataFrame, map_col: str, position_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and `key` of `map_col`, with a sortable `first_seen` column."""
    keys_df = df.select(
        *within, position_col, posexplode(map_keys(map_col)).alias("place", "key")
    )
    return keys_df.groupBy(*within, "key").agg(
        F.min(struct(position_col, "place")).alias("first_seen")
    )


def collect_ordered_keys(
    df: DataFrame, map_col: str, position_col: str, max_width: int = MAX_WIDTH
) -> list[str]:
    """Collect the keys of `map_col` by first occurrence, raising if they exceed `max_width`."""
    key_rows = (
        find_first_key_occurrences(df, map_col, position_col)
        .orderBy("first_seen")
        .take(max_width + 1)
    )
    if len(key_rows) > max_width:
        raise TooManyColumnsError(f"{map_col} has more than {max_width} distinct keys")
    return [row.key for row in key_rows]


def pivot_map_column(df: DataFrame, map_col: str, keys: Sequence[str]) -> DataFrame:
    """Replace `map_col` with one column per key, filling missing values with ''."""
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name != map_col),
        *(
            f"coalesce({quoted(map_col)}[{sql_text(key)}], '') AS {quoted(key)}"
            for key in keys
        ),
    )
