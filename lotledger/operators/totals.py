"""Two-dimensional aggregations with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, grouping_id, lit

from lotledger.functions.columns import coalesce_empty


def aggregate_with_subtotals(
    rows: DataFrame, first_col: str, second_col: str, **measures: Column
) -> DataFrame:
    """Aggregate by two string columns, with subtotals for each and a grand total.

    `level` is 'both', the name of the single grouping column, or 'all'. Rolled-up columns contain
    ''. An empty input returns no rows.
    """
    level = get(lit(["both", first_col, second_col, "all"]), grouping_id().cast("int"))
    return (
        rows.cube(first_col, second_col)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            "level",
            coalesce_empty(first_col).alias(first_col),
            coalesce_empty(second_col).alias(second_col),
            *measures,
        )
    )
