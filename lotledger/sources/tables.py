"""Readers for Parquet and JDBC tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_key_range_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """Build SQL predicates that range-partition a string key at `boundaries`.

    `boundaries` must follow the database's sort order. Every row matches exactly one predicate,
    including rows with a null key.
    """
    literals = ["'" + boundary.replace("'", "''") + "'" for boundary in boundaries]
    if not literals:
        return ["1 = 1"]
    inner_ranges = (
        f"{key} >= {low} AND {key} < {high}"
        for low, high in zip(literals, literals[1:])
    )
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {literals[-1]}",
    ]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    boundaries: Sequence[str],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table with one partition per range of its string key.

    Projections and filters on the result, such as `status = 'ABSENT'`, are pushed down.
    """
    predicates = build_key_range_predicates(key, boundaries)
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
