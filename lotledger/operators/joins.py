"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, pmod, xxhash64

from lotledger.workspace import materialize_with_metrics, get_shuffle_partitions

_SALT = "_salt"
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with a measured upper bound on its uncompressed size."""

    rows: DataFrame
    size_bytes: int
    metrics: dict = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
        return self.size_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if small enough. Use for joins without key skew."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def bounding(self, rows: DataFrame) -> SizedTable:
        """Reuse this size bound for `rows`, which must be no larger than this table."""
        return SizedTable(rows, self.size_bytes)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def measure(rows: DataFrame, **metrics: Column) -> SizedTable:
    """Materialize `rows`, collecting their size and any extra metrics in the same pass."""
    row_overhead = _BYTES_PER_FIELD * len(rows.columns)
    size_expr = expr(
        f"coalesce(sum(octet_length(CAST(struct(*) AS STRING)) + {row_overhead}), 0)"
    )
    materialized_df, observed_metrics = materialize_with_metrics(
        rows, size_bytes=size_expr, **metrics
    )
    return SizedTable(materialized_df, observed_metrics["size_bytes"], observed_metrics)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join `rows`, whose keys may be skewed, to a lookup table with few rows per key.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. Each lookup row
    is replicated only for the salts that occur with its key, which limits copies of rare keys.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(_SALT, pmod(xxhash64(spread_by), num_salts))
    replicated_df = salted_df.select(*on, _SALT).distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: SizedTable,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `salted_join`."""
    if lookup.fits_broadcast:
        return rows.join(broadcast(lookup.rows), list(on), how)
    return salted_join(rows, lookup.rows, on, spread_by, how)


def mark_membership(
    rows: DataFrame, members_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `key` is in the single-column `members_df`.

    This combines a semi join and an anti join in one pass. Duplicate members have no effect.
    """
    member_keys_df = members_df.toDF(key).distinct().withColumn(flag_col, lit(True))
    return rows.join(member_keys_df, key, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )
