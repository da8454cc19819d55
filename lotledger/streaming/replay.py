"""Backfill a streaming job by replaying historical data in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from lotledger.streaming.runner import read_parquet_stream
from lotledger.workspace import run_concurrently


class ReplayTable(NamedTuple):
    """A stored table and the declared schema of its stream."""

    rows: DataFrame
    schema: str

    def deliver(self, condition: Column, path: str) -> None:
        """Append the matching rows, projected to the schema, to the stream's source folder."""
        period_df = self.rows.filter(condition).select(
            *StructType.fromDDL(self.schema).names
        )
        period_df.write.mode("append").parquet(path)


def replay(
    tables: Sequence[ReplayTable],
    arrival_col: str,
    input_folder: str,
    run_job: Callable[..., object],
    num_periods: int = 3,
) -> None:
    """Replay all rows unchanged in `num_periods` similar-sized periods, running the job after each.

    `arrival_col` must be a non-null timestamp or numeric column. All tables are split at the same
    boundaries, so rows with equal values arrive together. `run_job` receives one stream per table.
    """
    spark = tables[0].rows.sparkSession
    arrivals_df = reduce(
        DataFrame.union, (table.rows.select(arrival_col) for table in tables)
    )
    quantiles = [period / num_periods for period in range(num_periods)]
    # Cast to integers (epoch seconds for timestamps) to avoid time zone conversion on collect.
    arrival = col(arrival_col).cast("bigint")
    starts = sorted(
        set(arrivals_df.agg(percentile_approx(arrival, quantiles)).first()[0] or [0])
    )
    period_index = sum(((arrival >= start).cast("int") for start in starts[1:]), lit(0))
    sources = {f"{input_folder}/{index}": table for index, table in enumerate(tables)}
    for period in range(len(starts)):
        in_period = period_index == period
        run_concurrently(
            spark, *(partial(t.deliver, in_period, path) for path, t in sources.items())
        )
        run_job(
            *(
                read_parquet_stream(spark, path, table.schema)
                for path, table in sources.items()
            )
        )
