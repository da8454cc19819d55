"""Bucketed Parquet tables that Spark can join on the bucket key without a shuffle.

Spark only supports bucketed reads and writes through its catalog. Each folder is registered as an
external table for the duration of a single call, so no persistent metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotledger import filesystem
from lotledger.functions.columns import sql_text
from lotledger.sinks.versions import SnapshotTable
from lotledger.workspace import make_scratch_path, get_shuffle_partitions


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table does not delete its files.
    """
    table_name = f"lotledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_buckets(
    rows: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    spark = rows.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = rows.write.format("parquet").bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, path=filesystem.qualify_path(spark, path))


def _read_buckets(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_text(filesystem.qualify_path(spark, path))}"
        )
        return spark.table(table_name)


def materialize_in_buckets(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle `rows` once into a bucketed scratch table for repeated joins on `keys`."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "buckets")
    num_buckets = get_shuffle_partitions(spark)
    _write_buckets(rows.repartition(num_buckets, *keys), path, keys, num_buckets)
    return _read_buckets(
        spark, path, rows.schema.toNullable().toDDL(), keys, num_buckets
    )


class BucketedTable(SnapshotTable):
    """A snapshot table with one bucket per shuffle partition, so updates shuffle only the changes.

    A version with a different bucket count is read as plain Parquet and rebucketed on the next
    update. The bucket count therefore tracks the session's shuffle partitions as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, initial)
        self.key = key
        self.buckets = get_shuffle_partitions(spark)

    def _marker(self, path: str) -> str:
        return f"{path}/_BUCKETS_{self.buckets}"

    def _scan(self, *paths: str) -> DataFrame:
        (path,) = paths
        if not filesystem.exists(self.spark, self._marker(path)):
            return super()._scan(path)
        return _read_buckets(self.spark, path, self.schema, [self.key], self.buckets)

    def _write(self, rows: DataFrame, path: str) -> None:
        _write_buckets(rows, path, [self.key], self.buckets)
        filesystem.write_text(self.spark, self._marker(path), "")

    def commit(self, rows: DataFrame, label: str) -> DataFrame:
        """Bucket and commit `rows` as version `label` unless it exists, and return that version."""
        return super().commit(rows.repartition(self.buckets, self.key), label)

    def update(
        self, label: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the current rows and commit the result as version `label`.

        `transform` should preserve the partitioning by key.
        """
        if self.find(label):
            return self.read_version(label)
        rows = self.read()
        current_version = self.current()
        if not (
            current_version
            and filesystem.exists(self.spark, self._marker(current_version.path))
        ):
            rows = rows.repartition(self.buckets, self.key)
        return super().commit(transform(rows), label)
