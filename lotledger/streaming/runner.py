"""Micro-batch stream processing with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger.sinks.versions import AppendTable, UpsertTable


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    # By default, Spark ignores files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_available(
    stream_df: DataFrame,
    checkpoint_folder: str,
    handle_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call `handle_batch(batch_df, label)` for each micro-batch of the available input.

    After a restart, Spark retries the unfinished batch with the same label, so versioned tables
    commit it only once. The label includes the query ID, so batches from a stream with a new
    checkpoint are not mistaken for retries.
    """

    def handle_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle_batch(batch_df, f"stream-{query_id}-batch-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_with_label)
        .option("checkpointLocation", checkpoint_folder)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_aggregate_updates(
    aggregate_df: DataFrame, table: AppendTable | UpsertTable, checkpoint_folder: str
) -> None:
    """Commit the updated rows of a streaming aggregate to `table` in each micro-batch."""

    def commit_batch(updates_df: DataFrame, label: str) -> None:
        if table.find(label):
            # Already committed, but Spark only updates its state store if the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.commit(updates_df, label)

    process_available(
        aggregate_df, checkpoint_folder, commit_batch, output_mode="update"
    )
