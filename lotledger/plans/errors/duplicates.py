"""Drop duplicated log rows, and resolve the clusters and chains in duplicate-record errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    min_by,
    size,
)

from lotledger.functions.messages import extract_record_ids
from lotledger.operators.dedupe import drop_all_duplicated_rows
from lotledger.operators.graphs import find_chain_ends, connected_components
from lotledger.operators.joins import lookup_join, mark_membership, measure
from lotledger.plans.errors.classification import classify
from lotledger.rules.errors import LOGICAL, PERFECT

# Rows that differ only in these columns are treated as duplicates.
IDENTIFYING_COLUMNS = (
    "row_id",
    "uploaded_at",
    "trace_id",
    "trace_number",
    "error_code",
    "error_message",
)


def drop_duplicated_rows(log: DataFrame) -> DataFrame:
    """Keep only the rows that occur exactly once in their upload."""
    return drop_all_duplicated_rows(log, ignore=IDENTIFYING_COLUMNS)


def _extract_duplicate_references(log: DataFrame) -> DataFrame:
    """Return the rows that report a duplicate record, with the referenced ids in `cited`."""
    duplicates = classify(log.filter(isnotnull("trace_id"))).filter(
        col("section").isin(LOGICAL, PERFECT)
    )
    return duplicates.select(
        "row_id", "trace_id", extract_record_ids("error_message").alias("cited")
    )


def cluster_duplicates(log: DataFrame) -> DataFrame:
    """Group the ids linked by duplicate-record errors into connected components.

    Each id gets its `cluster_id` (the minimum id in the component), `cluster_size` and `in_log`.
    """
    edges = _extract_duplicate_references(log).select("trace_id", explode("cited"))
    components = connected_components(edges).toDF("trace_id", "cluster_id")
    cluster_sizes = measure(
        components.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    with_sizes = lookup_join(
        components, cluster_sizes, ["cluster_id"], spread_by="trace_id"
    )
    return mark_membership(with_sizes, log.select("trace_id"), "trace_id", "in_log")


def find_root_originals(log: DataFrame) -> DataFrame:
    """Resolve each duplicate to the root of its chain. `root_id` is null if it hits a cycle."""
    edges = (
        _extract_duplicate_references(log)
        .filter(size("cited") > 0)
        .groupBy("trace_id")
        .agg(min_by(get("cited", 0), "row_id"))
    )
    chains = find_chain_ends(edges).toDF("trace_id", "duplicate_of", "root_id", "hops")
    return chains.withColumn("in_loop", isnull("root_id"))
