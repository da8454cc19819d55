"""Data quality checks on supplier files: arrivals, unreadable files, schema drift and mojibake."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    sha2,
    struct,
)

from lotledger.functions.dates import utc_day
from lotledger.functions.encodings import has_mojibake, repair_garbled
from lotledger.functions.file_names import feed_kind, has_csv_extension
from lotledger.functions.text import column_name
from lotledger.operators.joins import lookup_join, measure
from lotledger.plans.catalogue.merge import FeedRows
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.rules.catalogue import FEEDS, FeedSpec
from lotledger.sinks.versions import generate_label
from lotledger.sources.feeds import (
    inspect_feed_files,
    get_known_columns,
    get_feed_setting,
    get_rejected_feed_files,
)
from lotledger.sources.landing import filter_files_by_date
from lotledger.workspace import materialize


def list_files_for_day(files: DataFrame, day: date) -> DataFrame:
    """List the files selected for ingestion on `day` and their feeds, without reading content."""
    file_name = col("file_name")
    return filter_files_by_date(files, day).select(
        file_name,
        "modified_at",
        feed_kind(file_name).alias("kind"),
        has_csv_extension(file_name).alias("is_csv"),
    )


def count_arrivals(files: DataFrame) -> DataFrame:
    """Return file counts by kind, total size and whether both feeds arrived, per UTC day."""
    kind = col("kind")
    return (
        files.withColumn("kind", feed_kind(col("file_name")))
        .groupBy(utc_day("modified_at").alias("arrival_date"))
        .agg(
            *(
                count_if(kind == feed.name).alias(f"{feed.name}_files")
                for feed in FEEDS
            ),
            count_if(kind.isNull()).alias("unknown_files"),
            count_if(has_csv_extension(col("file_name"))).alias("csv_files"),
            F.sum(length("content")).alias("total_bytes"),
        )
        .withColumn("both_kinds", expr("supplier_files > 0 AND product_files > 0"))
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate earlier content, along with the first file that had that content.

    A duplicate is loaded as a new delivery, so it can revert values that have since been corrected.
    """
    digests_df = materialize(
        files.filter(length("content") > 0).select(
            "file_name", "modified_at", sha2("content", 256).alias("digest")
        )
    )
    first_file = F.min(struct("modified_at", "file_name")).alias("first")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(first_file, count("*").alias("sent"))
        .filter("sent > 1")
    )
    return (
        lookup_join(
            digests_df,
            measure(originals_df),
            ["digest"],
            spread_by="file_name",
            how="inner",
        )
        .filter("file_name != first.file_name")
        .selectExpr(
            "file_name",
            "modified_at",
            "first.file_name AS first_file",
            "first.modified_at AS first_modified_at",
        )
    )


def validate_files(files: DataFrame, store: CatalogueStore) -> DataFrame:
    """Return each file's validation result and quarantine invalid files, without loading any."""
    results_df = materialize(
        inspect_feed_files(files).drop("clean_names", "columns", "records")
    )
    store.quarantine.commit(
        get_rejected_feed_files(results_df), generate_label("screening")
    )
    return results_df.select("file_name", "kind", "encoding", "verdict", "record_count")


def count_headers(files: DataFrame) -> DataFrame:
    """For each header in readable files, report if it is known and how often it is read or dropped.

    A header is dropped when its position exceeds the feed's `columns_read` limit.
    """
    kind, header = col("kind"), col("clean_name")
    is_read = array_position("clean_names", header) <= get_feed_setting(
        kind, lambda feed: feed.columns_read
    )
    return (
        inspect_feed_files(files)
        .select("kind", "modified_at", "clean_names")
        .withColumn("clean_name", explode(array_distinct("clean_names")))
        .groupBy("kind", "clean_name")
        .agg(
            array_contains(get_known_columns(kind), column_name(header)).alias(
                "is_known"
            ),
            count_if(is_read).alias("files_read"),
            count_if(~is_read).alias("files_cut"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def find_mojibake_cells(feeds: FeedRows) -> DataFrame:
    """Find feed cells that contain mojibake, with the `repaired` text where it is recoverable."""

    def unpivot_suspect_rows(feed: FeedSpec, feed_df: DataFrame) -> DataFrame:
        # Prefilter on the concatenated row to avoid unpivoting clean rows, which are the majority.
        suspect_df = feed_df.filter(has_mojibake(concat_ws("", *feed.columns)))
        unpivoted_df = suspect_df.unpivot(
            ["row_id", "source_file"], feed.columns, "column_name", "cell"
        )
        return unpivoted_df.withColumn("feed", lit(feed.name))

    cell = col("cell")
    return (
        reduce(
            DataFrame.union,
            (unpivot_suspect_rows(feed, feed_df) for feed, feed_df in feeds.items()),
        )
        .filter(has_mojibake(cell))
        .select("feed", "row_id", "column_name", "source_file", cell)
        .withColumn("repaired", repair_garbled(cell))
    )
