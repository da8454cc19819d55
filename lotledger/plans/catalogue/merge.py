"""Merge feed rows into the product master, processing any number of merge rounds at once.

Within a round, the latest row per product wins, including its nulls. Across rounds, only non-null
values overwrite earlier ones. Both rules are aggregations, so a backlog is reduced to one row per
product and the master is joined once instead of once per round.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, lit

from lotledger.operators.dedupe import last_per_key
from lotledger.operators.joins import SizedTable, lookup_join, measure
from lotledger.operators.pairing import assign_merge_rounds
from lotledger.operators.upserts import upsert_coalesce
from lotledger.rules.catalogue import (
    FEED_KEY,
    FEED_ORDER,
    INSERT_ONLY_COLUMNS,
    MASTER_KEY,
    PRODUCT_FEED,
    SUPPLIER_FEED,
    FeedSpec,
)

FeedRows = Mapping[FeedSpec, DataFrame]

DELIVERY_KEY = ("modified_at", "source_file")
DELIVERY_ORDER = (*DELIVERY_KEY, "feed")


def union_feeds(feeds: FeedRows, *columns: str | Column) -> DataFrame:
    """Union the given columns of all feeds, with the feed name in a leading `feed` column."""
    tagged_dfs = (
        df.select(lit(feed.name).alias("feed"), *columns) for feed, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def describe_rounds(feeds: FeedRows) -> DataFrame:
    """Return each delivery with its merge round, merge status, and row and distinct key counts."""
    deliveries = (
        union_feeds(feeds, *DELIVERY_KEY, FEED_KEY)
        .groupBy("feed", *DELIVERY_KEY)
        .agg(count("*").alias("row_count"), count_distinct(FEED_KEY).alias("key_count"))
    )
    return assign_merge_rounds(deliveries, "feed", DELIVERY_ORDER).deliveries.select(
        "feed", *DELIVERY_KEY, "round_no", "is_merged", "row_count", "key_count"
    )


def with_round_numbers(
    feeds: FeedRows, deliveries: SizedTable
) -> dict[FeedSpec, DataFrame]:
    """Add each delivery's `round_no` to its feed rows, dropping rows with a null key."""

    def add_round_number(feed: FeedSpec, df: DataFrame) -> DataFrame:
        feed_rounds = deliveries.rows.filter(col("feed") == feed.name).select(
            *DELIVERY_KEY, "round_no"
        )
        keyed_df = df.filter(isnotnull(FEED_KEY))
        return lookup_join(
            keyed_df,
            deliveries.bounding(feed_rounds),
            DELIVERY_KEY,
            spread_by="row_id",
            how="inner",
        )

    return {feed: add_round_number(feed, df) for feed, df in feeds.items()}


def join_suppliers_and_products(
    suppliers: DataFrame, products: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Full outer join supplier and product rows, and select the master's columns.

    Each input must have one row per key. `extra_exprs` are additional SQL expressions to select,
    which can reference the aliases `supplier` and `product`.
    """
    join_condition = expr(f"supplier.{FEED_KEY} = product.{FEED_KEY}")
    joined = suppliers.alias("supplier").join(
        products.alias("product"), join_condition, "full_outer"
    )
    return joined.selectExpr(
        f"coalesce(supplier.{FEED_KEY}, product.{FEED_KEY}) AS {MASTER_KEY}",
        *(f"supplier.{name}" for name in SUPPLIER_FEED.value_columns),
        f"supplier.source_file AS {SUPPLIER_FEED.master_file_column}",
        *(f"product.{name}" for name in PRODUCT_FEED.columns),
        f"product.source_file AS {PRODUCT_FEED.master_file_column}",
        *extra_exprs,
    )


def stage_and_join(feeds: FeedRows) -> DataFrame:
    """Join the latest row per product from each feed, treating all rows as a single round."""
    staged = {
        feed: last_per_key(df.filter(isnotnull(FEED_KEY)), [FEED_KEY], FEED_ORDER)
        for feed, df in feeds.items()
    }
    return join_suppliers_and_products(staged[SUPPLIER_FEED], staged[PRODUCT_FEED])


def _coalesce_rounds(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return one row per key with its `first_round` and the last non-null value of each column.

    Insert-only columns take their value from the key's first round instead.
    """

    def aggregate_column(name: str) -> Column:
        if name in INSERT_ONLY_COLUMNS:
            return expr(f"min_by({name}, round_no) AS {name}")
        return expr(f"max_by({name}, if({name} IS NULL, NULL, round_no)) AS {name}")

    agg_exprs = map(aggregate_column, [*feed.value_columns, "source_file"])
    return staged.groupBy(FEED_KEY).agg(
        F.min("round_no").alias("first_round"), *agg_exprs
    )


def compute_net_changes(staged: FeedRows) -> DataFrame:
    """Reduce all closed rounds to one net change row per product, with the master's columns.

    For each feed, `staged` must have one row per key and `round_no`.
    """
    # A product first inserted by a supplier row alone keeps nulls in the insert-only columns.
    insert_only_exprs = {
        name: expr(f"if(_supplier_came_first, NULL, {name})")
        for name in INSERT_ONLY_COLUMNS
    }
    joined = join_suppliers_and_products(
        _coalesce_rounds(staged[SUPPLIER_FEED], SUPPLIER_FEED),
        _coalesce_rounds(staged[PRODUCT_FEED], PRODUCT_FEED),
        "supplier.first_round < product.first_round AS _supplier_came_first",
    )
    return joined.withColumns(insert_only_exprs).drop("_supplier_came_first")


def apply_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of `compute_net_changes` into the master.

    New products get a null status, and existing statuses are left unchanged.
    """
    return upsert_coalesce(master, changes, MASTER_KEY, INSERT_ONLY_COLUMNS)


def get_closed_round_rows(feeds: FeedRows) -> FeedRows:
    """Return, for each feed, the latest row per product in each closed round of a backlog."""
    deliveries = union_feeds(feeds, *DELIVERY_KEY).distinct()
    rounds = assign_merge_rounds(deliveries, "feed", DELIVERY_ORDER)
    is_closed = col("round_no") <= rounds.closed
    return {
        feed: last_per_key(df.filter(is_closed), [FEED_KEY, "round_no"], FEED_ORDER)
        for feed, df in with_round_numbers(feeds, measure(rounds.deliveries)).items()
    }


def compute_backlog_changes(feeds: FeedRows) -> DataFrame:
    """Compute the net changes for a backlog of complete feed rows, assuming empty staging."""
    return compute_net_changes(get_closed_round_rows(feeds))
