"""Audits of merge changes, overwritten history and data quality issues in the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
)

from lotledger.functions.columns import first_match, or_zero
from lotledger.functions.products import (
    categories_of,
    has_barcode_format,
    has_valid_check_digit,
    loose_key,
)
from lotledger.operators.joins import lookup_join, measure
from lotledger.operators.ordering import find_value_runs
from lotledger.plans.catalogue.merge import FeedRows, get_closed_round_rows, union_feeds
from lotledger.rules.catalogue import (
    ABSENT,
    FEED_KEY,
    FEED_ORDER,
    FEEDS,
    INSERT_ONLY_COLUMNS,
    MASTER_KEY,
    SUPPLIER_FEED,
)


def find_changed_cells(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per master cell that the output of `compute_net_changes` would modify.

    Source file name columns are excluded.
    """

    def build_diff_sql(name: str) -> str:
        condition = f"new.{name} IS NOT NULL AND new.{name} IS DISTINCT FROM old.{name}"
        if name in INSERT_ONLY_COLUMNS:
            condition += f" AND old.{MASTER_KEY} IS NULL"
        cell_sql = f"struct('{name}' AS column_name, old.{name} AS old_value, new.{name} AS new_value)"
        return f"if({condition}, {cell_sql}, NULL)"

    excluded_cols = (MASTER_KEY, *(feed.master_file_column for feed in FEEDS))
    diffs_sql = ", ".join(
        build_diff_sql(name) for name in changes.columns if name not in excluded_cols
    )
    change_types = [(col("is_new"), "inserted"), (isnull("old_value"), "filled")]
    return (
        changes.alias("new")
        .join(master.alias("old"), expr(f"old.{MASTER_KEY} = new.{MASTER_KEY}"), "left")
        .selectExpr(
            f"new.{MASTER_KEY}",
            f"old.{MASTER_KEY} IS NULL AS is_new",
            f"inline(array_compact(array({diffs_sql})))",
        )
        .withColumn("change_type", first_match(change_types, "overwritten"))
        .drop("is_new")
    )


def build_supplier_periods(supplier_feed: DataFrame) -> DataFrame:
    """Build each product's supplier history with validity periods (SCD Type 2)."""
    latest_supplier = max_by("nom_fournisseur", struct(*FEED_ORDER))
    assignments_df = (
        supplier_feed.filter(f"{FEED_KEY} IS NOT NULL AND nom_fournisseur IS NOT NULL")
        .groupBy(FEED_KEY, "modified_at")
        .agg(latest_supplier)
    )
    periods_df = find_value_runs(assignments_df)
    return periods_df.toDF(
        FEED_KEY, "version_no", "nom_fournisseur", "valid_from", "valid_to"
    )


def find_outdated_types(master: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Find products whose stored type, which is insert-only, differs from the latest feed value."""
    latest_types_df = (
        product_feed.filter(isnotnull("type_de_produit"))
        .groupBy(col(FEED_KEY).alias(MASTER_KEY))
        .agg(max_by("type_de_produit", struct(*FEED_ORDER)).alias("feed_type"))
    )
    stored_type = col("type_de_produit")
    feed_type = col("feed_type")
    stored_codes = array_join(categories_of(stored_type), ",")
    feed_codes = array_join(categories_of(feed_type), ",")
    is_requested = col("status").eqNullSafe(ABSENT) & isnotnull("nom_fournisseur")
    return (
        master.join(latest_types_df, MASTER_KEY)
        .filter(~stored_type.eqNullSafe(feed_type))
        .select(
            MASTER_KEY,
            stored_type.alias("stored_type"),
            feed_type,
            stored_codes.alias("stored_categories"),
            feed_codes.alias("feed_categories"),
            (is_requested & (stored_codes != feed_codes)).alias("affects_export"),
        )
    )


def find_invalid_barcodes(master: DataFrame) -> DataFrame:
    """Find products whose barcode is malformed, has an invalid check digit, or is duplicated."""
    barcode = col("ean_uvc")
    barcodes_df = master.filter(barcode.isNotNull()).select(
        MASTER_KEY, barcode, "nom_fournisseur"
    )
    duplicates = measure(
        barcodes_df.groupBy(barcode).agg(count("*").alias("uses")).filter("uses > 1")
    )
    checks = [
        (~has_barcode_format(barcode), "bad_format"),
        (~has_valid_check_digit(barcode), "bad_check_digit"),
        (isnotnull("uses"), "shared"),
    ]
    return (
        lookup_join(barcodes_df, duplicates, ["ean_uvc"], spread_by=MASTER_KEY)
        .select(
            *barcodes_df.columns,
            first_match(checks).alias("problem"),
            coalesce("uses", lit(1)).alias("products_with_code"),
        )
        .filter(isnotnull("problem"))
    )


def suggest_keys(unmatched_df: DataFrame, key: str, master: DataFrame) -> DataFrame:
    """For each distinct key, add the count and the smallest of its `loose_key` master matches."""
    candidates_df = (
        master.groupBy(loose_key(MASTER_KEY).alias("loose"))
        .agg(
            count("*").alias("candidates"),
            F.min(MASTER_KEY).alias("suggested_ref"),
            min_by("nom_fournisseur", MASTER_KEY).alias("nom_fournisseur"),
        )
        .filter("loose != ''")
    )
    return (
        unmatched_df.withColumn("loose", loose_key(key))
        .join(candidates_df, "loose", "left")
        .withColumn("candidates", or_zero("candidates"))
        .drop("loose")
    )


def find_lookalike_keys(master: DataFrame, feeds: FeedRows) -> DataFrame:
    """Find feed keys that a merge would insert but that match a known product once normalized."""
    unmatched_df = (
        union_feeds(feeds, FEED_KEY)
        .filter(isnotnull(FEED_KEY))
        .groupBy("feed", FEED_KEY)
        .agg(count("*").alias("feed_rows"))
        .join(master.select(col(MASTER_KEY).alias(FEED_KEY)), FEED_KEY, "left_anti")
    )
    return suggest_keys(unmatched_df, FEED_KEY, master).filter("candidates > 0")


def find_inherited_details(master: DataFrame, feeds: FeedRows) -> DataFrame:
    """Find contacts and other details that a backlog merge carries over from a former supplier.

    Nulls never overwrite, so a product retains any detail that its new supplier omits. Each detail
    is attributed to the product's supplier as of the end of the last round that wrote it.
    """
    detail_cols = [
        name for name in SUPPLIER_FEED.value_columns if name != "nom_fournisseur"
    ]
    # Each window partition has one row per merge round, regardless of the product's row count.
    product_window = Window.partitionBy(FEED_KEY).orderBy("round_no")
    last_write_exprs = (
        f"max_by(struct({name} AS value, supplier), if({name} IS NULL, NULL, round_no)) AS {name}"
        for name in detail_cols
    )
    last_writes_df = (
        get_closed_round_rows(feeds)[SUPPLIER_FEED]
        .withColumn(
            "supplier", last("nom_fournisseur", ignorenulls=True).over(product_window)
        )
        .groupBy(col(FEED_KEY).alias(MASTER_KEY))
        .agg(
            max_by("supplier", "round_no").alias("supplier"),
            *map(expr, last_write_exprs),
        )
    )
    retained_exprs = (
        f"struct('{name}' AS column_name, coalesce(new.{name}.value, old.{name}) AS kept_value, "
        f"coalesce(new.{name}.supplier, old.nom_fournisseur) AS former_supplier)"
        for name in detail_cols
    )
    return (
        last_writes_df.alias("new")
        .join(master.alias("old"), MASTER_KEY, "left")
        .selectExpr(
            MASTER_KEY,
            f"inline(array({', '.join(retained_exprs)}))",
            "supplier AS nom_fournisseur",
        )
        .filter("kept_value IS NOT NULL AND former_supplier != nom_fournisseur")
    )
