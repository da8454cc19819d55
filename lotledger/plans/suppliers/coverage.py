"""Registry coverage by supplier and company, and field completeness by supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from lotledger.functions.columns import coalesce_empty
from lotledger.functions.products import categories_of
from lotledger.functions.text import is_not_blank
from lotledger.operators.ordering import add_running_totals
from lotledger.operators.totals import aggregate_with_subtotals
from lotledger.rules.catalogue import ABSENT, FEED_KEY, PRESENT
from lotledger.rules.templates import MAPPED_HEADERS, NO_CATEGORY
from lotledger.workspace import materialize_with_metrics


def count_by_supplier(master: DataFrame) -> DataFrame:
    """Count total, absent and present products per supplier.

    The total excludes keys found only in supplier files, so the other two counts can exceed it.
    """
    status = col("status")
    return (
        master.filter(isnotnull("nom_fournisseur"))
        .groupBy("nom_fournisseur")
        .agg(
            count(FEED_KEY).alias("total_products"),
            count_if(status == ABSENT).alias("absent_products"),
            count_if(status == PRESENT).alias("present_products"),
        )
    )


def rank_suppliers(master: DataFrame) -> DataFrame:
    """Rank suppliers by absent products, with coverage and cumulative share of absent products."""
    absent = col("absent_products")
    present = col("present_products")
    counts, metrics = materialize_with_metrics(
        count_by_supplier(master), absent=F.sum(absent)
    )
    running_totals = {"priority": lit(1), "absent_so_far": absent}
    return add_running_totals(
        counts, running_totals, [absent.desc(), "nom_fournisseur"]
    ).select(
        *counts.columns,
        try_divide(present, present + absent).alias("coverage"),
        "priority",
        try_divide("absent_so_far", lit(metrics["absent"] or 0)).alias("running_share"),
    )


def rollup_coverage(master: DataFrame) -> DataFrame:
    """Roll up coverage by selling company and category. Totals count each product only once."""
    count_conditions = {
        "products": lit(True),
        "present_products": col("status") == PRESENT,
        "absent_products": col("status") == ABSENT,
    }

    def sum_counts(name: str) -> Column:
        first_category_sum = F.sum(when(col("place") > 0, 0).otherwise(col(name)))
        return when(grouping("category") == 1, first_category_sum).otherwise(
            F.sum(name)
        )

    categories = posexplode_outer(categories_of(col("type_de_produit")))
    by_category = (
        master.withColumn("entreprise", coalesce_empty("entreprise"))
        .groupBy("entreprise", "type_de_produit", "nom_fournisseur")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select("*", categories.alias("place", "category"))
        .withColumn("category", coalesce("category", lit(NO_CATEGORY)))
    )
    return aggregate_with_subtotals(
        by_category,
        "entreprise",
        "category",
        **{name: sum_counts(name) for name in count_conditions},
        suppliers=count_distinct("nom_fournisseur"),
    ).withColumn("coverage", col("present_products") / col("products"))


def compute_field_completeness(master: DataFrame) -> DataFrame:
    """Compute the share of non-blank values per supplier and pre-filled template header."""
    non_blank_counts = (
        count_if(is_not_blank(column)).alias(header)
        for header, (column, _) in MAPPED_HEADERS.items()
    )
    fill_rate = col("filled_products") / col("products")
    return (
        master.filter(isnotnull("nom_fournisseur"))
        .groupBy("nom_fournisseur")
        .agg(count("*").alias("products"), *non_blank_counts)
        .unpivot(["nom_fournisseur", "products"], None, "field_name", "filled_products")
        .select("nom_fournisseur", "field_name", "products", "filled_products")
        .withColumn("filled_share", fill_rate)
    )
