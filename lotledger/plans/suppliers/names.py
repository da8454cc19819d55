"""Fuzzy matching of supplier names to find spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_replace, struct

from lotledger.operators.similarity import find_one_edit_pairs
from lotledger.workspace import materialize


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only letters and digits. Accents are preserved."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]", "")


def find_name_variants(master: DataFrame, report: DataFrame) -> DataFrame:
    """Return all name pairs within edit distance 1 after normalization, with their product counts.

    Names with no letters are excluded, since similar account numbers belong to different firms.
    """
    names = materialize(
        master.selectExpr("nom_fournisseur AS name", "1 AS products")
        .union(report.selectExpr("nom_fournisseur", "0"))
        .groupBy("name")
        .agg(F.sum("products").alias("products"))
        .select(
            normalize_name("name").alias("plain"),
            struct("name", "products").alias("supplier"),
        )
    ).filter(col("plain").rlike(r"\p{L}"))
    normalized_names = names.select("plain").distinct()
    exact_matches = normalized_names.selectExpr(
        "plain AS text_a", "plain AS text_b", "0 AS edits"
    )
    matches = exact_matches.union(
        find_one_edit_pairs(normalized_names).withColumn("edits", lit(1))
    )
    return (
        matches.join(names.toDF("text_a", "one"), "text_a")
        .join(names.toDF("text_b", "other"), "text_b")
        .filter("edits = 1 OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "edits")
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "edits",
            "a.products AS products_a",
            "b.products AS products_b",
        )
    )
