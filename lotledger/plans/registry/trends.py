"""Registry trends across snapshots: added and removed references, and coverage changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lotledger.functions.columns import or_zero
from lotledger.functions.text import percent_label
from lotledger.plans.registry.snapshots import build_listing_history
from lotledger.rules.catalogue import MASTER_KEY
from lotledger.sinks.versions import AppendTable, generate_label
from lotledger.sources.registry import read_listings

SNAPSHOT_SKETCH_SCHEMA = "snapshot_date date, sketch binary"

# A sketch retains about 2**14 hashes. It is exact up to that size, with about 0.8% error above it.
_SKETCH_LG_NOM_ENTRIES = 14


def _pair_consecutive_dates(dates: list[date]) -> Column:
    """Return an array of (snapshot_date, previous_date) structs, one per snapshot date."""
    date_array = lit(dates).cast("array<date>")
    return transform(
        date_array,
        lambda day, index: struct(
            day.alias("snapshot_date"),
            get(date_array, index - 1).alias("previous_date"),
        ),
    )


def diff_snapshots(pages: DataFrame, master: DataFrame) -> DataFrame:
    """Return the references added or removed between consecutive snapshots."""
    history = build_listing_history(pages)

    def is_listed(day: Column) -> Column:
        return array_contains("listed_on", day)

    changes = F.filter(
        _pair_consecutive_dates(history.snapshot_dates),
        lambda pair: is_listed(pair["snapshot_date"])
        != is_listed(pair["previous_date"]),
    )
    change_type = when(is_listed(col("snapshot_date")), "added").otherwise("removed")
    return (
        history.references.select("*", inline(changes))
        .join(master, col("reference_produit") == col(MASTER_KEY), "left")
        .select(
            "snapshot_date",
            "reference_produit",
            "previous_date",
            change_type.alias("change_type"),
            isnotnull(MASTER_KEY).alias("in_master"),
            "nom_fournisseur",
        )
    )


def backfill_coverage(pages: DataFrame, master: DataFrame) -> DataFrame:
    """Compute coverage per supplier and snapshot with a single join of master and listings."""
    history = build_listing_history(pages)
    # Every product is also counted once under a null date, which gives the supplier's total.
    day = explode(concat(array(lit(None)), coalesce("listed_on", array())))
    daily_counts = collect_list(when(isnotnull("day"), struct("day", "count")))

    def get_present_count(date_col: str) -> Column:
        return when(
            isnotnull(date_col), or_zero(try_element_at("present", col(date_col)))
        )

    current_count = get_present_count("snapshot_date")
    return (
        history.of_products(master.filter(isnotnull("nom_fournisseur")))
        .select("nom_fournisseur", day.alias("day"))
        .groupBy("nom_fournisseur", "day")
        .count()
        .groupBy("nom_fournisseur")
        .agg(
            F.max("count").alias("products"),
            map_from_entries(daily_counts).alias("present"),
        )
        .select("*", inline(_pair_consecutive_dates(history.snapshot_dates)))
        .select(
            "snapshot_date",
            "nom_fournisseur",
            "products",
            current_count.alias("present_products"),
            percent_label(current_count, col("products")).alias("pourcentage_prime"),
            (current_count - get_present_count("previous_date")).alias(
                "present_change"
            ),
        )
    )


def _build_sketch(references: str) -> Column:
    # Hash the references first because theta sketches ignore empty strings.
    return theta_sketch_agg(xxhash64(references), _SKETCH_LG_NOM_ENTRIES).alias(
        "sketch"
    )


def store_snapshot_sketches(pages: DataFrame, table_folder: str) -> DataFrame:
    """Append one theta sketch per snapshot to the sketch table and return the full table."""
    table = AppendTable(pages.sparkSession, table_folder, SNAPSHOT_SKETCH_SCHEMA)
    sketches = (
        read_listings(pages)
        .groupBy("snapshot_date")
        .agg(_build_sketch("reference_produit"))
    )
    table.commit(sketches, generate_label())
    return table.read()


def estimate_overlap(sketches: DataFrame, master: DataFrame) -> DataFrame:
    """Estimate each snapshot's size and its overlap with the master and the previous snapshot."""

    def estimate_intersection(other_sketch: Column) -> Column:
        return theta_sketch_estimate(theta_intersection("sketch", other_sketch))

    master_stats = master.agg(
        struct(count("*").alias("products"), _build_sketch(MASTER_KEY))
    )
    return (
        sketches.groupBy("snapshot_date")
        .agg(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES).alias("sketch"))
        # An unpartitioned window is safe here: there is only one row per snapshot.
        .withColumn("previous", lag("sketch").over(Window.orderBy("snapshot_date")))
        .withColumn("catalogue", master_stats.scalar())
        .select(
            "snapshot_date",
            "catalogue.products",
            theta_sketch_estimate("sketch").alias("listed_references"),
            estimate_intersection(col("catalogue.sketch")).alias("present_products"),
            estimate_intersection(col("previous")).alias("kept_references"),
        )
    )
