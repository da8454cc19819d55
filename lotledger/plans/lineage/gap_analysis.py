"""Count brewery lineage gaps, identify those caused by typos and trace their downstream impact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    forall,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    upper,
)

from lotledger.functions.links import UPSTREAM_PREFIX, get_link_direction
from lotledger.operators.graphs import find_nearest_sources
from lotledger.operators.joins import mark_membership
from lotledger.plans.errors.missing_lots import explode_links
from lotledger.rules.lineage import (
    REFERENCED_NUMBER_COLUMNS,
    DECLARED_NUMBER_COLUMNS,
    NUMBER_QUALIFIERS,
    PACKING_TYPE,
)

ColumnFamilies = Mapping[str, Sequence[str]]


def count_gaps(log: DataFrame) -> DataFrame:
    """Count distinct gaps and affected records per site, record type and relationship."""
    group_keys = ["site", "trace_type", "relationship"]
    valid_df = log.filter(
        "site IS NOT NULL AND trace_type IS NOT NULL AND trace_id IS NOT NULL"
    )
    return (
        explode_links(valid_df, "site", "trace_type", "trace_id")
        .groupBy(*group_keys, "trace_id")
        .agg(count_distinct("link").alias("gaps"))
        .groupBy(
            *group_keys, get_link_direction(col("relationship")).alias("direction")
        )
        .agg(count("*").alias("records"), F.sum("gaps").alias("gaps"))
        .withColumn(
            "site_share", col("gaps") / F.sum("gaps").over(Window.partitionBy("site"))
        )
    )


def _unpivot_numbers(log: DataFrame, column_families: ColumnFamilies) -> DataFrame:
    """Unpivot the non-null number columns to (trace_id, family, number, qualifiers) rows."""
    number_structs = (
        struct(
            lit(family).alias("family"),
            col(name).alias("number"),
            array(*NUMBER_QUALIFIERS.get(name, ()))
            .cast("array<string>")
            .alias("qualifiers"),
        )
        for family, column_names in column_families.items()
        for name in column_names
    )
    return log.select("trace_id", inline(array(*number_structs))).filter(
        isnotnull("number")
    )


def normalize_number(number: Column | str) -> Column:
    """Uppercase a number and strip non-alphanumerics and leading zeros from each digit sequence."""
    return regexp_replace(
        upper(regexp_replace(number, "[^A-Za-z0-9]", "")), r"(?<!\d)0+", ""
    )


def suggest_repairs(log: DataFrame) -> DataFrame:
    """Match referenced but undeclared numbers to declared numbers with the same normalized form."""
    declared_df = (
        _unpivot_numbers(log, DECLARED_NUMBER_COLUMNS)
        .select("family", "number")
        .distinct()
    )
    unmatched_df = (
        _unpivot_numbers(log, REFERENCED_NUMBER_COLUMNS)
        .groupBy("family", "number")
        .agg(count_distinct("trace_id").alias("citing_records"))
        .join(declared_df, ["family", "number"], "left_anti")
    )

    def add_normalized_key(numbers_df: DataFrame, number_alias: str) -> DataFrame:
        normalized_df = numbers_df.withColumn(
            "loose", normalize_number("number")
        ).filter("loose != ''")
        return normalized_df.withColumnRenamed("number", number_alias)

    return (
        add_normalized_key(unmatched_df, "cited_number")
        .join(add_normalized_key(declared_df, "declared_number"), ["family", "loose"])
        .select("family", "cited_number", "declared_number", "citing_records")
    )


def trace_gap_impact(log: DataFrame) -> DataFrame:
    """Return each record at or downstream of an upstream gap, with its nearest gap and distance."""
    records_df = log.filter(isnotnull("trace_id"))

    def build_join_keys(column_families: ColumnFamilies) -> DataFrame:
        """Return a join key for each lot, flow or delivery that a record fully identifies."""
        is_complete = forall("qualifiers", lambda qualifier: qualifier.isNotNull())
        join_key = to_json(concat(array("family", "number"), "qualifiers"))
        return (
            _unpivot_numbers(records_df, column_families)
            .filter(is_complete)
            .select("trace_id", join_key)
        )

    gaps_df = explode_links(records_df, "trace_id").filter(
        col("relationship").startswith(UPSTREAM_PREFIX)
    )
    impacted_df = find_nearest_sources(
        gaps_df.select("trace_id"),
        build_join_keys(DECLARED_NUMBER_COLUMNS),
        build_join_keys(REFERENCED_NUMBER_COLUMNS),
    ).selectExpr("node AS trace_id", "hops", "source AS nearest_gap")
    packed_df = records_df.filter(col("trace_type") == PACKING_TYPE).select("trace_id")
    return mark_membership(impacted_df, packed_df, "trace_id", "is_packed")
