"""Request templates: the headers of each category, and the value lists of its enum columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    col,
    collect_set,
    isnotnull,
    min_by,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from lotledger.operators.reshape import MAX_WIDTH
from lotledger.rules.templates import CATEGORIES, PRODUCT_TYPE_HEADER, VALUE_LIST_CELLS


def get_template_headers(spec: DataFrame) -> DataFrame:
    """Return the `headers` of each known `category` that has a template, in column order.

    The result is safe to broadcast: it has one row per category, and a template that exceeds the
    sheet column limit raises an error.
    """
    sorted_headers = sort_array(collect_set(struct("field_position", "field_name")))[
        "field_name"
    ]
    headers = col("headers")
    with_product_type = (
        when(size(headers) >= MAX_WIDTH, raise_error("a template has too many columns"))
        .when(array_contains(headers, PRODUCT_TYPE_HEADER), headers)
        .otherwise(array_append(headers, PRODUCT_TYPE_HEADER))
    )
    return (
        spec.filter(col("category").isin(*CATEGORIES))
        .groupBy("category")
        .agg(sorted_headers.alias("headers"))
        .withColumn("headers", with_product_type)
    )


def get_value_lists(spec: DataFrame) -> DataFrame:
    """Return the enum columns that have at least one `allowed` value, preserving value order."""
    allowed = F.filter(F.slice("allowed", 1, VALUE_LIST_CELLS), lambda cell: cell != "")
    return (
        spec.filter("field_type = 'enum'")
        .select("category", "field_position", "field_name", allowed.alias("allowed"))
        .filter(size("allowed") > 0)
    )


def flatten_value_lists(spec: DataFrame) -> DataFrame:
    """Flatten each list from `get_value_lists` into a comma-separated string and a value count."""
    flat_columns = {
        "value_list": array_join("allowed", ","),
        "value_count": size("allowed"),
    }
    return get_value_lists(spec).withColumns(flat_columns).drop("allowed")


def get_effective_value_lists(spec: DataFrame) -> DataFrame:
    """Return one value list per known category and header, keeping the first by field position."""
    return (
        get_value_lists(spec)
        .filter(col("category").isin(*CATEGORIES) & isnotnull("field_name"))
        .groupBy("category", "field_name")
        .agg(min_by("allowed", "field_position").alias("allowed"))
    )
