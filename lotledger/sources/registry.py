"""Parse the external registry's paginated JSON responses, which list the registered products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    schema_of_variant,
    when,
    zip_with,
)

from lotledger.functions.columns import evaluate_once

ELEMENT_SCHEMA = "struct<ReferenceProduit: string>"
PAGE_SCHEMA = "struct<numberOfElements: bigint, data: array<{element}>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as `snapshot_date=<date>/*.json`, with the columns to reconcile them."""
    bodies = spark.read.schema("body string, snapshot_date date").text(
        folder, wholetext=True
    )
    return bodies.withColumn("http_status", lit(200))


def _parse_body(body: Column, element_schema: str) -> Column:
    """Parse a body inside an envelope whose last field, `is_whole`, is set only if it is intact.

    Spark's parser would otherwise accept an object followed by trailing text.
    """
    envelope = concat(lit('{"page":'), body, lit(',"is_whole":true}'))
    schema = f"page {PAGE_SCHEMA.format(element=element_schema)}, is_whole boolean"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_value(body: Column) -> Column:
    """Check that the body is strict JSON that neither closes the envelope nor injects fields."""
    return json_array_length(concat(lit("["), body, lit("]"))) == 1


def _extract_references_per_element(body: Column) -> Column:
    """Extract references one by one, for pages whose non-object elements break typed parsing."""

    def extract_reference(text: Column, variant: Column) -> Column:
        # As text, a string containing JSON is indistinguishable from an object.
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, from_json(text, ELEMENT_SCHEMA)["ReferenceProduit"])

    texts, variants = (
        _parse_body(body, data_type)["page"]["data"]
        for data_type in ("string", "variant")
    )
    return zip_with(texts, coalesce(variants, array()), extract_reference)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `announced`, the fetch's reported element count, and `references`, one per element.

    `references` is null unless the page is usable: an HTTP 200 whose body is one complete JSON
    object with a `data` array. An element without a reference yields a null in the array.
    """
    body = when(col("http_status") == 200, col("body"))
    parsed = col("_parsed")
    typed_references = parsed["page"]["data"]["ReferenceProduit"]
    references = when(
        parsed["is_whole"] & _is_single_json_value(body),
        coalesce(typed_references, _extract_references_per_element(body)),
    )
    return (
        pages.withColumn("_parsed", evaluate_once(_parse_body(body, ELEMENT_SCHEMA)))
        .withColumn("announced", parsed["page"]["numberOfElements"])
        .withColumn("references", evaluate_once(references))
        .drop("_parsed")
    )


def get_unusable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the unusable pages with their original columns and the failure `reason`."""
    reason = when(col("http_status") == 200, "body").otherwise("http_status")
    unusable_pages = parsed_pages.filter(isnull("references"))
    return unusable_pages.drop("announced", "references").withColumn("reason", reason)


def explode_listings(parsed_pages: DataFrame) -> DataFrame:
    """Return one (snapshot_date, reference_produit) row per element that has a reference."""
    listings = parsed_pages.select(
        "snapshot_date", explode("references").alias("reference_produit")
    )
    return listings.filter(isnotnull("reference_produit"))


def read_listings(pages: DataFrame) -> DataFrame:
    """Parse raw pages and apply `explode_listings`, without deduplicating elements or pages."""
    return explode_listings(parse_pages(pages))


def filter_latest_snapshot(pages: DataFrame) -> DataFrame:
    """Return the latest snapshot's pages. Filtering on a literal date allows partition pruning."""
    latest_date = pages.agg(F.max("snapshot_date")).first()[0]
    return pages.filter(col("snapshot_date") == lit(latest_date))
