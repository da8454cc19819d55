"""URL allowlists and blocklists, matched on hashed URL expressions with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from lotledger.llm.frames import unique_column_name, store, with_lookup_value
from lotledger.operators.joins import SizedTable, lookup_join, measure

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a short list of (verdict, host, path)."""
    records = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_records = records.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_records))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path(url_column: str) -> Column:
    url = coalesce(url_column, lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _hash_expression(host: Column, path: Column) -> Column:
    """Return the SHA-256 of a host and path, delimited by `?`, which neither can contain."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> SizedTable:
    """Hash each rule expression, select its `ruling`, and collect host depths and path lengths.

    Rulings sort by precedence. The number of distinct depths and lengths is bounded by the length
    of the longest rule.
    """
    host, path = col("host"), col("path")
    rule = concat(host, path)
    ruling = struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    return measure(
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .withColumns({"host": _lower_ascii(host), "path": coalesce(path, lit(""))})
        .groupBy("host", "path")
        .agg(F.max(ruling).alias("ruling"))
        .withColumn("rule_digest", _hash_expression(host, path))
        .withColumn("prefix", substring("rule_digest", 1, prefix_bytes)),
        depths=collect_set(size(split(host, r"\."))),
        lengths=collect_set(F.length(path)),
    )


def _expand_url_expressions(
    addresses: DataFrame, host_depths: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Explode each `address` into one `digest` per combination of host suffix and path prefix."""
    host = col("address.host")
    path = col("address.path")
    suffixes = array(*(substring_index(host, ".", -depth) for depth in host_depths))
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left(path, length)
    )
    return (
        addresses.withColumn(
            "host", explode(array_distinct(suffixes.cast("array<string>")))
        )
        .withColumn("path", explode(array_distinct(prefixes)))
        .select("address", _hash_expression(col("host"), col("path")).alias("digest"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host`, `path`, best-matching `rule` and `verdict`.

    `rules` holds any number of (verdict, host, path) rows. A rule matches its host and all
    subdomains when the URL path starts with the rule's path. The longest rule takes precedence,
    and block rules win ties. If no rule matches, `rule` is null and the verdict is `default`.

    Each distinct address is expanded into candidate host suffixes and path prefixes. These are
    joined to the rules on a digest prefix, then verified against the full digest.

    A URL that is null or lacks `://` has an empty host and path. URLs may have any length, and
    duplicate rows each produce an output row. Rules without a host or a known verdict are ignored,
    and a null rule path matches all paths. Either input may be empty. Other columns are preserved.
    """
    hashed_rules = _hash_rules(rules, prefix_bytes)
    addresses = pages.select(
        _parse_host_and_path(url_column).alias("address")
    ).distinct()
    depths_and_lengths = (
        sorted(hashed_rules.metrics[name]) for name in ("depths", "lengths")
    )
    expressions = _expand_url_expressions(addresses, *depths_and_lengths).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )
    best_matches = store(
        lookup_join(
            expressions, hashed_rules, ["prefix"], spread_by="address", how="inner"
        )
        .filter("digest = rule_digest")
        .groupBy("address")
        .agg(F.max("ruling").alias("ruling"))
    )
    address = _parse_host_and_path(url_column)
    ruling_column = unique_column_name(pages, "ruling")
    output_columns = {
        "host": address["host"],
        "path": address["path"],
        "rule": col(ruling_column)["rule"],
        "verdict": coalesce(col(ruling_column)["verdict"], lit(default)),
    }
    return (
        with_lookup_value(pages, address, best_matches, ruling_column)
        .withColumns(output_columns)
        .drop(ruling_column)
    )
