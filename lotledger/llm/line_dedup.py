"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Distinct lines that share an LSH bucket are candidates, and are linked by an edge if their exact
Jaccard similarity meets the threshold. The connected components are those of the full graph, but
most pairs never need to be compared. Each line is first compared with the most central line in
its buckets, which connects a cluster of near-duplicates in linear time. Only pairs that are still
in different components are searched further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotledger.functions.columns import let
from lotledger.llm import shingles, tiles
from lotledger.llm.components import find_roots, with_root
from lotledger.llm.frames import store, materialize_with_metrics, with_lookup_value
from lotledger.llm.occurrences import document_key, find_repeat_occurrences

_TILE_LINES = 512
# The number of lines sampled per bucket grows by this factor in each probing round.
_PROBE_GROWTH_FACTOR = 256


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH banding parameters for near-duplicate lines.

    Lines with similarity s share a band with probability 1 - (1 - s^rows)^bands. With the
    defaults, that is 0.99 at the threshold and 0.9999 at s = 0.9.
    """

    threshold: float = 0.8
    shingle_size: int = 8
    bands: int = 9
    rows: int = 4


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return (document, position, text, line) per non-blank line, where `line` is its hash."""
    doc_key = document_key(id_column, text_column)
    return (
        docs.select(doc_key.alias("document"), col(text_column).alias("whole"))
        .select("document", posexplode(split("whole", "\n")).alias("position", "text"))
        .filter(col("text").rlike(r"(?U)\S"))
        .withColumn("line", xxhash64("text"))
    )


def _candidates(distinct_lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the lines that share LSH `buckets` with others, with their `text` and `centrality`.

    Centrality ranks by total bucket size, then by exact duplicate count, because the original line
    of a cluster tends to be in its largest buckets and to have the most exact duplicates.
    """
    lsh_params = (similarity.shingle_size, similarity.bands, similarity.rows)
    signatures = shingles.compute_lsh_buckets(distinct_lines, *lsh_params)
    members = signatures.select("line", explode("buckets").alias("bucket"))
    shared_buckets = store(members.groupBy("bucket").count().filter("count > 1"))
    return store(
        members.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("line")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("neighbours")
        )
        .hint("shuffle_hash")
        .join(distinct_lines, "line")
        .selectExpr(
            "line", "text", "buckets", "struct(neighbours, copies, line) AS centrality"
        )
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Keep the (`line`, `partner`) pairs whose exact Jaccard similarity meets the threshold."""
    texts = candidates.select(col("line").alias("id"), "text")
    sides = ("own", "other")
    hashes = (
        shingles.shingle_hashes(col(f"{side}.text"), similarity.shingle_size).alias(
            side
        )
        for side in sides
    )
    return (
        pairs.join(texts.alias("own"), expr("line = own.id"))
        .join(texts.alias("other"), expr("partner = other.id"))
        .select(*pairs.columns, inline(array(struct(*hashes))))
        .filter(shingles.jaccard(*map(col, sides)) >= similarity.threshold)
        .drop(*sides)
    )


def _find_central_partners(candidates: DataFrame) -> DataFrame:
    """Pair each `line` with the most central line in its buckets, as `partner`.

    `buckets` lists the line's unresolved buckets. A bucket that contains only the line and its
    partner is resolved by comparing the two.
    """
    members = candidates.select(
        "line", "centrality", explode("buckets").alias("bucket")
    )
    bucket_centres = store(
        members.groupBy("bucket").agg(
            F.max("centrality").alias("centre"), expr("count(*) size")
        )
    )
    membership = struct("bucket", "size", col("centre.line").alias("centre"))

    def is_unresolved(bucket: Column) -> Column:
        is_compared = (bucket["centre"] == col("partner")) & (
            col("partner") != col("line")
        )
        return (bucket["size"] > 2) | ~is_compared

    return store(
        members.join(bucket_centres, "bucket")
        .groupBy("line")
        .agg(
            F.max("centre")["line"].alias("partner"),
            collect_list(membership).alias("all"),
        )
        .select(
            "line", "partner", F.filter("all", is_unresolved)["bucket"].alias("buckets")
        )
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their `size`.

    `main` is the bucket's largest component, and `strays` counts the lines outside it.
    """
    return (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "bucket",
            "size",
            "largest.component AS main",
            "size - largest.count AS strays",
        )
        .filter("strays > 0")
    )


def _find_cross_component_pairs(
    members: DataFrame, sample_size: int, threshold: float
) -> DataFrame:
    """Pair each probe with the possibly similar lines from other components in its bucket.

    About `sample_size` lines are sampled per bucket, or all of them if the bucket is no larger.
    The probes are the sampled lines outside the bucket's main component.
    """
    is_sampled = pmod(xxhash64("bucket", "line"), col("size")) < sample_size
    members = members.withColumn(
        "is_probe", (col("component") != col("main")) & is_sampled
    )
    num_rows = tiles.part_count(least("strays", lit(sample_size)), _TILE_LINES)
    num_cols = tiles.part_count(col("size"), _TILE_LINES)
    tile_row, tile_col = (
        tiles.assign_part("line", num_parts) for num_parts in (num_rows, num_cols)
    )
    probes = members.filter("is_probe").withColumn(
        "tile", tiles.tiles_in_row(tile_row, num_cols)
    )
    targets = members.withColumn(
        "tile", tiles.tiles_in_column(tile_col, num_rows, num_cols)
    )
    return (
        probes.alias("probe")
        .join(targets.alias("other"), ["bucket", "tile"])
        .filter("probe.component != other.component")
        .filter("probe.line < other.line OR NOT other.is_probe")
        .filter(shingles.may_reach("probe", "other", threshold))
        .select("probe.line", "other.line", "probe.component", "other.component")
        .toDF("line", "partner", "component", "partner_component")
        .distinct()
    )


def _find_line_components(
    candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Label each candidate `line` with its connected `component` in the verified similarity graph.

    Probing starts with a small sample, which merges a bucket's large components without
    enumerating all edges between them. A bucket is resolved once it has a single component or all
    lines outside its main component have been probed.
    """
    partners = _find_central_partners(candidates)
    pairs = partners.filter("line != partner").select("line", "partner")
    roots = find_roots(_verify_pairs(pairs, candidates, similarity))
    labels = store(
        with_root(partners.select("line", "buckets"), "line", roots, "component")
    )
    max_resolved_size = 0
    sample_size = _PROBE_GROWTH_FACTOR
    sketches = None
    while True:
        members = labels.select("line", "component", explode("buckets").alias("bucket"))
        pending_buckets = _find_multi_component_buckets(members).filter(
            col("size") > max_resolved_size
        )
        pending_buckets, metrics = materialize_with_metrics(
            pending_buckets, largest=F.max("size")
        )
        if not metrics["largest"]:
            break
        members = members.join(pending_buckets, "bucket")
        if sketches is None:
            pending_lines = candidates.join(members, "line", "left_semi")
            sketches = store(
                shingles.compute_parity_sketches(pending_lines, similarity.shingle_size)
            )
        # Sketches have no nulls. fillna marks them non-nullable, so comparisons skip null checks.
        sketched_members = members.join(sketches.fillna(0), "line")
        pairs = _find_cross_component_pairs(
            sketched_members, sample_size, similarity.threshold
        )
        edges = _verify_pairs(pairs, candidates, similarity).select(
            "component", "partner_component"
        )
        labels = store(with_root(labels, "component", find_roots(edges), "component"))
        if metrics["largest"] <= sample_size:
            break
        max_resolved_size = sample_size
        sample_size = sample_size * _PROBE_GROWTH_FACTOR
    return labels.select("line", "component")


def _group_similar_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Assign a group id, `unit`, to each `line` that has exact duplicates or LSH candidates.

    Other lines can never be removed, so they are omitted.
    """
    distinct_lines = lines.groupBy("line").agg(
        F.min("text").alias("text"), count("*").alias("copies")
    )
    # Unlike store(), persist() preserves partitioning, so the texts are shuffled only once.
    distinct_lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exact_duplicates = store(distinct_lines.filter("copies > 1").select("line"))
        candidates = _candidates(distinct_lines, similarity)
    finally:
        distinct_lines.unpersist()
    labels = _find_line_components(candidates, similarity).join(
        exact_duplicates, "line", "full"
    )
    return labels.select("line", coalesce("component", "line").alias("unit"))


def dedupe_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one line per group of near-duplicates.

    Returns every row with its text rewritten and `removed_lines`, the zero-based indices of the
    removed lines. Each group keeps its first occurrence in the document with the lowest id.

    Lines are split on line feeds and may have any length. Matching is case-insensitive, and lines
    and shingles are identified by 64-bit hashes. Blank lines are kept, so null and empty texts are
    unchanged; a text with all its lines removed becomes empty. See `document_key` for the ordering
    of null ids, tied ids and duplicate rows. Empty input gives an empty result, and other columns
    pass through.
    """
    lines = _explode_lines(docs, id_column, text_column)
    groups = _group_similar_lines(lines, similarity).hint("shuffle_hash")
    occurrences = store(
        lines.join(groups, "line").select("unit", "document", "position")
    )
    removals = store(
        find_repeat_occurrences(occurrences)
        .groupBy("document")
        .agg(sort_array(collect_set("position")).alias("positions"))
    )
    removed_positions = col("removed_lines")

    def join_remaining_lines(doc_lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(doc_lines) - 1), removed_positions
        )
        return array_join(
            transform(kept_positions, lambda pos: get(doc_lines, pos)), "\n"
        )

    deduped_text = when(
        removed_positions.isNotNull(),
        let(split(text_column, "\n"), join_remaining_lines),
    )
    return (
        with_lookup_value(
            docs, document_key(id_column, text_column), removals, "removed_lines"
        )
        .withColumn(text_column, coalesce(deduped_text, text_column))
        .withColumn("removed_lines", coalesce(removed_positions, array()))
    )
