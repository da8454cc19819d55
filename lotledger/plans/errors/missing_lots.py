"""Parse missing-relationship error messages into tables of links and lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    posexplode,
    row_number,
    when,
)

from lotledger.functions import links
from lotledger.functions.columns import evaluate_once, or_zero, string_array_literal
from lotledger.functions.wording import format_missing_lot
from lotledger.operators.reshape import (
    MAX_WIDTH,
    collect_ordered_keys,
    pivot_map_column,
)
from lotledger.sinks.csv import write_csv
from lotledger.sinks.versions import Report, VersionedFolder, generate_label
from lotledger.workspace import materialize


def _filter_missing_link_rows(log: DataFrame) -> DataFrame:
    return log.filter(links.is_missing_link_message(col("error_message")))


def explode_links(log: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per link with `keep_columns`, 1-based `link_no`, `link` and `relationship`."""
    exploded_links = posexplode(links.links_of(col("error_message"))).alias(
        "link_no", "link"
    )
    return (
        _filter_missing_link_rows(log)
        .select(*keep_columns, exploded_links)
        .withColumn("link_no", col("link_no") + 1)
        .withColumn("relationship", links.relationship_of(col("link")))
    )


def explode_lots(log: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per lot or code in a link, with the entity that lacks it and a description."""
    link_field = col("piece")
    description = format_missing_lot(col("lot_name"), col("lot_value"), col("entity"))
    return (
        explode_links(log, *keep_columns)
        .withColumn("entity", links.extract_entity(col("relationship")))
        .select(
            "*",
            posexplode(links.split_link_fields(col("link"))).alias("piece_no", "piece"),
        )
        .withColumn("lot_name", evaluate_once(links.extract_lot_name(link_field)))
        .filter("lot_name != ''")
        .withColumn("lot_value", evaluate_once(links.lot_value(link_field)))
        .select(
            *keep_columns,
            "link_no",
            (col("piece_no") + 1).alias("piece_no"),
            "relationship",
            "entity",
            "lot_name",
            "lot_value",
            description.alias("sentence"),
        )
    )


def write_relationship_table(
    log: DataFrame, output_folder: str, max_relationships: int = MAX_WIDTH
) -> Report:
    """Write the missing links pivoted to one column per relationship, in order of first appearance.

    The returned report has one row per non-empty cell, with its 1-based `column_no`. The job fails
    rather than truncating if there are more than `max_relationships` columns.
    """
    links_by_relationship = links.group_text_by_relationship(
        links.links_of(col("error_message")), lambda link: array(link)
    )
    links_df = materialize(
        _filter_missing_link_rows(log).select(
            "row_id", links_by_relationship.alias("cells")
        )
    )
    relationships = collect_ordered_keys(links_df, "cells", "row_id", max_relationships)
    with VersionedFolder(log.sparkSession, output_folder).new_version(
        generate_label()
    ) as folder:
        write_csv(pivot_map_column(links_df, "cells", relationships), folder)
    column_position = array_position(
        string_array_literal(relationships), col("relationship")
    )
    cells_df = links_df.select("row_id", explode("cells").alias("relationship", "cell"))
    numbered_df = cells_df.select(
        "row_id", "relationship", column_position.cast("int").alias("column_no"), "cell"
    )
    return Report(folder, numbered_df)


def rank_missing_lots(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each manufacturer's `top_n` missing lots, ranked by the number of blocked records."""
    lots_df = explode_lots(
        log.filter("manufacturer IS NOT NULL AND trace_id IS NOT NULL"),
        "manufacturer",
        "trace_id",
    )
    # Spark applies the limit in each task before the shuffle, so the window's input stays small.
    rank_window = Window.partitionBy("manufacturer").orderBy(
        desc("records"), "entity", "lot_value"
    )
    return (
        lots_df.filter("lot_value != ''")
        .groupBy("manufacturer", "entity", "lot_value")
        .agg(count_distinct("trace_id").alias("records"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("manufacturer", "place", "entity", "lot_value", "records")
    )


def explain_missing_lots(log: DataFrame) -> DataFrame:
    """Count blocked records per missing upstream lot and report whether its source was rejected."""
    lot_keys = ["entity", "lot_value"]
    blocked_df = (
        explode_lots(log, "trace_id")
        .filter(col("relationship").startswith(links.UPSTREAM_PREFIX))
        .filter("contains(lot_name, 'Number') AND lot_value != ''")
        .groupBy(*lot_keys)
        .agg(count_distinct("trace_id").alias("waiting_records"))
    )
    rejected_df = (
        log.selectExpr("trace_type AS entity", "lot_number AS lot_value", "trace_id")
        .dropna()
        .distinct()
        .groupBy(*lot_keys)
        .agg(
            count("*").alias("source_records"), F.min("trace_id").alias("first_source")
        )
    )
    cause = when(isnull("first_source"), "source not in log").otherwise(
        "source rejected"
    )
    return blocked_df.join(rejected_df, lot_keys, "left").withColumns(
        {"source_records": or_zero("source_records"), "cause": cause}
    )
