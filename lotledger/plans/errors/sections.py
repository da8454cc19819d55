"""Shared logic for writing the three sections of the triage and lineage reports concurrently.

Each report row has a `section` and a `wording` map from relationship to description. The map is
pivoted to one column per relationship only when the missing-link section is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, explode_outer, lit

from lotledger.functions.columns import coalesce_empty, quoted
from lotledger.functions.links import ARROW, is_missing_link_message
from lotledger.operators.cleaning import (
    columns_have_values,
    find_matching_columns,
    drop_empty_rows,
)
from lotledger.operators.dedupe import (
    BLOCK,
    IS_DUPLICATE,
    position_block,
    flag_duplicates,
    mask_duplicates,
)
from lotledger.operators.reshape import collect_ordered_keys, pivot_map_column
from lotledger.plans.errors.classification import classify
from lotledger.rules import errors as rules
from lotledger.sinks.buckets import materialize_in_buckets
from lotledger.sinks.csv import write_csv
from lotledger.workspace import materialize, run_concurrently, get_shuffle_partitions

# The columns that every report starts with.
LEADING_COLUMNS = ("row_id", "source_file", "section")

# Shown on every row of a record, as are the leading, component and relationship columns.
_NEVER_BLANKED_COLUMNS = (
    "trace_type",
    "trace_number",
    "parent_type",
    "error_type",
    "wording",
)


def get_data_columns(log: DataFrame) -> list[str]:
    """Return the names of the columns that came from the uploaded file."""
    return [name for name in log.columns if name not in rules.LOG_ORIGIN_COLUMNS]


def _store_other_sections(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize the rows without a missing link, partitioned by section.

    Returns those rows and the names of the data columns that are empty across the whole log.
    """
    columns = get_data_columns(log)
    observation = Observation()
    observed_df = log.observe(observation, columns_have_values(columns).alias("filled"))
    is_missing_link = is_missing_link_message(col("error_message")).eqNullSafe(True)
    materialized_df = materialize(
        classify(observed_df.filter(~is_missing_link)), "section"
    )
    return materialized_df, [
        name
        for name, has_values in zip(columns, observation.get["filled"])
        if not has_values
    ]


def _blank_repeated_fields(df: DataFrame) -> DataFrame:
    """Blank record-level fields after a record's first row so that its components stand out."""
    exact_names = (*LEADING_COLUMNS, *_NEVER_BLANKED_COLUMNS)
    preserved_columns = find_matching_columns(
        df.columns, rules.LOG_COMPONENT_PREFIXES, ARROW, exact_names
    )
    return mask_duplicates(df, preserved_columns)


def _store_missing_section(
    log: DataFrame, columns: Sequence[Column | str], max_relationships: int
) -> tuple[DataFrame, list[str]]:
    """Materialize the missing-link section and return its rows and ordered relationships.

    Materializing means the descriptions are computed only once. The rows are bucketed by the keys
    used for duplicate detection, so they are shuffled only once.
    """
    bucket_columns = ("source_file", BLOCK)
    missing_df = log.filter(is_missing_link_message(col("error_message"))).select(
        "*", position_block("row_id")
    )
    repartitioned_df = missing_df.repartition(
        get_shuffle_partitions(log.sparkSession), *bucket_columns
    )
    classified_df = classify(repartitioned_df).withColumn(
        "error_type", lit(None).cast("string")
    )
    report_df = classified_df.select(*columns, BLOCK, col("trace_id").alias("_record"))
    bucketed_df = materialize_in_buckets(report_df, *bucket_columns)
    flagged_df = flag_duplicates(bucketed_df, "source_file", "_record", "row_id").drop(
        "_record"
    )
    relationships = collect_ordered_keys(
        bucketed_df, "wording", "row_id", max_relationships
    )
    return _blank_repeated_fields(flagged_df), relationships


def write_sections(
    log: DataFrame,
    columns: Sequence[Column | str],
    folder: str,
    max_relationships: int,
    made_from: Callable[[list[str]], list[str]] = list,
) -> DataFrame:
    """Write each section and the unclassified rows to a subfolder, and return the report rows.

    `columns` projects a classified log row to a report row. `made_from` maps log columns to the
    report columns derived from them; those derived from empty log columns are omitted from the
    files. Unclassified rows that are entirely empty are dropped.
    """
    spark = log.sparkSession
    (other_sections_df, empty_columns), (missing_df, relationships) = run_concurrently(
        spark,
        partial(_store_other_sections, log),
        partial(_store_missing_section, log, columns, max_relationships),
    )
    unflagged_df = other_sections_df.select(*columns, lit(False).alias(IS_DUPLICATE))
    duplicates_df = _blank_repeated_fields(
        unflagged_df.filter(col("section") != rules.UNCLASSIFIED)
    )

    def write_section(section: str) -> None:
        if section == rules.MISSING:
            sorted_df = missing_df.sortWithinPartitions("row_id")
            section_df = pivot_map_column(
                sorted_df.drop("error_type"), "wording", relationships
            )
        else:
            section_df = duplicates_df.filter(col("section") == section).drop("wording")
        output_df = section_df.drop("section", *made_from(empty_columns))
        write_csv(output_df, f"{folder}/{rules.SECTION_REPORTS[section]}")

    def write_unclassified() -> None:
        unclassified_df = other_sections_df.filter(col("section") == rules.UNCLASSIFIED)
        raw_df = drop_empty_rows(
            unclassified_df.select(*map(quoted, log.columns)), get_data_columns(log)
        )
        write_csv(raw_df, f"{folder}/{rules.UNCLASSIFIED_REPORT}")

    run_concurrently(
        spark,
        write_unclassified,
        *(partial(write_section, section) for section in rules.SECTION_REPORTS),
    )
    return missing_df.union(duplicates_df)


def unpivot_relationships(df: DataFrame) -> DataFrame:
    """Unpivot report rows to long format, with one row per relationship.

    Rows without links are kept, with '' for `relationship` and `wording`.
    """
    exploded_df = df.select(
        "*", explode_outer("wording").alias("relationship", "_text")
    )
    text_columns = {
        "relationship": coalesce_empty("relationship"),
        "wording": coalesce_empty("_text"),
    }
    return exploded_df.withColumns(text_columns).drop("_text")
