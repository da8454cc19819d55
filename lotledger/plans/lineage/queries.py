"""Named queries over the brewery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.errors.sections import unpivot_relationships
from lotledger.plans.lineage import gap_analysis
from lotledger.plans.lineage.gap_report import rewrite_links, run_lineage_gap_report
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path


def _read_brewery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "brewery_log")


def lineage_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the French lineage report and return one row per log row and relationship."""
    report_df = run_lineage_gap_report(
        _read_brewery_log(spark, data_dir), make_scratch_path(spark, "lineage")
    ).rows
    return unpivot_relationships(report_df).select(
        "row_id", "relationship", *report_df.columns[1:]
    )


def rewrite_link_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing link with the field names needed to look up the missing record."""
    return rewrite_links(_read_brewery_log(spark, data_dir))


def lineage_gap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's gaps by record type and missing stage to show where its lineage breaks."""
    return gap_analysis.count_gaps(_read_brewery_log(spark, data_dir))


def lineage_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced flow, delivery and lot numbers that are likely typos of declared ones."""
    return gap_analysis.suggest_repairs(_read_brewery_log(spark, data_dir))


def lineage_gap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records, through to packed beer, that an upstream gap makes untraceable."""
    return gap_analysis.trace_gap_impact(_read_brewery_log(spark, data_dir))
