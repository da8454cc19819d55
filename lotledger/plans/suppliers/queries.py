"""Named queries about suppliers and the requests sent to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.suppliers import contacts, coverage, export
from lotledger.plans.suppliers.names import find_name_variants
from lotledger.plans.suppliers.templates import flatten_value_lists
from lotledger.sources.tables import read_table
from lotledger.workspace import make_scratch_path


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def _read_template_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "template_spec")


def supplier_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export absent products as CSV per supplier and category, and return all exported rows."""
    master = _read_master(spark, data_dir)
    spec = _read_template_spec(spark, data_dir)
    return export.run_request_export(
        master, spec, make_scratch_path(spark, "requests")
    ).rows


def supplier_request_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export supplier requests as workbooks with dropdowns, and return the file manifest."""
    master = _read_master(spark, data_dir)
    spec = _read_template_spec(spark, data_dir)
    return export.run_workbook_export(
        master, spec, make_scratch_path(spark, "workbooks")
    ).rows


def enum_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed values for each enum column of each template."""
    return flatten_value_lists(_read_template_spec(spark, data_dir))


def supplier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by follow-up priority, most absent products first."""
    return coverage.rank_suppliers(_read_master(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coverage by selling company and category, with subtotals and a grand total."""
    return coverage.rollup_coverage(_read_master(spark, data_dir))


def master_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-supplier completeness of the master fields used to pre-fill requests."""
    return coverage.compute_field_completeness(_read_master(spark, data_dir))


def supplier_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing list for supplier requests."""
    return contacts.build_mailing_list(_read_master(spark, data_dir))


def supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier names by shared contacts, so that each firm or agent is contacted once."""
    return contacts.cluster_by_shared_contacts(_read_master(spark, data_dir))


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of spelling variants that split one firm across report rows and exports."""
    report = read_table(spark, data_dir, "supplier_report")
    return find_name_variants(_read_master(spark, data_dir), report)
