"""Test scan and shuffle counts across all queries of a job, planned as for large inputs."""

import re
from contextlib import contextmanager

import pytest

from lotledger.named_queries import named_queries
from lotledger.operators.graphs import find_nearest_sources
from lotledger.plans.catalogue.ingest import run_catalogue_ingest
from lotledger.plans.catalogue.store import CatalogueStore
from lotledger.plans.registry.reconcile import run_reconciliation
from lotledger.rules import REPORTING_DATE
from tests import samples
from tests.helpers import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


class ExecutedPlans:
    """Descriptions of the physical operators that were executed."""

    def __init__(self):
        self.operators = []

    def add(self, description: str) -> None:
        tree, _, details = description.partition("\n\n")
        executed_ids = set(
            re.findall(r" (\(\d+\))", tree.partition("== Initial Plan ==")[0])
        )
        blocks = map(str.strip, details.split("\n\n"))
        self.operators += [
            block for block in blocks if block.partition(" ")[0] in executed_ids
        ]

    def count(self, operator: str, *substrings: str) -> int:
        matching_blocks = (
            block
            for block in self.operators
            if block.partition(" ")[2].startswith(operator)
        )
        return sum(
            all(text in block for text in substrings) for block in matching_blocks
        )


@contextmanager
def recorded(spark):
    """Capture the plans of all queries run in the block from the session's SQL status store."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent_executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [
            recent_executions.apply(index) for index in range(recent_executions.size())
        ]

    plans = ExecutedPlans()
    previous_ids = {execution.executionId() for execution in list_executions()}
    yield plans
    for execution in list_executions():
        if execution.executionId() > max(previous_ids, default=-1):
            plans.add(execution.physicalPlanDescription())


def capture_plans(spark, data_root, query_name: str) -> ExecutedPlans:
    with recorded(spark) as plans:
        named_queries()[query_name](spark, str(data_root / "sf0.001"))
    return plans


def test_triage_scans_log_three_times_and_shuffles_one_section(spark, data_root):
    plans = capture_plans(spark, data_root, "error_triage")
    assert plans.count("Scan", "error_log.parquet") == 3
    assert plans.count("Exchange", "c_item_code") == 1
    assert plans.count("Scan", "PartitionFilters", "section") == 3


def test_export_shuffles_wide_rows_once(spark, data_root):
    plans = capture_plans(spark, data_root, "supplier_request_export")
    assert (
        plans.count("Exchange", "description"),
        plans.count("Exchange", "content"),
    ) == (1, 0)


def test_upload_records_are_shuffled_only_for_write(spark, data_root):
    plans = capture_plans(spark, data_root, "triage_uploaded_files")
    assert plans.count("Exchange", "hashpartitioning(path") == 1
    assert (
        plans.count("Exchange", "error_message")
        == plans.count("Exchange", "kpi_type")
        == 0
    )


def test_stored_master_is_never_shuffled_and_records_are_exploded_once(spark, tmp_path):
    store = CatalogueStore(spark, tmp_path)
    store.master.commit(samples.master(spark, [{}] * 50), "seed")
    pages_df = samples.registry_pages(spark, [{"body": samples.make_page_body("001")}])
    with recorded(spark) as plans:
        files_df = samples.landing_files(spark, samples.make_files_for_two_merges())
        run_catalogue_ingest(files_df, store, REPORTING_DATE)
        run_reconciliation(pages_df, store, REPORTING_DATE)
    assert plans.count("Scan", "Bucketed: true", "description") == 2
    assert plans.count("Exchange", "source_file_fournisseur") == 1
    assert plans.count("Exchange", "source_file_fournisseur", "status") == 0
    assert plans.count("Generate", "posexplode(records") == len(store.base)
    assert len(store.master.read().inputFiles()) <= store.master.buckets


def test_graph_traversal_uses_bucketed_scans(spark):
    offers_df = make_df(spark, "node string, token string", [("a", "1"), ("b", "2")])
    needs_df = make_df(spark, "node string, token string", [("b", "1"), ("c", "2")])
    with recorded(spark) as plans:
        reachable_df = find_nearest_sources(
            make_df(spark, "node string", [("a",)]), offers_df, needs_df
        )
    assert reachable_df.count() == 3
    assert plans.count("Scan", "Bucketed: true") >= 6
    assert plans.count("Scan", "Bucketed: false") == 0
