"""Tests that every named query handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.named_queries import named_queries
from lotledger.plans.registry.reconcile import EmptySnapshotError
from tests.helpers import run_queries

QUERIES_REQUIRING_SNAPSHOT = {
    "reconcile_catalogue",
    "upsert_supplier_report",
    "append_catalogue_stats",
    "daily_catalogue_run",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return run_queries(spark, str(folder), named_queries())


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() - QUERIES_REQUIRING_SNAPSHOT)
)
def test_empty_input_returns_no_rows(results, name):
    assert results[name].result().num_rows == 0


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_SNAPSHOT))
def test_reconciliation_raises_on_empty_snapshot(results, name):
    with pytest.raises(EmptySnapshotError):
        results[name].result()
