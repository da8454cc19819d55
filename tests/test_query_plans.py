"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from lotledger.named_queries import named_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        df = (
            named_queries()[query](spark, data_dir) if isinstance(query, str) else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("classify_errors", {"row_id", "error_message"}),
        ("scan_files_by_day", {"file_name", "modified_at"}),
        ("kpi_spikes", {"trace_id", "manufacturer", "created_at"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        (
            "extract_missing_lots",
            "StringStartsWith(error_message,Missing relationship)",
        ),
        ("scan_files_by_day", "GreaterThanOrEqual(modified_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert any(
        condition in pushed_filters
        for pushed_filters in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    "name", ["read_upload_cells", "read_product_files", "feed_header_drift"]
)
def test_files_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("(?s:.++)") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["supplier_name_variants", "coverage_backfill", "lineage_repair_candidates"]
)
def test_pair_generation_uses_equi_joins(plan_of, as_if_large, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_top_ten_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_missing_lots"))
