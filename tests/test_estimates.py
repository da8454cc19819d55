"""Compare sketch-based estimates with exact counts, including inputs beyond sketch capacity."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from lotledger.plans.errors import estimates, queries
from lotledger.plans.registry import queries as registry_queries
from lotledger.plans.registry import trends
from tests import samples
from tests.helpers import (
    to_multiset,
    collect_dicts,
    run_duckdb_query,
    read_parquet_rows,
    collect_tuples,
)


def test_affected_record_counts_are_exact_within_sketch_capacity(spark, odd_dir):
    trace_ids_by_group = defaultdict(list)
    for row in run_duckdb_query(odd_dir, "classified_log").to_pylist():
        if None not in (row["manufacturer"], row["trace_id"], row["error_date"]):
            for period in (f"{row['error_date']:%Y-%m}", "all"):
                trace_ids_by_group[row["manufacturer"], period].append(row["trace_id"])
    expected = (
        (*group, len(ids), len(set(ids))) for group, ids in trace_ids_by_group.items()
    )
    assert to_multiset(queries.approx_affected_records(spark, odd_dir)) == to_multiset(
        expected
    )


def test_daily_sketches_have_bounded_size_and_ignore_duplicates(spark, tmp_path):
    log_df = spark.range(300_000).selectExpr(
        "'Acme' AS manufacturer",
        "string(id % 200000) AS trace_id",
        "concat('2024-01-0', 1 + id % 3) AS created_at",
    )
    results = []
    for batch_df in (log_df, log_df.repartition(3)):
        sketches_df = estimates.store_daily_sketches(batch_df, tmp_path)
        estimates_df = estimates.estimate_affected_records(sketches_df)
        results.append(estimates_df.filter("period = 'all'").first())
    assert max(len(row["sketch"]) for row in collect_dicts(sketches_df)) < 140_000
    assert [row.error_rows for row in results] == [300_000, 600_000]
    assert results[0].records == results[1].records == pytest.approx(200_000, rel=0.05)


def test_age_quantiles_have_bounded_rank_error_and_skip_invalid_values(spark):
    raw_ages = ["7", "1.5", "-1", "1,5", " 2", "3.", "1e3", "4\n", None]
    small_df = samples.error_log(
        spark, [{"hours_since_error": age} for age in raw_ages]
    )
    large_df = spark.range(1, 200_001).selectExpr(
        "'Bolt'", "string(id * 7919 % 200000)"
    )
    log_df = small_df.select("manufacturer", "hours_since_error").union(large_df)
    acme, bolt = sorted(collect_tuples(estimates.estimate_age_quantiles(log_df)))
    assert acme == ("Acme", 2, 1.5, 7.0, 7.0)
    assert bolt[1] == 200_000
    assert bolt[2:] == pytest.approx((100_000, 180_000, 198_000), abs=0.005 * 200_000)


def test_finds_frequent_lots_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    counts = {"hot": 60_000, "just-enough": 400, "too-few": 199}
    lot_expr = "CASE WHEN n < 60000 THEN 'hot' WHEN n < 60400 THEN 'just-enough'"
    lot_expr += " WHEN n < 60599 THEN 'too-few' ELSE string(n) END"
    message_expr = f"'Missing relationship trace->x (aCode: ' || {lot_expr} || ')' AS error_message"
    log_df = (
        spark.range(total)
        .selectExpr(f"id * 7919 % {total} AS n")
        .selectExpr(message_expr)
    )
    frequent_lots = collect_dicts(estimates.estimate_frequent_lots(log_df))
    assert sorted(row["lot_value"] for row in frequent_lots) == ["hot", "just-enough"]
    for row in frequent_lots:
        assert (row["entity"], row["total_mentions"]) == ("", total)
        assert row["mentions"] == pytest.approx(
            counts[row["lot_value"]], abs=0.001 * total
        )


def test_finds_frequent_lots_in_sample_log(spark, odd_dir):
    mentions = run_duckdb_query(odd_dir, "extract_missing_lots").to_pylist()
    counts = Counter(
        (row["entity"], row["lot_value"]) for row in mentions if row["lot_value"]
    )
    frequent_lots = {
        row[:2]
        for row in collect_tuples(queries.approx_frequent_missing_lots(spark, odd_dir))
    }
    assert frequent_lots >= {
        lot for lot, count in counts.items() if count >= 0.002 * counts.total()
    }
    assert min(counts[lot] for lot in frequent_lots) >= 0.001 * counts.total()


def test_registry_overlap_is_exact_within_sketch_capacity(spark, odd_dir):
    master_keys = {
        row["ref_produits"] for row in read_parquet_rows(odd_dir, "product_master")
    }
    keys_by_day = defaultdict(set)
    for row in run_duckdb_query(odd_dir, "read_registry_snapshots").to_pylist():
        keys_by_day[row["snapshot_date"]].add(row["reference_produit"])
    days = sorted(keys_by_day)
    retained_counts = [
        None,
        *(len(keys_by_day[a] & keys_by_day[b]) for a, b in zip(days, days[1:])),
    ]
    assert sorted(
        collect_tuples(registry_queries.approx_registry_overlap(spark, odd_dir))
    ) == [
        (
            day,
            len(master_keys),
            len(keys_by_day[day]),
            len(keys_by_day[day] & master_keys),
            count,
        )
        for day, count in zip(days, retained_counts)
    ]


def test_registry_overlap_is_within_tolerance_for_large_sets(spark, tmp_path):
    def make_snapshot_df(day: str, start: int, end: int):
        body_expr = (
            "to_json(struct(array(struct(id AS ReferenceProduit)) AS data)) AS body"
        )
        columns = (f"DATE '{day}' AS snapshot_date", "200 AS http_status", body_expr)
        return spark.range(start, end).selectExpr(*columns)

    pages_df = make_snapshot_df("2024-01-03", 0, 60_000).union(
        make_snapshot_df("2024-01-10", 20_000, 120_000)
    )
    master_df = spark.range(100_000).selectExpr("string(id) AS ref_produits")
    sketches_df = trends.store_snapshot_sketches(pages_df, tmp_path)
    latest_row = max(collect_tuples(trends.estimate_overlap(sketches_df, master_df)))
    assert latest_row[:2] == (date(2024, 1, 10), 100_000)
    assert latest_row[2:] == pytest.approx(
        (100_000, 80_000, 40_000), abs=0.05 * 100_000
    )
