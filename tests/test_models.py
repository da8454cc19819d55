"""Test the ML models on held-out data and with insufficient training data."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from lotledger.plans.errors.forecast import backtest_last_week
from lotledger.plans.errors.segments import segment_manufacturers
from lotledger.plans.registry.outlook_model import (
    score_absent_products,
    train_outlook_model,
)
from lotledger.sources.tables import read_table
from tests import samples
from tests.helpers import to_multiset, run_duckdb_query, collect_tuples

RUN_DATE = date(2024, 1, 31)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def read_metrics(model_dir) -> dict:
    (path,) = model_dir.glob("*/metrics.json")
    return json.loads(path.read_text())


def test_registration_scores_rank_held_out_products(spark, large_dir, tmp_path):
    master_df, pages_df = (
        read_table(spark, large_dir, name)
        for name in ("product_master", "registry_pages")
    )
    scored_pdf = train_outlook_model(master_df, pages_df, tmp_path).toPandas()
    registry_pdf = run_duckdb_query(large_dir, "read_registry_snapshots").to_pandas()
    snapshots = registry_pdf.groupby("snapshot_date").reference_produit.agg(set)
    keys = {key for (key,) in collect_tuples(master_df.select("ref_produits"))}
    assert sorted(scored_pdf.ref_produits) == sorted(keys - snapshots.iloc[0])
    assert (
        scored_pdf.registered == scored_pdf.ref_produits.isin(snapshots.iloc[-1])
    ).all()
    assert scored_pdf.score.between(0, 1).all()

    test_pdf = scored_pdf[scored_pdf.split == "test"]
    positive_scores, negative_scores = (
        test_pdf.score[test_pdf.registered == label] for label in (True, False)
    )
    auc = (
        np.sign(
            np.subtract.outer(positive_scores.values, negative_scores.values)
        ).mean()
        + 1
    ) / 2
    assert len(test_pdf) >= 1000 and auc >= 0.62
    assert read_metrics(tmp_path)["test_area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert score_absent_products(master_df, pages_df, tmp_path).count() == len(
        keys - snapshots.iloc[-1]
    )


@pytest.mark.parametrize("pages", [[], [{"body": samples.make_page_body("999")}]])
def test_registration_scores_without_a_second_snapshot(spark, tmp_path, pages):
    master_df = samples.master(spark, [{"nom_fournisseur": None}])
    scored_df = train_outlook_model(
        master_df, samples.registry_pages(spark, pages), tmp_path
    )
    assert collect_tuples(scored_df.select("registered", "score")) == [(False, 0.5)]


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, large_dir):
    result_pdf = backtest_last_week(
        read_table(spark, large_dir, "error_log"), RUN_DATE
    ).toPandas()
    daily_rows = run_duckdb_query(large_dir, "kpi_spikes").to_pylist()
    daily_counts = {
        (row["manufacturer"], (RUN_DATE - row["error_date"]).days): row["records"]
        for row in daily_rows
    }
    active_manufacturers = {
        name for name, days_ago in daily_counts if 7 <= days_ago < 63
    }
    assert to_multiset(
        (
            row.manufacturer,
            (RUN_DATE - row.forecast_date).days,
            row.actual,
            row.baseline,
        )
        for row in result_pdf.itertuples()
    ) == to_multiset(
        (
            name,
            days_ago,
            daily_counts.get((name, days_ago), 0),
            daily_counts.get((name, days_ago + 7), 0),
        )
        for name in active_manufacturers
        for days_ago in range(7)
    )
    predictions = (result_pdf.forecast, result_pdf.baseline, 0)
    forecast_sse, *baseline_sses = (
        ((result_pdf.actual - prediction) ** 2).sum() for prediction in predictions
    )
    assert (result_pdf.forecast >= 0).all() and forecast_sse < min(baseline_sses)


def test_forecast_has_no_leakage_from_holdout_week(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "error_log")
    full_log_forecast, history_only_forecast = (
        to_multiset(backtest_last_week(df, RUN_DATE).drop("actual"))
        for df in (log_df, log_df.where("created_at < '2024-01-25'"))
    )
    assert full_log_forecast == history_only_forecast


def test_segments_are_compact_and_stable(spark, odd_dir):
    result_pdf = segment_manufacturers(
        read_table(spark, odd_dir, "error_log")
    ).toPandas()
    result_pdf = result_pdf.set_index("manufacturer").sort_index()
    log_pdf = (
        run_duckdb_query(odd_dir, "classified_log")
        .to_pandas()
        .dropna(subset="error_message")
    )
    counts = pd.crosstab(log_pdf.manufacturer, log_pdf.data_quality_type)
    counts = counts[counts.sum(axis=1) >= 20]
    assert result_pdf.error_rows.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(result_pdf.error_rows, axis=0)
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert set(result_pdf.segment) == {0, 1, 2, 3}
    assert result_pdf.distance.values == pytest.approx(
        distances[range(len(result_pdf)), result_pdf.segment]
    )
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(("rows", "expected"), [(19, []), (20, [("Acme", 20, 0, 0.0)])])
def test_segments_with_zero_or_one_eligible_manufacturer(spark, rows, expected):
    log_df = samples.error_log(spark, [{"error_message": "Invalid date"}] * rows)
    assert collect_tuples(segment_manufacturers(log_df)) == expected
