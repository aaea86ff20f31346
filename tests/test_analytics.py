"""Regression against a direct computation, sketch accuracy, held-out model quality."""

import datetime as dt

import numpy as np
import pytest

from review_mart.operators import analytics, reports
from review_mart.operators.model import negative_review_model
from review_mart.plans.refresh import mart_full_refresh
from review_mart.sources.mart_store import read_mart
from review_mart.sources.staging import read_staging


@pytest.fixture(scope="module")
def mart(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("analytics-mart"))
    mart_full_refresh(spark, read_staging(spark, str(data_dir / "sf0.01")), root, dt.date(2018, 10, 20))
    return read_mart(spark, root)


def test_regression_matches_numpy(mart):
    rows = mart.f_avis.where("review_score is not null and delivery_delay_days is not null").select(
        "delivery_delay_days", "review_score"
    ).collect()
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    got = analytics.delay_score_regression(mart.f_avis).first()
    assert got["n"] == len(rows)
    assert got["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert got["r2"] == pytest.approx(r2, rel=1e-9)


def test_regression_without_variation_is_null(spark):
    fact = spark.createDataFrame([(3, 2), (4, 2), (None, 5)], "review_score int, delivery_delay_days int")
    got = analytics.delay_score_regression(fact).first()
    assert (got["n"], got["slope"], got["intercept"], got["r2"]) == (2, None, None, None)


def test_approximate_counts_are_close(mart):
    exact = {r[0]: r[2] for r in reports.category_rollup(mart).collect()}
    approx = {r[0]: r for r in analytics.approx_satisfaction_by_category(mart).collect()}
    exact_means = {r[0]: r[1] for r in reports.category_rollup(mart).collect()}
    assert set(approx) == set(exact) - {"TOTAL_GENERAL"}
    misses = sum(abs(r[2] - exact[c]) > 0.05 * exact[c] for c, r in approx.items())
    assert misses <= max(1, len(approx) // 20)
    assert all(r[1] == exact_means[c] for c, r in approx.items())
    g = analytics.approx_global_kpis(mart.f_avis).first()
    e = reports.global_kpis(mart.f_avis).first()
    assert abs(g["nb_avis_distincts"] - e["nb_avis_distincts"]) <= 0.02 * e["nb_avis_distincts"]
    assert tuple(g)[2:] == tuple(e)[2:] and g[0] == e[0]


def test_model_beats_chance_on_held_out_reviews(mart):
    result = negative_review_model(mart).first()
    assert result["n_train"] > result["n_test"] > 0
    assert result["auc"] > 0.6
