"""Score shifts, factors of the score and spans of months against direct computation."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from review_mart.operators.reports import with_dimensions
from review_mart.operators.score_factors import satisfaction_factors
from review_mart.operators.score_shifts import periods
from review_mart.plans import jobs, period_summaries
from review_mart.plans.refresh import mart_full_refresh, review_fact_append
from review_mart.sources.mart_store import read_mart


def plain_periods(days):
    """All ways to cut, by (cost, periods, starts)."""
    scores = [x for day in days for x in day]
    price = 3 * np.var(scores) * np.log(len(scores))
    options = []
    for k in range(len(days)):
        for inner in combinations(range(1, len(days)), k):
            edges = [0, *inner, len(days)]
            parts = [[x for day in days[a:b] for x in day] for a, b in zip(edges, edges[1:])]
            options.append((round(sum(np.var(p) * len(p) + price for p in parts), 7), len(parts), edges[:-1]))
    return min(options)[2]


def test_scores_are_cut_at_the_least_cost():
    draw = np.random.default_rng(8)
    cut = 0
    for _ in range(150):
        days = [draw.integers(1, 6, draw.integers(1, 4)).tolist() for _ in range(draw.integers(1, 9))]
        if draw.random() < 0.6:
            days = [[5 if k < len(days) // 2 else 1 for _ in day] for k, day in enumerate(days)]
        found = periods(*(np.array([f(day) for day in days]) for f in (len, sum, lambda day: sum(x * x for x in day))))
        assert found == plain_periods(days), days
        cut += len(found) > 1
    assert cut > 30
    assert periods(np.array([1, 1, 1]), np.array([5, 5, 5]), np.array([25, 25, 25])) == [0]


def test_shifts_cover_every_review_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = jobs.seller_score_shifts(spark, folder).collect()
    mart = jobs.stored_mart(spark, folder)
    reviews = mart.f_avis.where("review_score is not null").join(mart.d_vendeur, "vendeur_key").select("seller_id", "review_id", "order_id").distinct()
    expected = {r.seller_id: r["count"] for r in reviews.groupBy("seller_id").count().where("count >= 10").collect()}
    found = {}
    for before, r in zip([None, *rows], rows):
        found[r.seller_id] = found.get(r.seller_id, 0) + r.nombre_avis
        assert r.date_debut <= r.date_fin and (before is None or before.seller_id != r.seller_id or before.date_fin < r.date_debut)
    assert found == expected and len(expected) > 5


def test_factors_equal_a_direct_solution(spark, data_dir):
    mart = jobs.stored_mart(spark, str(data_dir / "odd"))
    result = {(r.facteur, r.niveau): r for r in satisfaction_factors(mart).collect()}
    rows = with_dimensions(mart, client=["customer_state"], produit=["product_category_name_english"], vendeur=["seller_id"], fact_columns=["review_score", "delivery_delay_days"])
    rows = rows.where("review_score is not null").collect()
    late = {None: "Date livraison inconnue", 1: "Livraison en retard", 0: "Livraison à temps", -1: "Livraison en avance"}
    keys = [
        (("vendeur", r.seller_id), ("categorie", r.product_category_name_english), ("region", r.customer_state), ("livraison", late[r.delivery_delay_days if r.delivery_delay_days is None else int(np.sign(r.delivery_delay_days))]))
        for r in rows
    ]
    names = sorted(set(sum(keys, ())), key=str)
    place = {name: k for k, name in enumerate(names)}
    z, y = np.zeros((len(rows), len(names))), np.array([r.review_score for r in rows], float)
    for row, four in zip(z, keys, strict=True):
        row[[place[k] for k in four]] = 1
    n = z.sum(0)
    zero = np.array([[c * (f == of) for (f, _), c in zip(names, n, strict=True)] for of in ("vendeur", "categorie", "region", "livraison")])
    left = np.block([[z.T @ z + 10 * np.eye(len(names)), zero.T], [zero, np.zeros((4, 4))]])
    effect = np.linalg.solve(left, np.concatenate([z.T @ (y - y.mean()), np.zeros(4)]))
    assert set(result) == set(names)
    for k, name in enumerate(names):
        assert result[name].nb_lignes == n[k] and result[name].note_moyenne == pytest.approx(y @ z[:, k] / n[k])
        assert result[name].note_ajustee == pytest.approx(y.mean() + effect[k], abs=1e-6)


def test_spans_from_summaries_loaded_in_batches(spark, data_dir, tmp_path):
    st = jobs.staging(spark, str(data_dir / "sf0.001"))
    late = F.col("review_creation_date") >= F.lit("2018-05-01").cast("timestamp_ntz")
    root = str(tmp_path / "mart")
    mart_full_refresh(spark, st.with_reviews(st.stg_reviews.where(~late)), root, dt.date(2018, 10, 20))
    first = period_summaries.extend_summaries(spark, root).agg(F.sum("nb_lignes")).first()[0]
    review_fact_append(spark, st, root, st.stg_reviews.where(late), "late")
    spans = period_summaries.satisfaction_for_any_period(period_summaries.extend_summaries(spark, root)).collect()
    mart = read_mart(spark, root)
    rows = mart.f_avis.join(mart.d_temps, "time_key").select(F.trunc("date", "month").alias("month"), "review_id", "review_score").collect()
    months = sorted({r.month for r in rows})
    assert first < len(rows) and [(s.mois_debut, s.mois_fin) for s in spans] == [(a, b) for a in months for b in months if a <= b]
    for s in spans:
        inside = [r for r in rows if s.mois_debut <= r.month <= s.mois_fin]
        scores = [r.review_score for r in inside if r.review_score is not None]
        assert s.nb_lignes == len(inside) and s.note_moyenne == (int(200 * sum(scores) + len(scores)) // (2 * len(scores)) / 100 if scores else None)
        assert s.nombre_avis == pytest.approx(len({r.review_id for r in inside}), rel=0.03)
    log = spark.read.parquet(f"{root}/_period_summaries").count()
    period_summaries.extend_summaries(spark, root)
    assert spark.read.parquet(f"{root}/_period_summaries").count() == log == 2
