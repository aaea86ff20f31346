"""Laws that tie the reports together, and the row order each report promises (sf0.01)."""

import datetime as dt

import pytest

from review_mart.operators import quality, reports
from review_mart.plans.refresh import mart_full_refresh
from review_mart.sources.mart_store import read_mart
from review_mart.sources.staging import read_staging


@pytest.fixture(scope="module")
def mart(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("property-mart"))
    mart_full_refresh(spark, read_staging(spark, str(data_dir / "sf0.01")), root, dt.date(2018, 10, 20))
    return read_mart(spark, root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def nulls_last(value):
    return (value is None, value if value is not None else 0)


def test_counts_add_up(mart):
    n = mart.f_avis.count()
    assert sum(r[1] for r in rows(reports.score_distribution(mart.f_avis))) == n
    assert sum(r[1] for r in rows(quality.score_histogram(mart.f_avis))) == n
    assert sum(r[1] for r in rows(reports.days_to_review_histogram(mart.f_avis))) == n
    assert mart.f_avis.agg({"review_count": "sum"}).first()[0] == n


def test_totals_equal_global_figures(mart):
    kpis = reports.global_kpis(mart.f_avis).first()
    total = [r for r in rows(reports.category_rollup(mart)) if r[0] == "TOTAL_GENERAL"][0]
    assert (total[1], total[2]) == (kpis["note_moyenne"], kpis["nb_avis_distincts"])
    grand = [r for r in rows(reports.time_rollup(mart)) if r[0] == "total"][0]
    assert (grand[4], grand[5]) == (kpis["note_moyenne"], kpis["nb_avis_distincts"])
    cube_total = [r for r in rows(reports.region_category_cube(mart)) if r[2] and r[3]][0]
    assert (cube_total[4], cube_total[5]) == (kpis["note_moyenne"], kpis["nb_avis_distincts"])
    assert rows(quality.fact_summary(mart.f_avis))[0] == tuple(kpis)[:3]


def test_drilldown_equals_monthly_plus_quarter(mart):
    drill = [(y, m, note, n) for y, _, m, note, n in rows(reports.time_drilldown(mart))]
    assert drill == rows(reports.satisfaction_by_month(mart))


def test_reports_are_sorted_as_promised(mart):
    by_mean = [
        reports.satisfaction_by_category(mart),
        reports.satisfaction_by_region(mart),
        reports.satisfaction_by_delivery(mart),
        reports.satisfaction_by_comment(mart),
        reports.dice(mart),
        reports.lowest_rated_sellers(mart),
    ]
    for df in by_mean:
        cols = df.columns
        i = cols.index("note_moyenne")
        group = [c for c in cols if c not in ("note_moyenne", "nombre_avis", "longueur_moyenne_commentaire")]
        got = rows(df)
        key = lambda r: (nulls_last(r[i]), *[nulls_last(r[cols.index(g)]) for g in group])
        assert got == sorted(got, key=key), cols
    months = rows(reports.satisfaction_by_month(mart))
    assert months == sorted(months, key=lambda r: (r[0], r[1]))
    labels = [r[0] for r in rows(reports.category_rollup(mart))]
    assert labels == sorted(labels, key=lambda s: s.encode("utf-8"))
    sellers = rows(reports.late_delivery_rate_by_seller(mart))
    rates = [r[3] for r in sellers]
    assert rates == sorted(rates, key=lambda v: (v is None, -(v or 0)))


def test_top_k_reports_respect_thresholds(mart):
    low = rows(reports.lowest_rated_sellers(mart))
    assert len(low) <= 10 and all(r[4] >= 10 for r in low)
    per_state = rows(reports.lowest_rated_sellers_by_state(mart))
    states = {}
    for state, rang, *_ in per_state:
        states.setdefault(state, []).append(rang)
    assert all(r == list(range(1, len(r) + 1)) and len(r) <= 3 for r in states.values())
