"""The whole load and every report on the hand-sized fixture."""

import datetime as dt

import pytest

from review_mart.operators import dimensions as dims
from review_mart.operators import fact as fact_ops
from review_mart.operators import quality, reports
from review_mart.plans.refresh import mart_full_refresh
from review_mart.sources.mart_store import read_mart
from tests.conftest import build_staging
from tests.fixtures import LOAD_DATE, golden_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    st = build_staging(spark, golden_tables())
    root = str(tmp_path_factory.mktemp("golden-mart"))
    counts = mart_full_refresh(spark, st, root, LOAD_DATE)
    return st, read_mart(spark, root), counts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts(golden):
    _, mart, counts = golden
    expected = [("D_CLIENT", 4), ("D_PRODUIT", 3), ("D_VENDEUR", 2), ("D_COMMANDE", 6), ("D_TEMPS", 4), ("F_AVIS", 7)]
    assert sorted(rows(counts)) == sorted(expected)
    assert sorted(rows(quality.mart_row_counts(mart))) == sorted(expected)


def test_date_dimension(golden):
    _, mart, _ = golden
    got = rows(mart.d_temps.orderBy("date").drop("time_key"))
    assert got == [
        (dt.date(2017, 12, 30), 2017, 4, 12, 30, 6),
        (dt.date(2018, 1, 7), 2018, 1, 1, 7, 0),
        (dt.date(2018, 4, 2), 2018, 2, 4, 2, 1),
        (dt.date(2018, 5, 1), 2018, 2, 5, 1, 2),
    ]
    assert [r[0] for r in rows(mart.d_temps.orderBy("date").select("time_key"))] == [1, 2, 3, 4]


def test_customer_and_seller_cleaning(golden):
    _, mart, _ = golden
    cities = sorted(rows(mart.d_client.select("customer_id", "customer_city")), key=lambda r: r[0])
    assert cities == [("c1", "sao paulo"), ("c2", "campinas"), ("c3", "niterói"), ("c4", None)]
    assert sorted(rows(mart.d_vendeur.select("seller_id", "seller_city"))) == [("s1", "curitiba"), ("s2", "santos")]
    assert rows(mart.d_client.where("is_current and date_fin is null and date_debut = '2024-01-01'").selectExpr("count(*)")) == [(4,)]


def test_product_categories(golden):
    _, mart, _ = golden
    got = sorted(rows(mart.d_produit.select("product_id", "product_category_name", "product_category_name_english")))
    assert got == [("p1", "brinquedos", "toys"), ("p2", "pc_gamer", "pc_gamer"), ("p3", "Unknown", "Unknown")]


def test_measures(golden):
    st, _, _ = golden
    got = sorted(
        rows(
            fact_ops.review_measure_rows(st).select(
                "review_id",
                "product_id",
                "review_score",
                "days_to_review",
                "comment_length",
                "delivery_delay_days",
                "has_comment",
                "is_positive_review",
                "is_negative_review",
            )
        ),
        key=lambda r: (r[0], r[1]),
    )
    assert got == [
        ("r1", "p1", 5, 9, 5, -5, 1, 1, 0),
        ("r1", "p1", 5, 9, 5, -5, 1, 1, 0),
        ("r1", "p2", 5, 9, 5, -5, 1, 1, 0),
        ("r2", "p1", 4, 14, 3, 0, 0, 1, 0),
        ("r3", "p3", 1, 22, 7, 3, 1, 0, 1),
        ("r4", "p3", 2, 23, 0, 3, 0, 0, 1),
        ("r5", "p2", 3, 18, 0, None, 0, 0, 0),
        # Joined rows keep an order without a purchase time; only the date
        # lookup of the fact drops it.
        ("r7", "p1", 5, None, 0, None, 0, 1, 0),
    ]


def test_fact_keys_are_dense_and_resolve(golden):
    _, mart, _ = golden
    assert sorted(r[0] for r in rows(mart.f_avis.select("avis_key"))) == list(range(1, 8))
    assert all(n == 0 for _, n in rows(quality.foreign_key_check(mart)))
    assert all(a == 0 and b == 0 for _, a, b in rows(quality.primary_key_check(mart)))
    assert all(r[3] == 0 for r in rows(quality.length_check(mart)))


def test_global_and_score_reports(golden):
    _, mart, _ = golden
    assert rows(reports.global_kpis(mart.f_avis)) == [(7, 5, 3.57, 57.14, 28.57, -1.5)]
    assert rows(quality.fact_summary(mart.f_avis)) == [(7, 5, 3.57)]
    assert rows(reports.score_distribution(mart.f_avis)) == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 3, 1)]
    assert rows(quality.score_histogram(mart.f_avis)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 3)]


def test_time_reports(golden):
    _, mart, _ = golden
    assert rows(reports.satisfaction_by_month(mart)) == [(2017, 12, 3.0, 1), (2018, 1, 4.75, 2), (2018, 4, 1.5, 2)]
    assert rows(reports.time_drilldown(mart)) == [(2017, 4, 12, 3.0, 1), (2018, 1, 1, 4.75, 2), (2018, 2, 4, 1.5, 2)]


def test_category_reports(golden):
    _, mart, _ = golden
    assert rows(reports.satisfaction_by_category(mart, min_reviews=1)) == [
        ("Unknown", 1.5, 2),
        ("pc_gamer", 4.0, 2),
        ("toys", 4.67, 2),
    ]
    assert rows(reports.satisfaction_by_category(mart)) == []
    assert rows(reports.category_rollup(mart)) == [
        ("TOTAL_GENERAL", 3.57, 5),
        ("Unknown", 1.5, 2),
        ("pc_gamer", 4.0, 2),
        ("toys", 4.67, 2),
    ]


def test_region_delivery_comment_reports(golden):
    _, mart, _ = golden
    assert rows(reports.satisfaction_by_region(mart)) == [("RJ", 1.5, 2), ("MG", 3.0, 1), ("SP", 4.75, 2)]
    assert rows(reports.satisfaction_by_delivery(mart)) == [
        ("Livraison en retard", 1.5, 2),
        ("Date livraison inconnue", 3.0, 1),
        ("Livraison à temps", 4.0, 1),
        ("Livraison en avance", 5.0, 1),
    ]
    assert rows(reports.satisfaction_by_comment(mart)) == [
        ("Sans commentaire", 3.0, 3, 1.0),
        ("Avec commentaire", 4.0, 2, 5.5),
    ]


def test_dice_and_sellers(golden):
    _, mart, _ = golden
    assert rows(reports.dice(mart, min_reviews=1)) == [
        (2018, "RJ", "Unknown", 1.5, 2),
        (2018, "SP", "toys", 4.67, 2),
        (2018, "SP", "pc_gamer", 5.0, 1),
    ]
    assert rows(reports.dice(mart)) == []
    assert rows(reports.lowest_rated_sellers(mart, min_reviews=1)) == [
        ("s2", "santos", "SP", 2.67, 3),
        ("s1", "curitiba", "PR", 4.25, 3),
    ]


def test_dimension_builders_alone(spark):
    st = build_staging(spark, golden_tables())
    assert dims.dim_order(st.stg_orders).count() == 6
    assert dims.dim_date(st.stg_orders).count() == 4
    assert fact_ops.review_items(st).count() == 8
