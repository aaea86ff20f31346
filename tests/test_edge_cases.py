"""One change to the hand-sized fixture per test, with the expected effect."""

import pytest

from review_mart.operators import dimensions as dims
from review_mart.operators import reports
from review_mart.operators.fact import fact_reviews, unkeyed_fact
from review_mart.plans.refresh import build_snapshot, mart_full_refresh
from review_mart.sources.mart_store import Mart, read_mart
from tests.conftest import build_staging
from tests.fixtures import CUSTOMERS, LOAD_DATE, PRODUCTS, REVIEWS, TRANSLATION, golden_tables


def load(spark, tmp_path, **changes):
    st = build_staging(spark, golden_tables(**changes))
    root = str(tmp_path / "mart")
    mart_full_refresh(spark, st, root, LOAD_DATE)
    return read_mart(spark, root)


def test_repeated_customer_row_multiplies_facts(spark, tmp_path):
    mart = load(spark, tmp_path, stg_customers=CUSTOMERS + [CUSTOMERS[0]])
    assert mart.d_client.count() == 4
    assert mart.f_avis.count() == 10


def test_conflicting_customer_record(spark, tmp_path):
    mart = load(spark, tmp_path, stg_customers=CUSTOMERS + [("c1", "u1", None, "Santos", "SP")])
    assert mart.d_client.count() == 5
    assert mart.f_avis.count() == 16
    listed = reports.multi_version_customer(mart.d_client).collect()
    assert [r["customer_id"] for r in listed] == ["c1", "c1"]
    assert [r["client_key"] for r in listed] == sorted(r["client_key"] for r in listed)


def test_null_score(spark, tmp_path):
    changed = [r if r[0] != "r5" else (r[0], r[1], None) + r[3:] for r in REVIEWS]
    mart = load(spark, tmp_path, stg_reviews=changed)
    kpis = reports.global_kpis(mart.f_avis).first()
    assert kpis["note_moyenne"] == 3.67
    assert (kpis["taux_avis_positifs"], kpis["taux_avis_negatifs"]) == (57.14, 28.57)
    dist = reports.score_distribution(mart.f_avis).collect()
    assert dist[-1]["review_score"] is None
    flags = mart.f_avis.where("review_score is null").select("is_positive_review", "is_negative_review").first()
    assert tuple(flags) == (0, 0)


def test_tab_comment_counts_as_comment(spark, tmp_path):
    changed = [r if r[0] != "r2" else r[:4] + ("\t",) + r[5:] for r in REVIEWS]
    mart = load(spark, tmp_path, stg_reviews=changed)
    row = mart.f_avis.where("review_id = 'r2'").select("has_comment", "comment_length").first()
    assert tuple(row) == (1, 1)


def test_renamed_review_counts_once(spark, tmp_path):
    changed = [r if r[0] != "r5" else ("r2",) + r[1:] for r in REVIEWS]
    mart = load(spark, tmp_path, stg_reviews=changed)
    kpis = reports.global_kpis(mart.f_avis).first()
    assert (kpis["nb_lignes_faits"], kpis["nb_avis_distincts"]) == (7, 4)


def test_no_reviews(spark, tmp_path):
    mart = load(spark, tmp_path, stg_reviews=[])
    assert [tuple(r) for r in reports.global_kpis(mart.f_avis).collect()] == [(0, 0, None, None, None, None)]
    assert [tuple(r) for r in reports.category_rollup(mart).collect()] == [("TOTAL_GENERAL", None, 0)]
    total = [tuple(r) for r in reports.time_rollup(mart).collect()]
    assert total == [("total", None, None, None, None, 0)]


def test_second_translation_does_not_multiply_products(spark):
    st = build_staging(spark, golden_tables(stg_category_translation=TRANSLATION + [("brinquedos", "games"), ("brinquedos", "toys")]))
    products = dims.dim_product_final(st.stg_products, st.stg_category_translation)
    assert products.count() == 3


def test_empty_category_is_kept(spark):
    st = build_staging(spark, golden_tables(stg_products=PRODUCTS + [("p4", "", None, 1, 1, 1, 1)]))
    products = dims.dim_product_final(st.stg_products, st.stg_category_translation)
    assert products.where("product_id = 'p4'").select("product_category_name_english").first()[0] == ""


def test_fallback_is_idempotent(spark):
    st = build_staging(spark, golden_tables())
    once = dims.category_fallback(dims.category_translate(dims.dim_product(st.stg_products), st.stg_category_translation))
    twice = dims.category_fallback(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def unnumbered(fact):
    """Fact rows without ``avis_key``, whose order is open; the keys must run from 1."""
    assert sorted(r[0] for r in fact.select("avis_key").collect()) == list(range(1, fact.count() + 1))
    return sorted(map(tuple, fact.drop("avis_key").collect()), key=repr)


def test_refresh_twice_gives_same_tables(spark, tmp_path):
    st = build_staging(spark, golden_tables())
    root = str(tmp_path / "mart")
    mart_full_refresh(spark, st, root, LOAD_DATE)

    def rows():
        mart = read_mart(spark, root)
        return unnumbered(mart.f_avis), *(sorted(map(tuple, mart.table(n).collect())) for n in Mart.__dataclass_fields__ if n != "f_avis")

    first = rows()
    mart_full_refresh(spark, st, root, LOAD_DATE)
    assert rows() == first


def test_too_long_value_is_not_published(spark, tmp_path):
    from review_mart.plans.refresh import LoadRejected

    good = build_staging(spark, golden_tables())
    root = str(tmp_path / "mart")
    mart_full_refresh(spark, good, root, LOAD_DATE)
    bad = build_staging(spark, golden_tables(stg_sellers=[("s1", None, " Curitiba", "PR"), ("s2", None, "x" * 101, "SP")]))
    with pytest.raises(LoadRejected):
        mart_full_refresh(spark, bad, root, LOAD_DATE)
    # Readers still see the previous, complete mart.
    assert read_mart(spark, root).d_vendeur.where("seller_id = 's2'").first()["seller_city"] == "santos"


def test_trailing_spaces_are_not_too_long(spark, tmp_path):
    st = build_staging(spark, golden_tables(stg_sellers=[("s1", None, " Curitiba", "PR"), ("s2", None, "santos", "SP" + " " * 20)]))
    mart = load(spark, tmp_path, stg_sellers=[("s1", None, " Curitiba", "PR"), ("s2", None, "santos", "SP" + " " * 20)])
    assert mart.d_vendeur.count() == 2
    assert st is not None


def test_fact_key_numbering_ignores_partitioning(spark, tmp_path):
    st = build_staging(spark, golden_tables())
    sid, paths = build_snapshot(spark, st, str(tmp_path / "m"), LOAD_DATE)
    dims_only = Mart(**{n: spark.read.parquet(p) for n, p in paths.items() if n != "f_avis"})
    base = unnumbered(fact_reviews(st, dims_only))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = unnumbered(fact_reviews(st, dims_only))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == one
    assert unkeyed_fact(st, dims_only).count() == 7


def test_refresh_releases_its_intermediate_tables(spark, tmp_path):
    from pathlib import Path

    from review_mart.session import checkpoint_root

    scratch = Path(checkpoint_root(spark).replace("file:", "")) / "review_mart"
    before = set(scratch.glob("*")) if scratch.exists() else set()
    load(spark, tmp_path)
    made = [p for p in scratch.glob("*") if p not in before and p.name.split("-")[0] in {"f_avis", "d_client", "d_produit", "d_vendeur", "d_commande", "d_temps"}]
    assert len(made) == 6
    for folder in made:
        assert spark.read.parquet(str(folder)).count() == 0
