"""Load checks report damaged marts; staging profiles count repeats, NULLs and blanks."""

import pytest
from pyspark.sql import functions as F

from review_mart.operators import quality
from review_mart.plans.refresh import mart_full_refresh
from review_mart.sources.mart_store import read_mart
from tests.conftest import build_staging, staging_frame
from tests.fixtures import LOAD_DATE, golden_tables


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("quality-mart"))
    mart_full_refresh(spark, build_staging(spark, golden_tables()), root, LOAD_DATE)
    return read_mart(spark, root)


def as_dict(df, value_col):
    return {r[0]: r[value_col] for r in df.collect()}


def test_damaged_keys_are_reported(mart):
    client = mart.d_client
    damaged = client.unionByName(client.where("client_key = 1")).unionByName(
        client.where("client_key = 2").withColumn("client_key", F.lit(None).cast("long"))
    )
    checked = quality.primary_key_check(mart.replace(d_client=damaged)).collect()
    by_table = {r["table_name"]: (r["nb_cles_nulles"], r["nb_cles_repetees"]) for r in checked}
    assert by_table["D_CLIENT"] == (1, 1)
    assert all(v == (0, 0) for k, v in by_table.items() if k != "D_CLIENT")
    assert [r["table_name"] for r in checked] == ["D_CLIENT", "D_PRODUIT", "D_VENDEUR", "D_COMMANDE", "D_TEMPS", "F_AVIS"]


def test_orphan_fact_keys_are_reported(mart):
    fact = mart.f_avis.withColumn(
        "vendeur_key", F.when(F.col("review_id") == "r1", F.lit(99)).otherwise(F.col("vendeur_key"))
    ).withColumn("time_key", F.when(F.col("review_id") == "r2", F.lit(None)).otherwise(F.col("time_key")))
    orphans = as_dict(quality.foreign_key_check(mart.replace(f_avis=fact)), "nb_orphelins")
    assert orphans == {"time_key": 0, "client_key": 0, "produit_key": 0, "vendeur_key": 3, "commande_key": 0}


def test_too_long_values_are_reported(mart):
    sellers = mart.d_vendeur.withColumn(
        "seller_state", F.when(F.col("seller_id") == "s1", F.lit("ABCDEFGHIJK")).otherwise(F.lit("ABCDEFGHIJ" + "   "))
    )
    lengths = quality.length_check(mart.replace(d_vendeur=sellers)).collect()
    bad = {(r["table_name"], r["column_name"]): r["nb_trop_longs"] for r in lengths if r["nb_trop_longs"]}
    assert bad == {("D_VENDEUR", "seller_state"): 1}
    assert len(lengths) == 13


def test_staging_profiles(spark):
    # Made-up customer rows: one exact copy, one id with two different records.
    customers = staging_frame(
        spark,
        "stg_customers",
        [("c1", "u1", None, "A", "SP"), ("c1", "u1", None, "A", "SP"), ("c1", "u1", None, "B", "SP"), ("c2", "u2", None, "  ", None)],
    )
    report = quality.staging_duplicate_report({"stg_customers": customers}).first()
    assert (report["nb_lignes"], report["nb_distinct"], report["nb_ids"], report["nb_ids_conflicting"]) == (4, 3, 2, 1)
    profile = {r["column_name"]: (r["nb_lignes"], r["nb_null"], r["nb_blank"]) for r in quality.staging_null_profile({"stg_customers": customers}).collect()}
    assert profile["customer_city"] == (4, 0, 1)
    assert profile["customer_state"] == (4, 1, 0)
    assert profile["customer_zip_code_prefix"] == (4, 4, 0)
