"""Physical plans: built-in operators only, no Cartesian products, partial top-k."""

import datetime as dt

import pytest

from review_mart.operators import quality, reports
from review_mart.operators.fact import fact_key_lookup, review_items
from review_mart.plans.refresh import mart_full_refresh
from review_mart.sources.mart_store import read_mart
from review_mart.sources.staging import read_staging

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    folder = str(data_dir / "sf0.001")
    st = read_staging(spark, folder)
    root = str(tmp_path_factory.mktemp("plan-mart"))
    mart_full_refresh(spark, st, root, dt.date(2018, 10, 20))
    return st, read_mart(spark, root)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_builtin_operators_only(loaded):
    st, mart = loaded
    frames = [
        review_items(st),
        fact_key_lookup(st, mart),
        quality.foreign_key_check(mart),
        quality.fact_drop_audit(st),
        reports.category_rollup(mart),
        reports.region_category_cube(mart),
        reports.time_rollup(mart),
        reports.dice(mart),
        reports.category_rank_by_year(mart),
    ]
    for df in frames:
        text = plan(df)
        assert not any(word in text for word in FORBIDDEN), text


def test_per_state_top_k_is_limited_before_the_shuffle(loaded):
    _, mart = loaded
    text = plan(reports.lowest_rated_sellers_by_state(mart))
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(loaded):
    _, mart = loaded
    df = reports.satisfaction_by_delivery(mart)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_id:string,review_score:int,delivery_delay_days:int>" in text


def test_hot_seller_partition_is_split(spark):
    """Two thirds of all items on one seller: adaptive execution splits that join partition."""
    from pyspark.sql import functions as F

    from review_mart.operators.fact import item_side
    from tests.conftest import build_staging

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        st = build_staging(spark, {"stg_products": [(f"p{i}",) for i in range(50)], "stg_sellers": [(f"s{i}",) for i in range(40)] + [("hot",)]})
        items = spark.range(0, 20000).select(
            F.concat(F.lit("o"), F.col("id")).alias("order_id"),
            F.lit(1).alias("order_item_id"),
            F.concat(F.lit("p"), F.col("id") % 50).alias("product_id"),
            F.when(F.col("id") % 3 == 0, F.concat(F.lit("s"), F.col("id") % 40)).otherwise(F.lit("hot")).alias("seller_id"),
        )
        st = type(st)(**{**st.__dict__, "stg_order_items": items})
        df = item_side(st)
        assert len(df.collect()) == 20000
        assert "SortMergeJoin(skew=true)" in plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
