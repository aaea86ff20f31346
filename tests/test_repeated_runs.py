"""Jobs that run again, overlap, come late or start empty."""

import datetime as dt

import pytest

from review_mart.operators import scd2
from review_mart.plans import history
from review_mart.schemas import D_CLIENT, STAGING_SCHEMAS
from review_mart.sources import mart_store
from review_mart.sources.ingest import ingest_table

FEB, MAR = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
UPDATES = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, batch_date date"


def customers(spark):
    return spark.createDataFrame([(1, "u1", "c1", "lyon", "SP", dt.date(2024, 1, 1), None, True)], D_CLIENT)


def feed(spark, *rows):
    return spark.createDataFrame([(i, "u", "0", city, state, day) for i, city, state, day in rows], UPDATES)


def plain(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batch_applied_to_its_own_result_changes_nothing(spark, work):
    batch = feed(spark, ("c1", "nice", "SP", FEB)).drop("batch_date", "customer_zip_code_prefix")
    once = history.apply_batch(spark, work, customers(spark), batch, FEB)
    expected = plain(once)
    assert len(expected) == 2 and plain(history.apply_batch(spark, work, once, batch, FEB)) == expected


def test_new_customer_without_city_and_state_is_added(spark, work):
    replayed = history.replay(spark, work, customers(spark), feed(spark, ("new", None, None, FEB)))
    assert {r.customer_id for r in replayed.collect()} == {"c1", "new"}


def test_late_change_rows_are_refused(spark, work):
    march = feed(spark, ("c1", "nice", "SP", MAR))
    done = plain(history.replay(spark, work, customers(spark), march))
    assert plain(history.replay(spark, work, customers(spark), march)) == done
    for late in (("c1", "rio", "RJ", FEB), ("c2", "rio", "RJ", MAR)):
        with pytest.raises(scd2.HistoryError):
            history.replay(spark, work, customers(spark), march.union(feed(spark, late)))


def test_last_published_snapshot_is_read(spark, work):
    tables = {name: f"{work}/{name}" for name in mart_store.REPORT_ORDER}
    early, late = mart_store.new_snapshot_id(), mart_store.new_snapshot_id()
    mart_store.publish(spark, work, late, tables, "full_refresh")
    mart_store.publish(spark, work, early, tables, "full_refresh")
    assert mart_store.current_snapshot(spark, work) == early
    with pytest.raises(mart_store.StaleSnapshot):
        mart_store.publish(spark, work, mart_store.new_snapshot_id(), {}, "customer_history", base=late)


def test_empty_extract_and_fractional_number(spark, work):
    schema = STAGING_SCHEMAS["stg_order_items"]
    spark.createDataFrame([], schema).write.parquet(f"{work}/none.parquet")
    assert tuple(ingest_table(spark, f"{work}/none.parquet", "stg_order_items", f"{work}/a", "parquet").first())[1:] == (0, 0, 0)
    kinds = ", ".join(f"{f.name} {'double' if f.name == 'order_item_id' else f.dataType.simpleString()}" for f in schema)
    rows = [(order, number, *[None] * (len(schema) - 2)) for order, number in (("o1", 1.7), ("o2", 2.0))]
    spark.createDataFrame(rows, kinds).write.parquet(f"{work}/some.parquet")
    assert tuple(ingest_table(spark, f"{work}/some.parquet", "stg_order_items", f"{work}/b", "parquet").first())[1:] == (2, 1, 1)
