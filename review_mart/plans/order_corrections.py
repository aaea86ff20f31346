"""Bringing a stored mart up to date with a newer extract of orders.

Orders are reported before they are delivered, and some reviews arrive before their order.
Only orders whose records changed are worked on: their fact rows are built anew, all others
are carried over as they are, keys included.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.operators.dimensions import COMMANDE_KEY_ORDER, TEMPS_KEY_ORDER, date_records, order_columns
from review_mart.operators.keys import with_surrogate_key
from review_mart.plans.refresh import LoadRejected, check_snapshot, write_fact_batch
from review_mart.session import release_scratch, stored
from review_mart.sources import mart_store
from review_mart.sources.staging import Staging

KEPT, ADDED, GONE = "kept", "added", "gone"


def compared(dimension: DataFrame, records: DataFrame, key: str, scratch: list[str]) -> DataFrame:
    """Stored and new records of a dimension, repeated or not, each once, with ``state`` kept, added or gone; added ones have no key."""
    both = dimension.select(key, *records.columns, F.lit(False).alias("new")).unionByName(records.withColumns({key: F.lit(None).cast("long"), "new": F.lit(True)}))
    state = F.when(~F.max("new"), GONE).when(F.max(key).isNull(), ADDED).otherwise(KEPT)
    rows = both.groupBy(*records.columns).agg(F.max(key).alias(key), state.alias("state"))
    return stored(rows, f"compared-{key}", scratch)


def _renewed(rows: DataFrame, key: str, order: tuple, scratch: list[str]) -> DataFrame:
    """The dimension with its kept keys; added records are numbered after the largest key it ever had."""
    start = int(rows.agg(F.max(key)).first()[0] or 0) + 1
    added = with_surrogate_key(rows.where(F.col("state") == ADDED).drop(key, "state"), key, order, start, scratch=scratch)
    return rows.where(F.col("state") == KEPT).drop("state").unionByName(added)


def correct_orders(spark: SparkSession, root: str, st: Staging) -> DataFrame:
    """Apply the order extract of ``st`` to the mart under ``root``; gives the corrected fact.

    Dates, orders and fact are published together, so a stopped run leaves the former mart
    in use, and an extract that changes nothing publishes nothing.  A record counts as
    unchanged if only the number of its repeats differs.
    """
    base = mart_store.current_snapshot(spark, root)
    mart, batches = mart_store.read_mart(spark, root, keep_batch=True, snapshot_id=base), mart_store.listed(spark, root, base)[1]
    scratch: list[str] = []
    orders = compared(mart.d_commande, order_columns(st.stg_orders), "commande_key", scratch)
    changed = orders.where(F.col("state") != KEPT).select("order_id").distinct()
    if not changed.isEmpty():
        sid = mart_store.new_snapshot_id()
        path, batch = mart_store.snapshot_path(root, sid), f"orders-{sid}"
        dates = compared(mart.d_temps, date_records(st.stg_orders), "time_key", scratch)
        mart_store.write_table(_renewed(orders, "commande_key", COMMANDE_KEY_ORDER, scratch), path, "d_commande")
        mart_store.write_table(_renewed(dates, "time_key", TEMPS_KEY_ORDER, scratch), path, "d_temps")
        mart_store.write_table(mart.f_avis.join(changed, "order_id", "left_anti"), path, "f_avis")
        tables = {name: f"{path}/{name}" for name in ("d_commande", "d_temps", "f_avis")}
        renewed = {name: mart_store.read_table(spark, tables[name], name) for name in ("d_commande", "d_temps")}
        reviews = st.stg_reviews.join(changed, "order_id", "left_semi")
        write_fact_batch(spark, st, mart.replace(**renewed), reviews, tables["f_avis"], batch)
        problems, _ = check_snapshot(mart.replace(**renewed, f_avis=mart_store.read_table(spark, tables["f_avis"], "f_avis")))
        if problems:
            raise LoadRejected(f"order corrections {sid} not published: {problems}")
        mart_store.publish(spark, root, sid, tables, "order_corrections", base=base, batches=[*(batches or []), batch])
    release_scratch(spark, scratch)
    return mart_store.read_mart(spark, root).f_avis


def orders_known_at(st: Staging, cutoff: str) -> Staging:
    """Staging with the orders as they were known at ``cutoff``: later ones are missing, and so are later events."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    events = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    orders = st.stg_orders.where(F.col("order_purchase_timestamp") < limit)
    return replace(st, stg_orders=orders.withColumns({c: F.when(F.col(c) < limit, F.col(c)) for c in events}))
