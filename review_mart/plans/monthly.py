"""Loading the mart month by month, customer changes and reviews together.

Every month applies its batch of customer changes and appends the reviews created until
the next batch, tied to the customer versions as they then stand.  Both become visible in one
step, and the list of published load batches is the record of months: a stopped run resumes
after the last month that readers see, and whatever a broken month had written is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.operators import scd2
from review_mart.plans.history import write_changed_customers
from review_mart.plans.refresh import mart_full_refresh, write_fact_batch
from review_mart.session import read_if_written
from review_mart.sources import mart_store
from review_mart.sources.staging import Staging


def _created(reviews: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Reviews created from ``start`` up to but excluding ``end``; undated ones belong to the first period."""
    day = F.to_date("review_creation_date")
    if start:
        reviews = reviews.where(day >= F.lit(start))
    elif end:
        return reviews.where(day.isNull() | (day < F.lit(end)))
    return reviews.where(day < F.lit(end)) if end else reviews


def load_month(spark: SparkSession, root: str, st: Staging, changes: DataFrame, reviews: DataFrame, month: dt.date) -> None:
    """Apply a cleaned batch of customer changes and append a batch of reviews, published as one change."""
    base = mart_store.current_snapshot(spark, root)
    paths, batches = mart_store.listed(spark, root, base)
    mart = mart_store.read_mart(spark, root, snapshot_id=base)
    sid = mart_store.new_snapshot_id()
    target = write_changed_customers(spark, mart_store.snapshot_path(root, sid), mart.d_client, changes, month)
    changed = mart.replace(d_client=mart_store.read_table(spark, target, "d_client"))
    write_fact_batch(spark, st, changed, reviews, paths["f_avis"], month.isoformat())
    mart_store.publish(spark, root, sid, {"d_client": target}, "monthly_load", month, base, [*(batches or []), month.isoformat()])


def monthly_mart_load(spark: SparkSession, st: Staging, updates: DataFrame, root: str, load_date: dt.date) -> DataFrame:
    """Load all months of the change feed that the mart under ``root`` doesn't have yet.

    The first run starts with a full refresh over the reviews created before the first
    batch.  History can't be changed in the middle: a batch dated before the last loaded
    month raises ``scd2.HistoryError``.

    Gives one row per fact row: when it was loaded, its review, and the customer's record
    as it stood then.
    """
    months = sorted(r[0] for r in updates.select("batch_date").where("batch_date is not null").distinct().collect())
    if read_if_written(spark, f"{root.rstrip('/')}/_manifest", mart_store.MANIFEST).isEmpty():
        mart_full_refresh(spark, st.with_reviews(_created(st.stg_reviews, None, months[0] if months else None)), root, load_date)
    loaded = {dt.date.fromisoformat(b) for b in mart_store.listed(spark, root)[1] or [] if b != mart_store.FULL_LOAD_BATCH}
    late = [m for m in months if m not in loaded and loaded and m < max(loaded)]
    if late:
        raise scd2.HistoryError(f"change batches came after later months were loaded: {sorted(map(str, late))}")
    for month, following in zip(months, [*months[1:], None]):
        if month not in loaded:
            load_month(spark, root, st, scd2.change_batch(updates, month), _created(st.stg_reviews, month, following), month)

    mart = mart_store.read_mart(spark, root, keep_batch=True)
    batch = F.col(mart_store.BATCH_COLUMN)
    day = F.when(batch == mart_store.FULL_LOAD_BATCH, F.lit(load_date)).otherwise(batch.try_cast("date"))
    customers = mart.d_client.select("client_key", "customer_id", "customer_city", "customer_state")
    return mart.f_avis.select(day.alias("date_chargement"), "review_id", "order_id", "review_score", "client_key").join(customers, "client_key").drop("client_key")
