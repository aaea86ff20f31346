"""Delivered orders that nobody has reviewed in time, followed on two streams.

Spark's state holds a few dates per order: its deliveries, its first and its last
review.  Every micro-batch writes the orders it has changed, filed under the month of their
deadline.  Time is told by the latest review.  When it moves on, only the months in which
deadlines have passed are read again.

A row may be late by any time.  Alerts are therefore kept as a log of changes: one that a
late review refutes is withdrawn by a further entry, and an entry is written only if it says
something new.  All tables are written per micro-batch and replace what a stopped run of
the same micro-batch had left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.session import read_if_written, release_scratch, scratch_path

ALERT = "order_id string, customer_id string, date_livraison date, date_avis date"
ALERTS = f"{ALERT}, ouverte boolean, epoch long"
DEADLINES = f"{ALERT}, echeance date, ouverte boolean, epoch long, mois date"
CLOCK = "jour date, epoch long"


def order_dates(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Streaming state per order_id: each customer's delivery dates, the first and the last review."""
    delivery = F.struct("customer_id", F.to_date("order_delivered_customer_date").alias("date_livraison"))
    delivered = orders.where("order_delivered_customer_date is not null").select("order_id", delivery.alias("livraison"), F.lit(None).cast("date").alias("avis"))
    reviewed = reviews.select("order_id", F.lit(None).cast(delivered.schema["livraison"].dataType).alias("livraison"), F.to_date("review_creation_date").alias("avis"))
    return delivered.unionByName(reviewed).groupBy("order_id").agg(
        F.collect_set("livraison").alias("livraisons"), F.min("avis").alias("date_avis"), F.max("avis").alias("jour")
    )


def _deadlines(changed: DataFrame, days: int) -> DataFrame:
    """One row per order, customer and delivery date; only the earliest delivery counts and stays open until a timely review."""
    earlier = F.exists("livraisons", lambda x: (x.customer_id == F.col("livraison.customer_id")) & (x.date_livraison < F.col("livraison.date_livraison")))
    end = F.date_add("livraison.date_livraison", days)
    return changed.withColumn("livraison", F.explode("livraisons")).select(
        "order_id", "livraison.customer_id", "livraison.date_livraison", "date_avis", end.alias("echeance"),
        (~earlier & (F.col("date_avis").isNull() | (F.col("date_avis") > end))).alias("ouverte"),
    )


def _write(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _last_entries(alerts: DataFrame) -> DataFrame:
    entry = F.max_by(F.struct("date_livraison", "date_avis", "ouverte"), "epoch")
    return alerts.groupBy("order_id", "customer_id").agg(entry.alias("entry")).select("order_id", "customer_id", "entry.*")


def open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand after the last finished micro-batch."""
    return _last_entries(read_if_written(spark, f"{out}/alerts", ALERTS)).where("ouverte").drop("ouverte")


def follow_overdue_reviews(spark: SparkSession, orders: DataFrame, reviews: DataFrame, out: str, checkpoint: str, days: int = 14) -> DataFrame:
    """Work off both streams and give the orders without a review ``days`` days after delivery.

    ``date_avis`` is the first review after the deadline, if there is one.
    """

    def report(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        scratch = [scratch_path(session, "order-dates")]
        batch.write.parquet(scratch[0])
        changed = session.read.schema(batch.schema).parquet(scratch[0])
        before = read_if_written(session, f"{out}/clock", CLOCK).where(F.col("epoch") < epoch).agg(F.max("jour")).first()[0]
        now = max((d for d in (before, changed.agg(F.max("jour")).first()[0]) if d), default=None)
        own = _deadlines(changed, days).withColumns({"epoch": F.lit(epoch).cast("long"), "mois": F.trunc("echeance", "month")})
        _write(own.hint("rebalance", "mois"), f"{out}/deadlines", "epoch", "mois")
        if now:
            _write(session.createDataFrame([(now, epoch)], CLOCK).coalesce(1), f"{out}/clock", "epoch")
            past = F.col("echeance") < F.lit(now)
            filed = read_if_written(session, f"{out}/deadlines", DEADLINES).where((F.col("epoch") <= epoch) & past & (F.col("mois") <= F.lit(now)))
            if before:
                filed = filed.where((F.col("echeance") >= F.lit(before)) & (F.col("mois") >= F.trunc(F.lit(before), "month")))
            state = F.max_by(F.struct("date_avis", "ouverte"), "epoch")
            due = filed.groupBy("order_id", "customer_id", "date_livraison").agg(state.alias("state")).select("order_id", "customer_id", "date_livraison", "state.*").where("ouverte")
            touched = own.select("order_id", "customer_id", "date_livraison", "date_avis", (F.col("ouverte") & past).alias("ouverte"))
            # An open entry wins over the order's other delivery dates.
            entry = F.max(F.struct("ouverte", "date_livraison", "date_avis"))
            new = due.unionByName(touched).groupBy("order_id", "customer_id").agg(entry.alias("entry")).select("order_id", "customer_id", "entry.*")
            said = _last_entries(read_if_written(session, f"{out}/alerts", ALERTS).where(F.col("epoch") < epoch))
            said = said.select("order_id", "customer_id", F.struct("ouverte", "date_livraison", "date_avis").alias("said"))
            news = F.when(F.col("ouverte"), ~F.col("said").eqNullSafe(F.struct("ouverte", "date_livraison", "date_avis"))).otherwise(F.coalesce("said.ouverte", F.lit(False)))
            told = new.join(said, ["order_id", "customer_id"], "left").where(news).drop("said")
            _write(told.withColumn("epoch", F.lit(epoch).cast("long")), f"{out}/alerts", "epoch")
        release_scratch(session, scratch)

    query = (
        order_dates(orders, reviews).writeStream.outputMode("update").foreachBatch(report)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return open_alerts(spark, out)
