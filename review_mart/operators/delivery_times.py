"""How long customers wait, with orders that are still on their way counted as waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivery_time_curve(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per customer state: the share of orders not delivered after so many days.

    Leaving open orders out would make delivery look faster than it is.  They count as
    waiting until the last date the extract knows.  Repeated and conflicting records of an
    order count once, with its earliest dates.  Orders shrink to one count per state and
    day before any window runs.
    """
    bought, got = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    end = stg_orders.agg(F.max(F.greatest(bought, got))).scalar()
    orders = stg_orders.groupBy("order_id").agg(F.min(bought).alias("bought"), F.min(got).alias("got"))
    buyers = stg_orders.select("order_id", "customer_id").distinct()
    regions = buyers.join(stg_customers.select("customer_id", F.col("customer_state").alias("region_client")), "customer_id")
    counts = (
        orders.join(regions.select("order_id", "region_client").distinct(), "order_id", "left")
        .withColumn("jours", F.datediff(F.coalesce("got", end), "bought"))
        .where("jours >= 0")
        .groupBy("region_client", "jours")
        .agg(F.count("got").alias("nb_livrees"), F.count(F.lit(1)).alias("observed"))
    )
    region = Window.partitionBy("region_client")
    left = F.sum("observed").over(region.orderBy(F.desc("jours")))
    still = F.product(1 - F.col("nb_livrees") / F.col("en_attente")).over(region.orderBy("jours"))
    return (
        counts.withColumn("en_attente", left)
        .withColumn("part_non_livree", still)
        .where("nb_livrees > 0")
        .select("region_client", "jours", "nb_livrees", "en_attente", "part_non_livree")
        .orderBy(F.col("region_client").asc_nulls_last(), "jours")
    )
