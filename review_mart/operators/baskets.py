"""Products that end up in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.functions import rounded_ratio
from review_mart.sources.mart_store import Mart


def products_bought_together(mart: Mart, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` reviewed orders hold together.

    ``lift`` compares that number with what chance would give, and ``note_moyenne`` is the
    mean score of those orders' reviews.  A product in fewer orders can't be in such a
    pair, so it is left out before baskets are paired with themselves.
    """
    fact = mart.f_avis.select("order_id", "produit_key", "review_id", "review_score")
    held = fact.select("order_id", "produit_key").distinct().join(mart.d_produit.select("produit_key", "product_id"), "produit_key")
    held = held.select("order_id", "product_id").distinct()
    often = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    held = held.join(often, "product_id")
    reviews = fact.groupBy("order_id", "review_id").agg(F.max("review_score").alias("score"))
    scores = reviews.groupBy("order_id").agg(F.sum("score").alias("points"), F.count("score").alias("scores"))

    first, second = (held.select("order_id", F.col("product_id").alias(f"produit_{k}"), F.col("orders").alias(f"orders_{k}")) for k in (1, 2))
    pairs = first.join(second, "order_id").where("produit_1 < produit_2").join(scores, "order_id")
    orders = F.count(F.lit(1))
    baskets = fact.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.groupBy("produit_1", "produit_2", "orders_1", "orders_2")
        .agg(orders.alias("nombre_commandes"), rounded_ratio(F.sum("points"), F.sum("scores")).alias("note_moyenne"))
        .where(F.col("nombre_commandes") >= min_orders)
        .withColumn("lift", F.col("nombre_commandes").cast("double") * baskets / (F.col("orders_1").cast("double") * F.col("orders_2")))
        .select("produit_1", "produit_2", "nombre_commandes", "lift", "note_moyenne")
        .orderBy(F.desc("nombre_commandes"), "produit_1", "produit_2")
    )
