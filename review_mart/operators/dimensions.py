"""Dimension builds: customer, product (with English category), seller, order, date.

Each dimension deduplicates over the whole cleaned record, not the business
id: two records of one id with different attributes both survive, exactly as
the load has always behaved.  ``distinct`` is a hash aggregate with map-side
combine, so a heavily repeated record collapses before it is shuffled.

Surrogate keys are dense and follow a fixed order (business id first, then the
other columns, NULLs last) so that a rebuild from the same staging gives the
same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.functions import clean_city
from review_mart.operators.keys import with_surrogate_key
from review_mart.schemas import D_PRODUIT, column_names

UNKNOWN_CATEGORY = "Unknown"

# Column order that fixes each dimension's key numbering.
CLIENT_KEY_ORDER = ("customer_id", "customer_unique_id", "customer_city", "customer_state")
PRODUIT_KEY_ORDER = (
    "product_id",
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
VENDEUR_KEY_ORDER = ("seller_id", "seller_city", "seller_state")
COMMANDE_KEY_ORDER = ("order_id", "order_status", "purchase_date", "delivered_date", "estimated_delivery_date")
TEMPS_KEY_ORDER = ("date",)


def customer_records(stg_customers: DataFrame) -> DataFrame:
    """Distinct cleaned customer records (no key, no validity yet)."""
    return stg_customers.select(
        "customer_unique_id",
        "customer_id",
        clean_city("customer_city").alias("customer_city"),
        "customer_state",
    ).distinct()


def dim_customer(stg_customers: DataFrame, as_of: dt.date, scratch: list[str] | None = None) -> DataFrame:
    """d_client: one open version per distinct cleaned record, valid from ``as_of``."""
    records = customer_records(stg_customers).withColumns(
        {
            "date_debut": F.lit(as_of).cast("date"),
            "date_fin": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )
    return with_surrogate_key(records, "client_key", CLIENT_KEY_ORDER, label="d_client", scratch=scratch)


def product_records(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(
        "product_id",
        F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY)).alias("product_category_name"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ).distinct()


def dim_product(stg_products: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """d_produit before translation: NULL category becomes 'Unknown', then deduplicate."""
    return with_surrogate_key(
        product_records(stg_products), "produit_key", PRODUIT_KEY_ORDER, label="d_produit", scratch=scratch
    )


def translation_lookup(stg_category_translation: DataFrame) -> DataFrame:
    """One English name per category name.

    A name listed with several English names keeps the smallest; repeated rows
    collapse.  The result has one row per distinct category name, a vocabulary
    that does not grow with the number of products or orders.
    """
    return (
        stg_category_translation.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("product_category_name_english"))
    )


def category_translate(products: DataFrame, stg_category_translation: DataFrame) -> DataFrame:
    """Set the English category by exact name match; products never multiply or vanish."""
    base = products.drop("product_category_name_english") if "product_category_name_english" in products.columns else products
    lookup = translation_lookup(stg_category_translation)
    joined = base.join(lookup, "product_category_name", "left")
    return joined.select(*[c for c in column_names(D_PRODUIT) if c in joined.columns])


def category_fallback(products: DataFrame) -> DataFrame:
    """English name, else the original name, else 'Unknown' -- never NULL afterwards."""
    return products.withColumn(
        "product_category_name_english",
        F.coalesce("product_category_name_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)),
    )


def dim_product_final(
    stg_products: DataFrame, stg_category_translation: DataFrame, scratch: list[str] | None = None
) -> DataFrame:
    """The stored d_produit: build, translate, fall back, in one lazy plan."""
    return category_fallback(category_translate(dim_product(stg_products, scratch), stg_category_translation))


def seller_records(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers.select(
        "seller_id", clean_city("seller_city").alias("seller_city"), "seller_state"
    ).distinct()


def dim_seller(stg_sellers: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """d_vendeur: cleaned city, id and state, deduplicated."""
    return with_surrogate_key(
        seller_records(stg_sellers), "vendeur_key", VENDEUR_KEY_ORDER, label="d_vendeur", scratch=scratch
    )


def order_columns(stg_orders: DataFrame) -> DataFrame:
    """Order rows shaped like d_commande, repeats included."""
    return stg_orders.select(
        "order_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_delivered_customer_date").alias("delivered_date"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
    )


def order_records(stg_orders: DataFrame) -> DataFrame:
    return order_columns(stg_orders).distinct()


def dim_order(stg_orders: DataFrame, start: int = 1, scratch: list[str] | None = None) -> DataFrame:
    """d_commande: id, status and three timestamps; every status kept."""
    return with_surrogate_key(
        order_records(stg_orders), "commande_key", COMMANDE_KEY_ORDER, start, label="d_commande", scratch=scratch
    )


def surrogate_keys(stg_orders: DataFrame, start: int = 1) -> DataFrame:
    """Number the distinct order records densely from ``start`` in the fixed order."""
    return dim_order(stg_orders, start)


def date_records(stg_orders: DataFrame) -> DataFrame:
    d = F.col("date")
    return (
        stg_orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(F.to_date("order_purchase_timestamp").alias("date"))
        .distinct()
        .select(
            "date",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            # dayofweek is 1 for Sunday; the mart counts Sunday as 0.
            (F.dayofweek(d) - 1).alias("day_of_week"),
        )
    )


def dim_date(stg_orders: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """d_temps: one row per calendar date with a purchase (the calendar has gaps)."""
    return with_surrogate_key(date_records(stg_orders), "time_key", TEMPS_KEY_ORDER, label="d_temps", scratch=scratch)


def mart_conform(stg_products: DataFrame) -> DataFrame:
    """Shape product rows to the d_produit schema: names, order, types; absent columns NULL."""
    return stg_products.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in stg_products.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in D_PRODUIT.fields
        ]
    )
