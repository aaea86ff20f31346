"""Review fact: one row per review x item of the reviewed order.

Join plan.  The load joins reviews to orders and items on ``order_id`` and
each item and order to its product, seller and customer.  Written naively the
product, seller and customer joins would reshuffle the whole review x item
intermediate three times.  Instead they are done on the smaller tables they
belong to:

* the *order side* joins orders to customers (and, for keys, to the current
  customer version and the purchase date) at order grain;
* the *item side* joins items to products and sellers (and their dimension
  keys) at item grain;
* reviews, the order side, the item side and ``d_commande`` then meet on
  ``order_id``: each is hash-partitioned on ``order_id`` once and the three
  sort-merge joins share that partitioning, so the fact-sized result is never
  shuffled again before it is written.

Inner joins keep the load's multiplicity: every repeated or conflicting
staging or dimension row multiplies fact rows, and rows missing an order,
item, product, seller, customer or purchase date vanish.  Skewed keys (one
seller with a tenth of all items, a few best-selling products) are handled by
adaptive execution: small sides are broadcast from their measured size, and a
skewed sort-merge partition is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.operators.keys import with_surrogate_key
from review_mart.session import stored
from review_mart.sources.mart_store import Mart
from review_mart.sources.staging import Staging

REVIEW_ITEM_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_message",
    "review_creation_date",
    "customer_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "product_id",
    "seller_id",
)
REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_message", "review_creation_date")
KEY_COLUMNS = ("time_key", "client_key", "produit_key", "vendeur_key", "commande_key")
MEASURE_COLUMNS = (
    "review_score",
    "review_count",
    "days_to_review",
    "comment_length",
    "delivery_delay_days",
    "has_comment",
    "is_positive_review",
    "is_negative_review",
)
FACT_COLUMNS = ("avis_key", *KEY_COLUMNS, "review_id", "order_id", *MEASURE_COLUMNS)
UNKEYED_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "avis_key")


def _also(df: DataFrame, extra: Sequence[str]) -> list[str]:
    return [c for c in extra if c in df.columns]


def order_side(st: Staging, mart: Mart | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Orders that have a known customer, at order grain.

    ``extra`` names further order or customer columns to carry along.

    With ``mart``: also the current customer version's key and the purchase
    date's key; orders without a purchase time drop out.
    """
    customers = st.stg_customers.select("customer_id", *_also(st.stg_customers, extra))
    if mart is not None:
        current = mart.d_client.where(F.col("is_current")).select("customer_id", "client_key")
        customers = customers.join(current, "customer_id")
    orders = st.stg_orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *_also(st.stg_orders, extra),
    )
    side = orders.join(customers, "customer_id")
    if mart is not None:
        # d_temps holds one row per calendar day: bounded by the calendar.
        dates = F.broadcast(mart.d_temps.select(F.col("date").alias("_purchase_day"), "time_key"))
        side = side.join(dates, F.to_date("order_purchase_timestamp") == F.col("_purchase_day")).drop("_purchase_day")
    return side


def item_side(st: Staging, mart: Mart | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Items whose product and seller are known, at item grain (with their keys).

    ``extra`` names further item or seller columns to carry along.
    """
    products = st.stg_products.select("product_id")
    sellers = st.stg_sellers.select("seller_id", *_also(st.stg_sellers, extra))
    if mart is not None:
        products = products.join(mart.d_produit.select("product_id", "produit_key"), "product_id")
        sellers = sellers.join(mart.d_vendeur.select("seller_id", "vendeur_key"), "seller_id")
    items = st.stg_order_items.select("order_id", "product_id", "seller_id", *_also(st.stg_order_items, extra))
    return items.join(products, "product_id").join(sellers, "seller_id")


def attach_reviews(reviews: DataFrame, orders: DataFrame, items: DataFrame, commandes: DataFrame | None = None) -> DataFrame:
    """Meet reviews, orders, items (and d_commande) on ``order_id``."""
    rows = (
        reviews.select(*REVIEW_COLUMNS)
        .join(orders, "order_id")
        .join(items, "order_id")
    )
    if commandes is not None:
        rows = rows.join(commandes.select("order_id", "commande_key"), "order_id")
    return rows


def review_items(st: Staging) -> DataFrame:
    """Each review joined to its order, the order's items and their product, seller, customer."""
    return attach_reviews(st.stg_reviews, order_side(st), item_side(st)).select(*REVIEW_ITEM_COLUMNS)


def fact_key_lookup(st: Staging, mart: Mart, reviews: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Joined review rows with the five dimension keys.

    The customer is its current version and the date is the purchase date.
    ``reviews`` replaces the staging reviews (for appends and streams), and ``extra``
    names further columns of the row's order, customer, item or seller.
    """
    rows = attach_reviews(
        st.stg_reviews if reviews is None else reviews,
        order_side(st, mart, extra),
        item_side(st, mart, extra),
        mart.d_commande,
    )
    return rows.select(*REVIEW_ITEM_COLUMNS, *KEY_COLUMNS, *extra)


def review_measures(rows: DataFrame, positive_min: int = 4, negative_max: int = 2) -> DataFrame:
    """Add the eight review measures to joined review rows."""
    score = F.col("review_score")
    message = F.col("review_comment_message")
    return rows.withColumns(
        {
            "review_count": F.lit(1),
            "days_to_review": F.datediff(F.to_date("review_creation_date"), F.to_date("order_purchase_timestamp")),
            "comment_length": F.coalesce(F.length(message), F.lit(0)),
            "delivery_delay_days": F.datediff(
                F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
            ),
            "has_comment": F.when(message.isNotNull() & (F.trim(message) != F.lit("")), 1).otherwise(0),
            "is_positive_review": F.when(score >= positive_min, 1).otherwise(0),
            "is_negative_review": F.when(score <= negative_max, 1).otherwise(0),
        }
    )


def review_measure_rows(st: Staging, positive_min: int = 4, negative_max: int = 2) -> DataFrame:
    """The measures of every joined review row, with its business ids."""
    return review_measures(review_items(st), positive_min, negative_max).select(
        "review_id", "order_id", "product_id", "seller_id", *MEASURE_COLUMNS
    )


def unkeyed_fact(st: Staging, mart: Mart, reviews: DataFrame | None = None) -> DataFrame:
    """Fact rows with their dimension keys and measures, before ``avis_key``."""
    return review_measures(fact_key_lookup(st, mart, reviews)).select(*UNKEYED_COLUMNS)


def fact_reviews(
    st: Staging,
    mart: Mart,
    start: int = 1,
    reviews: DataFrame | None = None,
    scratch: list[str] | None = None,
) -> DataFrame:
    """f_avis rows numbered ``start``.. in no particular order (no deduplication).

    The joined rows are written once and numbered as they lie, so the joins run once.
    """
    return with_surrogate_key(unkeyed_fact(st, mart, reviews), "avis_key", start=start, label="f_avis", scratch=scratch)


def for_reviews(st: Staging, mart: Mart, reviews: DataFrame, scratch: list[str]) -> tuple[Staging, Mart]:
    """Staging and mart without the orders, items and customers that ``reviews`` don't lead to.

    The reviews and their orders are stored, so Spark knows their size and broadcasts the
    ids of a small batch: the other tables are filtered as they are scanned.
    """

    def named(df: DataFrame, by: DataFrame, key: str = "order_id") -> DataFrame:
        return df.join(by.select(key), key, "left_semi")

    reviews = stored(reviews.select(*REVIEW_COLUMNS), "append-reviews", scratch)
    orders = stored(named(st.stg_orders, reviews), "append-orders", scratch)
    customers, items = named(st.stg_customers, orders, "customer_id"), named(st.stg_order_items, reviews)
    st = replace(st, stg_customers=customers, stg_orders=orders, stg_order_items=items, stg_reviews=reviews)
    return st, mart.replace(d_client=named(mart.d_client, orders, "customer_id"), d_commande=named(mart.d_commande, reviews))
