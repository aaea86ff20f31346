"""Declared schemas of the staging extracts and of the review data mart.

Staging tables carry every column of the raw marketplace extracts.  The mart
is a star schema: five dimensions (time, customer, product, seller, order)
around one review fact.  Text columns that the mart declares with a length
limit are held as plain strings; ``TEXT_LIMITS`` lists the limits that
``length_check`` enforces before a load is published.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, TS, DT, L, B = (
    StringType(),
    IntegerType(),
    DoubleType(),
    TimestampNTZType(),
    DateType(),
    LongType(),
    BooleanType(),
)

# ---------------------------------------------------------------- staging

STAGING_SCHEMAS: dict[str, StructType] = {
    "stg_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "stg_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "stg_category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "stg_sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "stg_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "stg_order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "stg_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "stg_customer_updates": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
        ("batch_date", DT),
    ),
}

# Further extracts that single reports read; neither the load nor the staging checks do.
SUPPLEMENT_SCHEMAS: dict[str, StructType] = {
    "stg_order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", L),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "stg_geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
    ),
}

# The seven tables a mart load reads; the change feed only feeds history.
LOAD_TABLES = (
    "stg_customers",
    "stg_products",
    "stg_category_translation",
    "stg_sellers",
    "stg_orders",
    "stg_order_items",
    "stg_reviews",
)

# ---------------------------------------------------------------- mart

D_TEMPS = _schema(
    ("time_key", L),
    ("date", DT),
    ("year", I),
    ("quarter", I),
    ("month", I),
    ("day", I),
    ("day_of_week", I),
)

D_CLIENT = _schema(
    ("client_key", L),
    ("customer_unique_id", S),
    ("customer_id", S),
    ("customer_city", S),
    ("customer_state", S),
    ("date_debut", DT),
    ("date_fin", DT),
    ("is_current", B),
)

D_PRODUIT = _schema(
    ("produit_key", L),
    ("product_id", S),
    ("product_category_name", S),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
    ("product_category_name_english", S),
)

D_VENDEUR = _schema(
    ("vendeur_key", L),
    ("seller_id", S),
    ("seller_city", S),
    ("seller_state", S),
)

D_COMMANDE = _schema(
    ("commande_key", L),
    ("order_id", S),
    ("order_status", S),
    ("purchase_date", TS),
    ("delivered_date", TS),
    ("estimated_delivery_date", TS),
)

F_AVIS = _schema(
    ("avis_key", L),
    ("time_key", L),
    ("client_key", L),
    ("produit_key", L),
    ("vendeur_key", L),
    ("commande_key", L),
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_count", I),
    ("days_to_review", I),
    ("comment_length", I),
    ("delivery_delay_days", I),
    ("has_comment", I),
    ("is_positive_review", I),
    ("is_negative_review", I),
)

MART_SCHEMAS: dict[str, StructType] = {
    "d_temps": D_TEMPS,
    "d_client": D_CLIENT,
    "d_produit": D_PRODUIT,
    "d_vendeur": D_VENDEUR,
    "d_commande": D_COMMANDE,
    "f_avis": F_AVIS,
}

# Primary key of each mart table (always its first column).
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in MART_SCHEMAS.items()}

# Order in which load checks report the tables.
REPORT_ORDER = ("d_client", "d_produit", "d_vendeur", "d_commande", "d_temps", "f_avis")

# Fact foreign key -> referenced dimension.
FOREIGN_KEYS = {
    "time_key": "d_temps",
    "client_key": "d_client",
    "produit_key": "d_produit",
    "vendeur_key": "d_vendeur",
    "commande_key": "d_commande",
}

# Declared VARCHAR(n) limits of the mart: (table, column, max characters).
TEXT_LIMITS = (
    ("d_client", "customer_unique_id", 50),
    ("d_client", "customer_id", 50),
    ("d_client", "customer_city", 100),
    ("d_client", "customer_state", 10),
    ("d_produit", "product_id", 50),
    ("d_produit", "product_category_name", 100),
    ("d_vendeur", "seller_id", 50),
    ("d_vendeur", "seller_city", 100),
    ("d_vendeur", "seller_state", 10),
    ("d_commande", "order_id", 50),
    ("d_commande", "order_status", 50),
    ("f_avis", "review_id", 50),
    ("f_avis", "order_id", 50),
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
