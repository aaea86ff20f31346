"""Reports on what lies behind the scores: answers, payments, distance, late parcels and complaints.

They combine the review fact with columns that only the staging extracts have.
Those columns travel with the order or item they belong to, so the joins are the
fact's own joins and every fact row counts exactly once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.functions import satisfaction
from review_mart.operators.fact import fact_key_lookup, review_measures
from review_mart.sources.mart_store import Mart
from review_mart.sources.staging import Staging

EARTH_RADIUS_KM = 6371.0
SHIPPED_LATE = "Expédition tardive"
IN_TRANSPORT = "Transport"
UNKNOWN_CAUSE = "Inconnue"
#: Letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"


def _category_reviews(mart: Mart) -> DataFrame:
    """(categorie_produit, review_id, order_id): each review once in every category it has fact rows in."""
    category = mart.d_produit.select("produit_key", F.col("product_category_name_english").alias("categorie_produit"))
    return mart.f_avis.join(category, "produit_key").select("categorie_produit", "review_id", "order_id").distinct()


def review_answer_delay(mart: Mart, stg_reviews: DataFrame) -> DataFrame:
    """Per category: mean hours until the seller's answer, and the share of reviews without one."""
    waited = F.col("review_answer_timestamp") - F.col("review_creation_date")
    hours = waited.cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    answers = stg_reviews.select("review_id", "order_id", hours.alias("hours"), F.col("review_answer_timestamp").isNull().alias("open")).distinct()
    return (
        _category_reviews(mart)
        .join(answers, ["review_id", "order_id"])
        .groupBy("categorie_produit")
        .agg(
            F.avg("hours").alias("delai_moyen_heures"),
            (F.count_if("open") * 100 / F.count(F.lit(1))).alias("taux_sans_reponse"),
            F.count(F.lit(1)).alias("nombre_avis"),
        )
        .orderBy(F.col("categorie_produit").asc_nulls_last())
    )


def satisfaction_by_payment_type(mart: Mart, payments: DataFrame) -> DataFrame:
    """Mean score and reviews per way of paying, with the mean amount and instalments.

    An order paid in several ways counts in each of them.  Orders without a payment
    and payments without a type share the NULL group.
    """
    payments = payments.dropDuplicates(["order_id", "payment_sequential"]).withColumn("type_paiement", F.lower(F.trim("payment_type")))
    fact = mart.f_avis.select("order_id", "review_id", "review_score")
    scores = (
        fact.join(payments.select("order_id", "type_paiement").distinct(), "order_id", "left").groupBy("type_paiement").agg(*satisfaction())
    )
    amounts = (
        payments.join(fact.select("order_id"), "order_id", "left_semi")
        .groupBy(F.col("type_paiement").alias("paid_by"))
        .agg(F.avg("payment_value").alias("montant_moyen"), F.avg("payment_installments").alias("versements_moyens"))
    )
    return (
        scores.join(amounts, F.col("type_paiement").eqNullSafe(F.col("paid_by")), "left")
        .drop("paid_by")
        .orderBy(F.col("note_moyenne").asc_nulls_last(), F.col("type_paiement").asc_nulls_last())
    )


def zip_places(geolocation: DataFrame, prefix: str) -> DataFrame:
    """Median latitude and longitude of every zip prefix, as ``<prefix>_lat`` and ``<prefix>_lng``.

    Tasks send one count per distinct coordinate of a prefix, however often it was measured.
    """
    zip_code, lat, lng = (f"geolocation_{c}" for c in ("zip_code_prefix", "lat", "lng"))

    def finite(c: str) -> Column:
        return F.abs(c) < float("inf")  # NaN sorts above infinity

    points = geolocation.where(finite(lat) & finite(lng)).select(zip_code, lat, lng).distinct()
    return points.groupBy(F.col(zip_code).alias(f"{prefix}_zip_code_prefix")).agg(
        F.median(lat).alias(f"{prefix}_lat"), F.median(lng).alias(f"{prefix}_lng")
    )


def great_circle_km(lat: str, lng: str, to_lat: str, to_lng: str) -> Column:
    """Distance between two places in degrees, by the haversine formula."""
    north = F.sin(F.radians(F.col(to_lat) - F.col(lat)) / 2)
    east = F.sin(F.radians(F.col(to_lng) - F.col(lng)) / 2)
    chord = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * east * east
    # Rounding may lift the chord of opposite places above 1; an unknown place stays NULL.
    return F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_KM)


def satisfaction_by_distance(st: Staging, mart: Mart, geolocation: DataFrame, step_km: int = 100) -> DataFrame:
    """Mean score, reviews and mean delay per distance between seller and customer, in steps of ``step_km``.

    Places are looked up for customers and sellers, not for fact rows.
    """
    placed = replace(
        st,
        stg_customers=st.stg_customers.join(zip_places(geolocation, "customer"), "customer_zip_code_prefix", "left"),
        stg_sellers=st.stg_sellers.join(zip_places(geolocation, "seller"), "seller_zip_code_prefix", "left"),
    )
    ends = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    step = (F.floor(great_circle_km(*ends) / step_km) * step_km).cast("int")
    return (
        review_measures(fact_key_lookup(placed, mart, extra=ends))
        .groupBy(step.alias("distance_min_km"))
        .agg(F.count(F.lit(1)).alias("nb_lignes"), *satisfaction(), F.avg("delivery_delay_days").alias("retard_moyen"))
        .orderBy(F.col("distance_min_km").asc_nulls_last())
    )


def late_delivery_cause_by_seller(st: Staging, mart: Mart) -> DataFrame:
    """Late fact rows per seller, split by whether the parcel left too late or was delayed on its way."""
    handed_over, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    cause = F.when(handed_over > limit, SHIPPED_LATE).when(handed_over <= limit, IN_TRANSPORT).otherwise(UNKNOWN_CAUSE)
    return (
        review_measures(fact_key_lookup(st, mart, extra=("order_delivered_carrier_date", "shipping_limit_date")))
        .where("delivery_delay_days > 0")
        .groupBy("seller_id", cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("nb_lignes"), *satisfaction())
        .orderBy("seller_id", "cause")
    )


def complaint_words_by_category(mart: Mart, stg_reviews: DataFrame, positive_min: int = 4, negative_max: int = 2) -> DataFrame:
    """Words of negative comments per category, with the share of negative and of positive reviews that use them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    score = F.col("review_score")
    texts = (
        stg_reviews.where((score <= negative_max) | (score >= positive_min))
        .select("review_id", "order_id", (score <= negative_max).alias("negative"), words.alias("words"))
        .where(F.size("words") > 0)
        .dropDuplicates(["review_id", "order_id"])
    )
    reviews = _category_reviews(mart).join(texts, ["review_id", "order_id"])
    counts = [F.count_if("negative"), F.count_if(~F.col("negative"))]
    totals = reviews.groupBy(F.col("categorie_produit").alias("of")).agg(counts[0].alias("negatives"), counts[1].alias("positives"))
    used = (
        reviews.select("categorie_produit", "negative", F.explode("words").alias("mot"))
        .groupBy("categorie_produit", "mot")
        .agg(counts[0].alias("nb_negatifs"), counts[1].alias("nb_positifs"))
        .where("nb_negatifs > 0")
    )
    return used.join(totals, F.col("categorie_produit").eqNullSafe(F.col("of"))).select(
        "categorie_produit",
        "mot",
        "nb_negatifs",
        "nb_positifs",
        (F.col("nb_negatifs") * 100 / F.nullif("negatives", F.lit(0))).alias("taux_negatifs"),
        (F.col("nb_positifs") * 100 / F.nullif("positives", F.lit(0))).alias("taux_positifs"),
    )


def customer_history_changes_by_state(d_client: DataFrame) -> DataFrame:
    """Per batch date and state: customers who moved in, moved out or changed city within the state.

    A batch closes a customer's old versions and opens the new one on the same date.
    Customers seen for the first time have no old version and don't count.  A version
    that was closed on the day it began is never the new one.
    """
    lasting = d_client.where("date_fin is null or date_fin > date_debut")
    versions = [
        df.where(F.col(date).isNotNull()).select(F.col(date).alias("batch_date"), "customer_id", "customer_state", F.lit(old).alias("old"))
        for df, date, old in ((d_client, "date_fin", True), (lasting, "date_debut", False))
    ]
    customer = Window.partitionBy("batch_date", "customer_id")
    changed = versions[0].unionByName(versions[1]).withColumn("both", F.bool_or("old").over(customer) & ~F.bool_and("old").over(customer))
    per_state = (
        changed.where("both")
        .groupBy("batch_date", "customer_id", "customer_state")
        .agg(F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("now"))
    )
    return (
        per_state.groupBy("batch_date", "customer_state")
        .agg(
            F.count_if(F.expr("now and not was")).alias("nb_entrants"),
            F.count_if(F.expr("was and not now")).alias("nb_sortants"),
            F.count_if(F.expr("was and now")).alias("nb_changements_ville"),
        )
        .orderBy("batch_date", F.col("customer_state").asc_nulls_last())
    )
