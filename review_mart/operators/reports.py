"""Satisfaction reports over the stored mart.

Every report follows one shape: join the fact to the dimensions it needs,
filter, group, compute the two satisfaction measures (mean score over fact
rows, distinct review count), apply a threshold and sort.  Means are taken
from fact rows at every level -- never averaged from lower levels -- because a
review with items in several groups counts in each of them.

Scale notes.  Only the columns a report needs are read from the fact (column
pruning reaches the Parquet scan).  A grouped mean plus an exact distinct
count runs as a two-level aggregate: first by (group, review_id) with partial
sums, then by group, where each task sends at most one row per group, so a
group holding a third of all rows does not land on one task.  Dimension joins
are chosen at runtime by adaptive execution from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.functions import comment_type, delivery_status, rounded_mean, rounded_ratio, satisfaction
from review_mart.sources.mart_store import Mart

TOTAL_LABEL = "TOTAL_GENERAL"


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def with_dimensions(
    mart: Mart,
    time: Sequence[str] = (),
    client: Sequence[str] = (),
    produit: Sequence[str] = (),
    vendeur: Sequence[str] = (),
    fact_columns: Sequence[str] = ("review_id", "review_score"),
) -> DataFrame:
    """The fact joined to the dimension attributes a report groups or filters on.

    When the fact already carries an attribute (a denormalized copy built once
    for a batch of reports), that dimension is not joined again.
    """
    fact = mart.f_avis
    plan = (("time_key", time, mart.d_temps), ("client_key", client, mart.d_client), ("produit_key", produit, mart.d_produit), ("vendeur_key", vendeur, mart.d_vendeur))
    carried = [a for _, attrs, _ in plan for a in attrs if a in fact.columns]
    needed = [(k, attrs, dim) for k, attrs, dim in plan if attrs and not all(a in fact.columns for a in attrs)]
    df = fact.select(*fact_columns, *carried, *[k for k, _, _ in needed])
    for key, attrs, dim in needed:
        side = dim.select(key, *[a for a in attrs if a not in carried])
        if key == "time_key":
            # One row per calendar day: bounded, broadcast.
            side = F.broadcast(side)
        df = df.join(side, key)
    return df


def _grand_total(mart: Mart) -> DataFrame:
    """The two measures over every fact row: one row, also for an empty fact."""
    return mart.f_avis.select("review_id", "review_score").agg(*satisfaction())


def global_kpis(fact: DataFrame) -> DataFrame:
    """One row of overall figures, also when the fact is empty."""
    n = F.count(F.lit(1))
    return fact.agg(
        n.alias("nb_lignes_faits"),
        F.count_distinct("review_id").alias("nb_avis_distincts"),
        rounded_mean("review_score").alias("note_moyenne"),
        rounded_ratio(F.sum("is_positive_review") * 100, n).alias("taux_avis_positifs"),
        rounded_ratio(F.sum("is_negative_review") * 100, n).alias("taux_avis_negatifs"),
        rounded_mean("delivery_delay_days").alias("retard_moyen_livraison"),
    )


def score_distribution(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("nb_lignes"), F.count_distinct("review_id").alias("nb_avis_distincts"))
        .orderBy(*_asc("review_score"))
    )


def satisfaction_by_month(mart: Mart) -> DataFrame:
    df = with_dimensions(mart, time=("year", "month"))
    return df.groupBy("year", "month").agg(*satisfaction()).orderBy(*_asc("year", "month"))


def time_drilldown(mart: Mart) -> DataFrame:
    df = with_dimensions(mart, time=("year", "quarter", "month"))
    return df.groupBy("year", "quarter", "month").agg(*satisfaction()).orderBy(*_asc("year", "quarter", "month"))


def _by_mean(df: DataFrame, *group: str) -> DataFrame:
    return df.orderBy(F.col("note_moyenne").asc_nulls_last(), *_asc(*group))


def satisfaction_by_category(mart: Mart, min_reviews: int = 20) -> DataFrame:
    df = with_dimensions(mart, produit=("product_category_name_english",))
    out = (
        df.groupBy(F.col("product_category_name_english").alias("categorie_produit"))
        .agg(*satisfaction())
        .where(F.col("nombre_avis") >= min_reviews)
    )
    return _by_mean(out, "categorie_produit")


def category_rollup(mart: Mart) -> DataFrame:
    """Per category plus a TOTAL_GENERAL row computed from fact rows.

    The total is an ungrouped aggregate of the fact itself (no join needed),
    so it exists even for an empty fact, and a review counts once in it
    however many categories it spans.
    """
    df = with_dimensions(mart, produit=("product_category_name_english",))
    cats = df.groupBy(F.col("product_category_name_english").alias("categorie_produit")).agg(*satisfaction())
    total = _grand_total(mart).select(F.lit(TOTAL_LABEL).alias("categorie_produit"), "*")
    return cats.unionByName(total).orderBy(*_asc("categorie_produit"))


def satisfaction_by_region(mart: Mart) -> DataFrame:
    df = with_dimensions(mart, client=("customer_state",))
    out = df.groupBy(F.col("customer_state").alias("region_client")).agg(*satisfaction())
    return _by_mean(out, "region_client")


def satisfaction_by_delivery(mart: Mart) -> DataFrame:
    df = mart.f_avis.select("review_id", "review_score", delivery_status().alias("statut_livraison"))
    return _by_mean(df.groupBy("statut_livraison").agg(*satisfaction()), "statut_livraison")


def _within_year(mart: Mart, year: int) -> DataFrame:
    """Fact rows whose time_key lies in the key range of ``year``'s dates.

    The range comes from the date dimension (one row per day, one small
    job) and reaches the Parquet scan as a plain filter.  The stored fact is
    sorted by time_key, so row groups outside the year are skipped.  The
    range is only a pre-filter: the join to d_temps still applies the year.
    """
    lo, hi = mart.d_temps.where(F.col("year") == year).agg(F.min("time_key"), F.max("time_key")).first()
    if lo is None:
        return mart.f_avis.limit(0)
    return mart.f_avis.where(F.col("time_key").between(int(lo), int(hi)))


def dice(mart: Mart, year: int = 2018, states: Sequence[str] = ("SP", "RJ", "MG"), min_reviews: int = 20) -> DataFrame:
    """Mean score by year, state and category for one year and a set of states.

    The filters sit on dimension columns; Catalyst pushes them below the joins
    (and into the Parquet scan of a denormalized fact).
    """
    if "year" not in mart.f_avis.columns:
        mart = mart.replace(f_avis=_within_year(mart, year))
    df = with_dimensions(mart, time=("year",), client=("customer_state",), produit=("product_category_name_english",))
    out = (
        df.where(
            (F.col("year") == year)
            & F.col("customer_state").isin(list(states))
            & F.col("product_category_name_english").isNotNull()
        )
        .groupBy(
            "year",
            F.col("customer_state").alias("region_client"),
            F.col("product_category_name_english").alias("categorie_produit"),
        )
        .agg(*satisfaction())
        .where(F.col("nombre_avis") >= min_reviews)
    )
    return _by_mean(out, "year", "region_client", "categorie_produit")


SELLER = ("seller_id", "seller_city", "seller_state")


def _seller_scores(mart: Mart, min_reviews: int) -> DataFrame:
    df = with_dimensions(mart, vendeur=SELLER)
    return df.groupBy(*SELLER).agg(*satisfaction()).where(F.col("nombre_avis") >= min_reviews)


def lowest_rated_sellers(mart: Mart, min_reviews: int = 10, k: int = 10) -> DataFrame:
    """The k lowest rounded means among sellers with enough reviews (a top-k report)."""
    return _by_mean(_seller_scores(mart, min_reviews), *SELLER).limit(k)


def satisfaction_by_comment(mart: Mart) -> DataFrame:
    df = mart.f_avis.select("review_id", "review_score", "comment_length", comment_type().alias("type_avis"))
    out = df.groupBy("type_avis").agg(
        *satisfaction(), rounded_mean("comment_length").alias("longueur_moyenne_commentaire")
    )
    return _by_mean(out, "type_avis")


def multi_version_customer(d_client: DataFrame) -> DataFrame:
    """All rows of one customer_id that has several rows (the smallest such id)."""
    ids = (
        d_client.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.min("customer_id").alias("customer_id"))
    )
    return d_client.join(F.broadcast(ids), "customer_id", "left_semi").select(*d_client.columns).orderBy("client_key")


# ---------------------------------------------------------------- further reports


def delivery_status_by_category(mart: Mart) -> DataFrame:
    df = with_dimensions(mart, produit=("product_category_name_english",), fact_columns=("review_id", "review_score", "delivery_delay_days"))
    out = df.groupBy(
        F.col("product_category_name_english").alias("categorie_produit"),
        delivery_status().alias("statut_livraison"),
    ).agg(*satisfaction())
    return out.orderBy(*_asc("categorie_produit", "note_moyenne", "statut_livraison"))


def monthly_satisfaction_by_region(mart: Mart) -> DataFrame:
    df = with_dimensions(mart, time=("year", "month"), client=("customer_state",))
    out = df.groupBy("year", "month", F.col("customer_state").alias("region_client")).agg(*satisfaction())
    return out.orderBy(*_asc("year", "month", "region_client"))


def _per_review(df: DataFrame, *group: str) -> DataFrame:
    """One row per group and review: the sum and number of its scores."""
    return df.groupBy(*group, "review_id").agg(F.sum("review_score").alias("_sum"), F.count("review_score").alias("_n"))


def _summed_satisfaction() -> list[Column]:
    """The measures of ``satisfaction`` from ``_per_review`` rows."""
    return [rounded_ratio(F.sum("_sum"), F.sum("_n")).alias("note_moyenne"), F.count_distinct("review_id").alias("nombre_avis")]


def time_rollup(mart: Mart) -> DataFrame:
    """Month, quarter, year and grand-total rows, each computed from fact rows.

    Rows are summed per month and review before they are expanded to the levels; the
    grand total is an ungrouped aggregate so it exists even for an empty fact.
    """
    periods = ["year", "quarter", "month"]
    df = with_dimensions(mart, time=periods)
    levels = (
        _per_review(df, *periods)
        .groupingSets([periods[:n] for n in (1, 2, 3)], *periods)
        .agg(*_summed_satisfaction(), F.grouping_id().alias("_gid"))
    )
    niveau = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter").otherwise("year")
    levels = levels.select(niveau.alias("niveau"), "year", "quarter", "month", "note_moyenne", "nombre_avis")
    total = _grand_total(mart).select(
        F.lit("total").alias("niveau"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("month"),
        "note_moyenne",
        "nombre_avis",
    )
    return levels.unionByName(total).orderBy(*_asc("year", "quarter", "month"))


def region_category_cube(mart: Mart) -> DataFrame:
    """Every (state, category) combination with all subtotals, from fact rows."""
    df = with_dimensions(mart, client=("customer_state",), produit=("product_category_name_english",))
    df = df.withColumnsRenamed({"customer_state": "region_client", "product_category_name_english": "categorie_produit"})
    both = ["region_client", "categorie_produit"]
    cube = (
        _per_review(df, *both)
        .groupingSets([both, both[:1], both[1:]], *both)
        .agg(*_summed_satisfaction(), F.grouping("region_client").alias("_r"), F.grouping("categorie_produit").alias("_c"))
    )
    cube = cube.select(
        "region_client",
        "categorie_produit",
        (F.col("_r") == 1).alias("all_regions"),
        (F.col("_c") == 1).alias("all_categories"),
        "note_moyenne",
        "nombre_avis",
    )
    total = _grand_total(mart).select(
        F.lit(None).cast("string").alias("region_client"),
        F.lit(None).cast("string").alias("categorie_produit"),
        F.lit(True).alias("all_regions"),
        F.lit(True).alias("all_categories"),
        "note_moyenne",
        "nombre_avis",
    )
    return cube.unionByName(total).orderBy(
        "all_regions", "all_categories", *_asc("region_client", "categorie_produit")
    )


def lowest_rated_sellers_by_state(mart: Mart, min_reviews: int = 10, k: int = 3) -> DataFrame:
    """Top-k per seller state.

    The rank filter lets Spark insert a partial top-k before the shuffle, so
    each task sends at most k rows per state.
    """
    w = Window.partitionBy("seller_state").orderBy(F.col("note_moyenne").asc_nulls_last(), *_asc("seller_id", "seller_city"))
    ranked = _seller_scores(mart, min_reviews).withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= k)
    return ranked.select(
        "seller_state", F.col("rang").cast("int"), "seller_id", "seller_city", "note_moyenne", "nombre_avis"
    ).orderBy(*_asc("seller_state", "rang"))


def category_rank_by_year(mart: Mart, min_reviews: int = 20) -> DataFrame:
    """Rank categories within each purchase year, lowest mean first, ties share a rank.

    The window runs over the aggregated (year, category) rows, whose number is
    bounded by the category vocabulary per year.
    """
    df = with_dimensions(mart, time=("year",), produit=("product_category_name_english",))
    groups = (
        df.groupBy("year", F.col("product_category_name_english").alias("categorie_produit"))
        .agg(*satisfaction())
        .where(F.col("nombre_avis") >= min_reviews)
    )
    w = Window.partitionBy("year").orderBy(F.col("note_moyenne").asc_nulls_last())
    return groups.select(
        "year", "categorie_produit", F.rank().over(w).cast("int").alias("rang"), "note_moyenne", "nombre_avis"
    ).orderBy(*_asc("year", "rang", "categorie_produit"))


def late_delivery_rate_by_seller(mart: Mart, min_reviews: int = 10) -> DataFrame:
    df = with_dimensions(mart, vendeur=SELLER, fact_columns=("review_id", "review_score", "delivery_delay_days"))
    delay = F.col("delivery_delay_days")
    out = (
        df.groupBy(*SELLER)
        .agg(
            rounded_ratio(F.count_if(delay > 0) * 100, F.count(delay)).alias("taux_retard"),
            rounded_mean(delay).alias("retard_moyen"),
            *satisfaction(),
        )
        .where(F.col("nombre_avis") >= min_reviews)
    )
    return out.orderBy(F.col("taux_retard").desc_nulls_last(), *_asc(*SELLER))


def days_to_review_histogram(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("days_to_review")
        .agg(F.count(F.lit(1)).alias("nb_lignes"), *satisfaction())
        .orderBy(*_asc("days_to_review"))
    )


def score_by_delay_days(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("delivery_delay_days")
        .agg(F.count(F.lit(1)).alias("nb_lignes"), *satisfaction())
        .orderBy(*_asc("delivery_delay_days"))
    )


# ---------------------------------------------------------------- added reports


def seller_monthly_trend(mart: Mart) -> DataFrame:
    """Per seller and purchase month: mean score, reviews and the change from the seller's previous month.

    The window runs over one seller's months, a count bounded by the calendar.
    """
    df = with_dimensions(mart, time=("year", "month"), vendeur=SELLER)
    monthly = df.groupBy(*SELLER, "year", "month").agg(*satisfaction())
    w = Window.partitionBy(*SELLER).orderBy("year", "month")
    previous = F.lag("note_moyenne").over(w)
    return monthly.select(
        *SELLER,
        "year",
        "month",
        "note_moyenne",
        "nombre_avis",
        F.round(F.col("note_moyenne") - previous, 2).alias("variation"),
    ).orderBy(*_asc(*SELLER, "year", "month"))


def repeat_customer_satisfaction(mart: Mart) -> DataFrame:
    """Mean score of persons with one reviewed order against persons with several.

    A person is a customer_unique_id of the customer version the fact row
    refers to.  The per-person order count is an aggregate (combined
    map-side) joined back by person.
    """
    df = with_dimensions(mart, client=("customer_unique_id",), fact_columns=("review_id", "review_score", "order_id"))
    orders = df.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("_orders"))
    labelled = df.join(orders, "customer_unique_id").withColumn(
        "type_client", F.when(F.col("_orders") > 1, F.lit("Plusieurs commandes")).otherwise(F.lit("Une commande"))
    )
    out = labelled.groupBy("type_client").agg(
        *satisfaction(), F.count_distinct("customer_unique_id").alias("nb_clients")
    )
    return _by_mean(out, "type_client")


def category_delay_gap(mart: Mart, min_reviews: int = 20) -> DataFrame:
    """Per English category: mean score of late deliveries, of early ones, and the gap.

    Only categories with at least ``min_reviews`` distinct reviews on both
    sides are kept; largest gap first.
    """
    df = with_dimensions(mart, produit=("product_category_name_english",), fact_columns=("review_id", "review_score", "delivery_delay_days"))
    sides = df.withColumn("side", F.signum("delivery_delay_days")).withColumnRenamed("product_category_name_english", "categorie_produit")

    def measures(side: int, name: str) -> list[Column]:
        on = F.col("side") == side
        return [
            rounded_ratio(F.sum(F.when(on, F.col("_sum"))), F.sum(F.when(on, F.col("_n")))).alias(f"note_{name}"),
            F.count(F.when(on, F.col("review_id"))).alias(f"nombre_avis_{name}"),
        ]

    # One row per category, side and review, so counting rows counts distinct reviews.
    out = _per_review(sides, "categorie_produit", "side").groupBy("categorie_produit").agg(*measures(1, "retard"), *measures(-1, "en_avance"))
    kept = out.where((F.col("nombre_avis_retard") >= min_reviews) & (F.col("nombre_avis_en_avance") >= min_reviews))
    return kept.select(
        "categorie_produit",
        "note_retard",
        "nombre_avis_retard",
        "note_en_avance",
        "nombre_avis_en_avance",
        F.round(F.col("note_en_avance") - F.col("note_retard"), 2).alias("ecart"),
    ).orderBy(F.col("ecart").desc_nulls_last(), *_asc("categorie_produit"))
