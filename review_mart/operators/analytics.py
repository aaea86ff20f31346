"""Approximate reports, the delay/score regression and the negative-review model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.functions import rounded_mean, rounded_ratio
from review_mart.operators.reports import with_dimensions
from review_mart.sources.mart_store import Mart


def approx_satisfaction_by_category(mart: Mart, rsd: float = 0.02) -> DataFrame:
    """Exact mean score per English category with a HyperLogLog++ distinct review count.

    The sketch merges map-side, so no task ever holds a group's review ids;
    ``rsd`` 0.02 keeps each count within 5% far more often than 19 times in 20.
    """
    df = with_dimensions(mart, produit=("product_category_name_english",))
    return (
        df.groupBy(F.col("product_category_name_english").alias("categorie_produit"))
        .agg(
            rounded_mean("review_score").alias("note_moyenne"),
            F.approx_count_distinct("review_id", rsd).alias("nombre_avis"),
        )
        .orderBy(F.col("note_moyenne").asc_nulls_last(), F.col("categorie_produit").asc_nulls_last())
    )


def approx_global_kpis(fact: DataFrame, rsd: float = 0.008) -> DataFrame:
    """global_kpis with a sketch-based distinct review count (within 2% at 95%)."""
    n = F.count(F.lit(1))
    return fact.agg(
        n.alias("nb_lignes_faits"),
        F.approx_count_distinct("review_id", rsd).alias("nb_avis_distincts"),
        rounded_mean("review_score").alias("note_moyenne"),
        rounded_ratio(F.sum("is_positive_review") * 100, n).alias("taux_avis_positifs"),
        rounded_ratio(F.sum("is_negative_review") * 100, n).alias("taux_avis_negatifs"),
        rounded_mean("delivery_delay_days").alias("retard_moyen_livraison"),
    )


def delay_score_regression(fact: DataFrame) -> DataFrame:
    """Least-squares line score = intercept + slope * delay over fact rows with both values.

    One pass of mergeable moment aggregates; NULL coefficients when fewer than
    two rows are used or the delay never varies.
    """
    used = fact.where(F.col("review_score").isNotNull() & F.col("delivery_delay_days").isNotNull()).select(
        F.col("delivery_delay_days").cast("double").alias("x"), F.col("review_score").cast("double").alias("y")
    )
    stats = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(fit, F.col("sxy") / F.col("sxx"))
    return stats.select(
        "n",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )
