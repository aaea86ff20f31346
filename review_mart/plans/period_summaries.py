"""Satisfaction over any span of months from small stored summaries.

Distinct reviews of two months can't be added up, as one review may have rows in both.
Each month's summary therefore keeps a sketch of its review ids; sketches of any months
merge into one.  New load batches of the fact extend the summaries, and rows loaded
before are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from review_mart.functions import rounded_ratio
from review_mart.session import read_if_written, scratch_path
from review_mart.sources import mart_store

LOG = "fact string, batches array<string>, path string, written_at timestamp_ntz"
SUMMARY = "mois date, nb_lignes long, points long, notes long, avis binary"
#: Registers of a sketch, as a power of two; its standard error is 0.8 percent.
SKETCH_BITS = 14


def summarised(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One summary per purchase month of the given fact rows."""
    months = F.broadcast(dates.select("time_key", F.trunc("date", "month").alias("mois")))
    return fact.select("time_key", "review_id", "review_score").join(months, "time_key").groupBy("mois").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.coalesce(F.sum("review_score"), F.lit(0)).alias("points"),
        F.count("review_score").alias("notes"),
        F.hll_sketch_agg("review_id", F.lit(SKETCH_BITS)).alias("avis"),
    )


def extend_summaries(spark: SparkSession, mart_root: str) -> DataFrame:
    """The mart's summaries, after adding the load batches they don't cover yet.

    Each extension writes a new, small table and then logs it with the batches in it, so a stopped run
    leaves the former summaries in use.  A rebuilt fact starts afresh.
    """
    paths, batches = mart_store.listed(spark, mart_root)
    log = f"{mart_root.rstrip('/')}/_period_summaries"
    last = read_if_written(spark, log, LOG).where(F.col("fact") == paths["f_avis"]).orderBy(F.desc("written_at")).first()
    covered = last.batches if last else []
    new = [b for b in batches or [] if b not in covered]
    if not new:
        return spark.read.schema(SUMMARY).parquet(last.path)
    mart = mart_store.read_mart(spark, mart_root, keep_batch=True)
    summaries = summarised(mart.f_avis.where(F.col(mart_store.BATCH_COLUMN).isin(new)), mart.d_temps)
    if last:
        summaries = spark.read.schema(SUMMARY).parquet(last.path).unionByName(summaries)
    merged = summaries.groupBy("mois").agg(*[F.sum(c).alias(c) for c in ("nb_lignes", "points", "notes")], F.hll_union_agg("avis").alias("avis"))
    path = scratch_path(spark, "period-summaries")
    merged.coalesce(1).write.parquet(path)
    row = (paths["f_avis"], [*covered, *new], path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(SUMMARY).parquet(path)


def satisfaction_for_any_period(summaries: DataFrame) -> DataFrame:
    """Rows, mean score and distinct reviews of every span between two months, from one summary per month.

    From each first month on, a running merge adds one month at a time.
    """
    starts = summaries.select(F.col("mois").alias("mois_debut"))
    so_far = Window.partitionBy("mois_debut").orderBy("mois")
    return (
        summaries.join(F.broadcast(starts), F.col("mois") >= F.col("mois_debut"))
        .select(
            "mois_debut",
            F.col("mois").alias("mois_fin"),
            F.sum("nb_lignes").over(so_far).alias("nb_lignes"),
            rounded_ratio(F.sum("points").over(so_far), F.sum("notes").over(so_far)).alias("note_moyenne"),
            F.hll_sketch_estimate(F.hll_union_agg("avis").over(so_far)).alias("nombre_avis"),
        )
        .orderBy("mois_debut", "mois_fin")
    )
