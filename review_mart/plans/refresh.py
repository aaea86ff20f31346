"""Full reload of the mart and incremental appends of reviews.

A full refresh rebuilds all six tables from staging into a new snapshot,
checks keys, foreign keys and text lengths on the written (unpublished)
tables, and only then publishes the snapshot.  Readers therefore see the old
mart or the complete new one.  Keys restart at 1; customer history is
replaced by first versions, as a full reload has always done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.operators import dimensions as dims
from review_mart.operators.fact import fact_reviews, for_reviews
from review_mart.operators.quality import foreign_key_check, key_profile, length_check, load_problems
from review_mart.schemas import REPORT_ORDER
from review_mart.sources.mart_store import (
    BATCH_COLUMN,
    Mart,
    clustered,
    current_snapshot,
    listed,
    new_snapshot_id,
    publish,
    read_mart,
    read_tables,
    snapshot_path,
    write_table,
)
from review_mart.sources.staging import Staging
from review_mart.plans.concurrent import run_concurrently
from review_mart.session import PACKED, release_scratch


class LoadRejected(RuntimeError):
    """The built mart failed a load check and was not published."""


def build_snapshot(spark: SparkSession, st: Staging, root: str, as_of: dt.date) -> tuple[str, dict[str, str]]:
    """Write all six tables of a new, unpublished snapshot.

    The five dimensions do not depend on each other, so their jobs are
    submitted together and share the cluster; the fact follows once they are
    written.
    """
    sid = new_snapshot_id()
    path = snapshot_path(root, sid)
    scratch: list[str] = []
    builders = {
        "d_client": lambda: dims.dim_customer(st.stg_customers, as_of, scratch),
        "d_produit": lambda: dims.dim_product_final(st.stg_products, st.stg_category_translation, scratch),
        "d_vendeur": lambda: dims.dim_seller(st.stg_sellers, scratch),
        "d_commande": lambda: dims.dim_order(st.stg_orders, scratch=scratch),
        "d_temps": lambda: dims.dim_date(st.stg_orders, scratch),
    }
    run_concurrently({name: (lambda n=name, b=build: write_table(b(), path, n)) for name, build in builders.items()})
    paths = {name: f"{path}/{name}" for name in builders}
    dim_mart = read_tables(spark, paths)
    write_table(fact_reviews(st, dim_mart, scratch=scratch), path, "f_avis")
    paths["f_avis"] = f"{path}/f_avis"
    # The keyed layouts were only needed to write the tables.
    release_scratch(spark, scratch)
    return sid, paths


def check_snapshot(mart: Mart) -> tuple[list[tuple[str, int]], dict[str, int]]:
    """Failed checks of a built mart (empty: fit to publish) and its row counts.

    Key, foreign-key and length checks run as one job; the key check's
    per-table aggregate also yields the row counts.
    """
    profile = key_profile(mart)
    problems = load_problems(
        profile.select("table_name", "nb_cles_nulles", "nb_cles_repetees"), foreign_key_check(mart), length_check(mart)
    )
    rows = problems.select("problem", "nb", F.lit(None).cast("long").alias("_rows")).unionByName(
        profile.select(F.col("table_name").alias("problem"), F.lit(None).cast("long").alias("nb"), F.col("nb_lignes").alias("_rows"))
    ).collect()
    found = [(r["problem"], r["nb"]) for r in rows if r["_rows"] is None]
    counts = {r["problem"]: r["_rows"] for r in rows if r["_rows"] is not None}
    return found, counts


def mart_full_refresh(spark: SparkSession, st: Staging, root: str, as_of: dt.date) -> DataFrame:
    """Rebuild, check and publish the whole mart; returns its row counts."""
    sid, paths = build_snapshot(spark, st, root, as_of)
    problems, counts = check_snapshot(read_tables(spark, paths))
    if problems:
        raise LoadRejected(f"mart snapshot {sid} not published: {problems}")
    publish(spark, root, sid, paths, "full_refresh", as_of)
    rows = [(name.upper(), int(counts.get(name.upper(), 0))) for name in REPORT_ORDER]
    return spark.createDataFrame(rows, "table_name string, nb_lignes bigint")


def write_fact_batch(spark: SparkSession, st: Staging, mart: Mart, reviews: DataFrame, fact: str, batch_id: str) -> None:
    """Write the fact rows of ``reviews`` as a load batch of the fact stored at ``fact``, for a later ``publish``.

    A restarted batch replaces its own partial output.  New keys start above the largest
    key of ``mart``'s fact, whose dimensions give the others.
    """
    start = int(mart.f_avis.agg(F.max("avis_key")).first()[0] or 0) + 1
    scratch: list[str] = []
    st, mart = for_reviews(st, mart, reviews, scratch)
    rows = fact_reviews(st, mart, start=start, scratch=scratch).withColumn(BATCH_COLUMN, F.lit(batch_id))
    clustered(rows).write.mode("overwrite").options(**PACKED).option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(fact)
    release_scratch(spark, scratch)


def review_fact_append(spark: SparkSession, st: Staging, root: str, reviews: DataFrame, batch_id: str) -> DataFrame:
    """Append the fact rows of a batch of reviews to the published mart; a batch that it has is skipped.

    The dimensions are not rebuilt.  The batch is written as its own ``load_batch``
    partition of the fact and then published.
    """
    base = current_snapshot(spark, root)
    paths, batches = listed(spark, root, base)
    if batches is None:
        batches = [r[0] for r in read_mart(spark, root, keep_batch=True).f_avis.select(BATCH_COLUMN).distinct().collect()]
    if batch_id not in batches:
        write_fact_batch(spark, st, read_mart(spark, root, snapshot_id=base), reviews, paths["f_avis"], batch_id)
        publish(spark, root, new_snapshot_id(), {}, "fact_append", base=base, batches=[*batches, batch_id])
    return read_mart(spark, root).f_avis
