"""The nearest sellers that would serve an area better than it is served today.

Places are points on a globe of ordinary space, sorted into cubes.  Everything
closer than half a cube's edge lies in one of the eight cubes around a point, so an area looks
there first.  Areas that find too few sellers look again in larger cubes.  Dense regions
are done with small cubes, and only remote areas ever search far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.functions import rounded_mean
from review_mart.operators.cause_reports import EARTH_RADIUS_KM, great_circle_km, zip_places
from review_mart.operators.fact import fact_key_lookup
from review_mart.session import scratch_path
from review_mart.sources.mart_store import Mart
from review_mart.sources.staging import Staging

#: Edges of the cubes in km; the eight last ones hold the whole globe.
EDGES = (8, 32, 128, 512, 2048, 26_000)


def _position(lat: str, lng: str, edge: int) -> list[Column]:
    """A place in space, counted in edges from the centre of the globe."""
    north, east = F.radians(lat), F.radians(lng)
    return [c * EARTH_RADIUS_KM / edge for c in (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))]


def nearest_better_sellers(st: Staging, mart: Mart, geolocation: DataFrame, min_reviews: int = 10, k: int = 3) -> DataFrame:
    """Per zip prefix and category: the ``k`` nearest sellers of that category with a better mean score.

    A seller counts from ``min_reviews`` reviews on, at its nearest place.  Areas and sellers
    without a known place take no part.
    """
    spark = mart.f_avis.sparkSession
    category = mart.d_produit.select("produit_key", F.col("product_category_name_english").alias("categorie_produit"))
    extra = ("customer_zip_code_prefix", "seller_zip_code_prefix")
    fact = _kept(fact_key_lookup(st, mart, extra=extra).select("produit_key", "seller_id", "review_id", "review_score", *extra).join(category, "produit_key"), "placed-fact")

    score = rounded_mean("review_score")
    sellers = fact.groupBy("seller_id").agg(score.alias("note_vendeur"), F.count_distinct("review_id").alias("reviews")).where(F.col("reviews") >= min_reviews)
    offers = (
        fact.select("seller_id", "categorie_produit").distinct()
        .join(sellers.drop("reviews"), "seller_id")
        .join(fact.select("seller_id", "seller_zip_code_prefix").distinct(), "seller_id")
        .join(zip_places(geolocation, "seller"), "seller_zip_code_prefix")
        .drop("seller_zip_code_prefix")
    )
    best = offers.groupBy("categorie_produit").agg(F.max("note_vendeur").alias("best"))
    areas = (
        fact.groupBy("customer_zip_code_prefix", "categorie_produit").agg(score.alias("note_zone"))
        .join(zip_places(geolocation, "customer"), "customer_zip_code_prefix")
        .join(best, "categorie_produit")
        .where(F.col("note_zone") < F.col("best"))
    )
    offers, waiting = _kept(offers, "seller-offers"), _kept(areas.drop("best"), "areas")

    area = ["customer_zip_code_prefix", "categorie_produit"]
    found = None
    for edge in EDGES:
        cubes = offers.select("*", *[F.floor(c).alias(name) for c, name in zip(_position("seller_lat", "seller_lng", edge), "xyz", strict=True)])
        looking = waiting
        for c, name in zip(_position("customer_lat", "customer_lng", edge), "xyz", strict=True):
            looking = looking.withColumn(name, F.explode(F.array(F.floor(c - 0.5), F.floor(c + 0.5))))
        # Merged, as Spark takes the areas for as small as their file and would broadcast them eightfold.
        pairs = (
            looking.join(cubes.hint("merge"), ["categorie_produit", *"xyz"])
            .where(F.col("note_vendeur") > F.col("note_zone"))
            .withColumn("distance_km", great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"))
        )
        # The nearest of each cube are picked where the cube was joined; only they are sent on.
        near = _nearest(_nearest(pairs, [*area, *"xyz"], k), area, k)
        # A straight line is shorter than the way over ground, so nothing nearer was missed.
        full = F.bool_or((F.col("rang") == k) & (F.col("distance_km") < edge / 2)).over(Window.partitionBy(*area))
        near = _kept(near.withColumn("full", full | F.lit(edge == EDGES[-1])), "near-sellers")
        done = near.where("full").drop("full")
        found = found.unionByName(done) if found else done
        if edge != EDGES[-1]:
            served = done.where(F.col("rang") == 1).select(*area)
            waiting = _kept(waiting.join(served.hint("merge"), area, "left_anti"), "areas")
            if waiting.isEmpty():
                break
    return found.select(*area, "rang", "seller_id", "distance_km", "note_vendeur", "note_zone").orderBy(*area, "rang")


def _nearest(pairs: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` nearest sellers of each group, each at its nearest place, with their ``rang``."""
    by_distance = Window.partitionBy(*group).orderBy("distance_km", "seller_id")
    sellers = pairs.groupBy(*group, "note_zone", "seller_id", "note_vendeur").agg(F.min("distance_km").alias("distance_km"))
    return sellers.withColumn("rang", F.row_number().over(by_distance)).where(F.col("rang") <= k)


def _kept(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several steps read, and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
