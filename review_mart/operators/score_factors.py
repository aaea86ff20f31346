"""What seller, category, region and delivery each add to a review's score.

A seller of fragile goods to remote regions gets low scores for reasons of its own and for
others.  The fit gives every level of every factor an effect, so that the effects together come
closest to the scores, large effects being discouraged.

Sellers grow with the data, the other levels don't.  Given the effects of the others, a
seller's own follows from its rows alone.  Sellers are therefore eliminated from the
equations with sums that Spark computes, and the driver solves exactly for the few
hundred other levels.  There are no iterations over the fact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.functions import delivery_status
from review_mart.operators.reports import with_dimensions
from review_mart.session import scratch_path
from review_mart.sources.mart_store import Mart

FACTORS = ("categorie", "region", "livraison")
RESULT = "facteur string, niveau string, nb_lignes long, note_moyenne double, note_ajustee double"


def satisfaction_factors(mart: Mart, restraint: float = 10.0) -> DataFrame:
    """(facteur, niveau, nb_lignes, note_moyenne, note_ajustee): plain mean and mean freed of the other factors.

    The effects minimise squared errors plus ``restraint`` times their own squares, and
    each factor's effects, weighted by rows, sum to zero.  Rows without a score don't count.
    """
    spark = mart.f_avis.sparkSession
    rows = with_dimensions(mart, client=["customer_state"], produit=["product_category_name_english"], vendeur=["seller_id"], fact_columns=["review_score", "delivery_delay_days"])
    levels = {"vendeur": F.col("seller_id"), "categorie": F.col("product_category_name_english"), "region": F.col("customer_state"), "livraison": delivery_status()}
    cells = (
        rows.where("review_score is not null")
        .groupBy(*[c.alias(name) for name, c in levels.items()])
        .agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").cast("double").alias("points"))
    )
    path = scratch_path(spark, "score-cells")
    cells.write.parquet(path)
    cells = spark.read.schema(cells.schema).parquet(path)

    # Categories x regions x delivery labels: a bounded table.
    few = cells.groupBy(*FACTORS).agg(F.sum("n").alias("n"), F.sum("points").alias("points")).collect()
    if not few:
        return spark.createDataFrame([], RESULT)
    mean = sum(r.points for r in few) / sum(r.n for r in few)
    names = sorted({(f, r[f]) for r in few for f in FACTORS}, key=lambda x: (x[0], x[1] is None, x[1] or ""))
    place = {name: k for k, name in enumerate(names)}
    size = len(names)
    count, points, matrix = np.zeros(size), np.zeros(size), restraint * np.eye(size)
    for r in few:
        at = [place[f, r[f]] for f in FACTORS]
        count[at] += r.n
        points[at] += r.points
        matrix[np.ix_(at, at)] += r.n

    weight = 1 / (F.col("rows") + restraint)
    sellers = cells.groupBy("vendeur").agg(F.sum("n").alias("rows"), F.sum("points").alias("points")).withColumn("excess", F.col("points") - mean * F.col("rows"))
    used = F.inline(F.array(*[F.struct(F.lit(f).alias("facteur"), F.col(f).alias("niveau"), "n") for f in FACTORS]))
    uses = cells.select("vendeur", used).groupBy("vendeur", "facteur", "niveau").agg(F.sum("n").alias("n")).join(sellers, "vendeur")
    both = uses.select("vendeur", "facteur", "niveau", (weight * F.col("n")).alias("share")).join(
        uses.select("vendeur", F.col("facteur").alias("facteur_2"), F.col("niveau").alias("niveau_2"), F.col("n").alias("n_2")), "vendeur"
    )
    for r in both.groupBy("facteur", "niveau", "facteur_2", "niveau_2").agg(F.sum(F.col("share") * F.col("n_2")).alias("s")).collect():
        matrix[place[r.facteur, r.niveau], place[r.facteur_2, r.niveau_2]] -= r.s
    by_rows, by_excess = np.zeros(size), np.zeros(size)
    for r in uses.groupBy("facteur", "niveau").agg(F.sum(weight * F.col("n") * F.col("rows")).alias("a"), F.sum(weight * F.col("n") * F.col("excess")).alias("b")).collect():
        by_rows[place[r.facteur, r.niveau]], by_excess[place[r.facteur, r.niveau]] = r.a, r.b
    squares, product = sellers.agg(F.sum(weight * F.col("rows") ** 2), F.sum(weight * F.col("rows") * F.col("excess"))).first()

    # One more equation, and one more unknown, for each factor whose effects sum to zero.
    sums = np.array([[n * (f == of) for (f, _), n in zip(names, count, strict=True)] for of in FACTORS])
    left = np.block([[matrix, sums.T, -by_rows[:, None]], [sums, np.zeros((3, 4))], [-by_rows[None], np.zeros((1, 3)), np.array([[-squares]])]])
    solved = np.linalg.solve(left, np.concatenate([points - mean * count - by_excess, np.zeros(3), [-product]]))
    effect, shift = solved[:size], float(solved[-1])

    known = spark.createDataFrame(
        [(f, level, int(n), float(p / n), float(mean + e), float(e)) for (f, level), n, p, e in zip(names, count, points, effect, strict=True)], f"{RESULT}, effect double"
    )
    same = (uses.facteur == known.facteur) & uses.niveau.eqNullSafe(known.niveau)
    explained = uses.join(F.broadcast(known), same).groupBy("vendeur", "rows", "points", "excess").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    own = weight * (F.col("excess") - F.col("explained") - shift * F.col("rows"))
    adjusted = explained.select(
        F.lit("vendeur").alias("facteur"), F.col("vendeur").alias("niveau"), F.col("rows").alias("nb_lignes"), (F.col("points") / F.col("rows")).alias("note_moyenne"), (mean + own).alias("note_ajustee")
    )
    return known.drop("effect").unionByName(adjusted)
