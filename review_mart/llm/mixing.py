"""Mixing sources to target weights by capped water-filling.

Every source may be repeated at most ``max_epochs`` times.  A source whose share
would exceed that is clamped, and the words it leaves over go to the others in
proportion to their weights until no target is above its cap.  A target is then met
by whole repetitions of the source and a seeded sample for the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.llm.stored import stored
from review_mart.operators.keys import with_running_sum

WORD = r"[^\x20\x09-\x0D]+"


def words_in(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's place in the seeded order in which its source is sampled."""
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in order of code point, null last, take the weights in turn.  The window
    sorts them by how soon they reach their cap: ``level`` is the words per unit of
    weight that remain for a source and all that fill up later, and its largest
    value is the final water level.  The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    later = soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
        .withColumn("before", F.sum("source_size").over(by_name) - F.col("source_size"))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "before", "target")
    )


def mixing_plan(sized: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """One row per source: its size, target, whole repetitions and the last draw of its sample.

    ``sized`` has source, size and draw.  The running sum is taken over a range
    partitioned sort, so a source with a third of all documents is spread over tasks.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    sources = stored(
        sources.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int")), "mix-sources"
    )
    running = with_running_sum(sized.select("source", "draw", "size"), "size", ["source", "draw"], "upto", label="mix-order")
    part = F.col("target") - F.col("whole") * F.col("source_size")
    sampled = (
        running.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("upto") - F.col("before") - F.col("size") / 2 < part)
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
        .withColumnRenamed("source", "of")
    )
    plan = sources.join(sampled, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "before")
    return stored(plan, "mix-plan")


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan. Spark broadcasts the plan if its measured size allows."""
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    )


def mixing_report(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken, copies.

    Sizes count words; a null or empty text has none and adds none.  A null source is a
    source of its own.  Rows that repeat a doc_id are sampled together.  An empty table
    gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", words_in("text").alias("size"), draw(seed).alias("draw")), "mix-sizes")
    return _copies(sized, mixing_plan(sized, weights, max_epochs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed documents themselves, each as often as the mix takes it; all columns stay."""
    sized = stored(docs.select("source", words_in("text").alias("size"), draw(seed).alias("draw")), "mix-sizes")
    rows = docs.select(F.struct("*").alias("doc"), "source", draw(seed).alias("draw"))
    chosen = _copies(rows, mixing_plan(sized, weights, max_epochs)).where("copies > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
