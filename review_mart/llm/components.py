"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.stored import stored


def _starred(edges: DataFrame) -> DataFrame:
    """Tie every neighbour of a node, and the node, to the smallest of them.

    ``edges`` has (node, other); the result has each edge once, from larger to smaller.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    tied = edges.join(least, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return tied.where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, other); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of rounds
    grows with the logarithm of the graph's size, and rows never exceed the edges.
    """
    edges = edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        edges = stored(_starred(large), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 40))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state
