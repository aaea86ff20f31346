"""Approximate nearest neighbours by inner product, with one searchable graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.llm.neighbour_graph import NeighbourGraph
from review_mart.llm.stored import stored

#: Distinct vectors of a shard, and queries that visit it together.
SHARD, QUERIES = 10_000, 20_000
#: Nearest candidates that a search keeps at first; at least twice the neighbours asked for.
BEAM = 120
#: Share of the true neighbours within its shard that a search has to find; the beam widens until it does.
RECALL = 0.95


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def usable(vector: str) -> Column:
    """Not null, zero or holding a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _build(rows: pa.Table, k: int) -> pa.Table:
    """A shard's graph as one row, with the beam that its searches need."""
    graph = NeighbourGraph.built(_matrix(rows.column("embedding")))
    beam = pa.array([graph.beam_reaching(RECALL, k, max(BEAM, 2 * k))], pa.int32())
    return pa.table({"shard": rows.column("shard").slice(0, 1), "nodes": [_packed(rows)], "links": [graph.links_as_bytes()], "beam": beam})


def _packed(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as writer:
        writer.write_table(rows)
    return out.getvalue().to_pybytes()


def _search(graphs: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows that one shard has for each query of a block."""
    out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if graphs.num_rows and queries.num_rows:
        nodes = pa.ipc.open_stream(graphs.column("nodes")[0].as_py()).read_all()
        vectors, ids = _matrix(nodes.column("embedding")), nodes.column("ids").combine_chunks()
        first, id_ = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
        asked, query = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
        near = NeighbourGraph.from_bytes(vectors, graphs.column("links")[0].as_py()).nearest(query, graphs.column("beam")[0].as_py())
        for one, vector, found in zip(asked, query.astype(float), near, strict=True):
            found = found[found >= 0]
            score = np.einsum("cd,d->c", vectors[found].astype(float), vector)
            copies = first[found + 1] - first[found]
            id_of = id_[np.repeat(first[found] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
            score = np.repeat(score, copies)[id_of != one]
            id_of = id_of[id_of != one]
            top = np.lexsort((id_of, -score))[:k]
            out["query_id"].append(np.full(len(top), one))
            out["vec_id"].append(id_of[top])
            out["score"].append(score[top])
    return pa.table({c: np.concatenate(x) if x else np.zeros(0, float if c == "score" else np.int64) for c, x in out.items()})


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows found nearest to every row that fulfils ``queries``: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding.  The score is the inner product in double
    precision; ties go to the smaller vec_id, and a query is no neighbour of its own.
    Vectors that are null, zero, or hold a null or non-finite component take no part, nor
    do those of another length than most.  A repeated vec_id counts once for each
    different vector.

    Equal vectors are one node of the graph.  Of their ids the ``k + 1`` smallest are
    kept, since no result can name another one.  Queries visit every shard in blocks.
    Each shard compares some searches with brute force and widens their beam until they
    find 95% of the true neighbours.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    length = rows.agg(F.mode(F.size("embedding"))).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(length)).distinct()
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    nodes = stored(nodes, "distinct-vectors")
    asked = stored(rows.where(queries), "query-vectors")
    shards, blocks = nodes.count() // SHARD + 1, asked.count() // QUERIES + 1

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    graphs = dealt.groupBy("shard").applyInArrow(lambda rows: _build(rows, k), "shard int, nodes binary, links binary, beam int")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = found.applyInArrow(lambda graph, query: _search(graph, query, k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
