"""The best documents for each search item, by weighted terms.

A term's impact on a document and its weight are whole numbers, so a score is a matrix
product: impacts of a tile of documents times weights of a tile of items.  Both tiles
hold only terms that occur on both sides, and are multiplied as doubles by BLAS.  No sum of a
tile reaches 2^53, so every score is exact and equal scores are really equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_mart.llm.decontamination import Lookup
from review_mart.llm.words import TERMS, Words, sliced, words_of

#: Bytes of item texts held at once; a larger set of items is searched in several passes.
ITEM_BYTES = 8 << 20
#: Items, documents and terms of a tile.
ITEMS, DOCUMENTS, WIDTH = 256, 1024, 8192
#: An impact is below this.
IMPACT = 1_000_000
#: Tasks whose lists of best documents are merged by one task.
MERGED = 1_000


@dataclass
class Items:
    """Item ``row[j]`` has term ``term[j]``, a place in the sorted ``code``; rows ascend."""

    ids: pa.Array
    code: np.ndarray
    row: np.ndarray
    term: np.ndarray


def _items(table: pa.Table) -> Items:
    words = words_of(table.column("text").combine_chunks(), lower=True, kinds=TERMS)
    code, term = np.unique(words.code, return_inverse=True)
    row, term = np.divmod(np.unique(words.row * max(1, len(code)) + term), max(1, len(code)))
    return Items(table.column("item_id").combine_chunks(), code, row, term)


def _uses(words: Words, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of uses of each known term of each text, by row."""
    at, term = lookup.find(words.code)
    size = max(1, len(lookup.known))
    pair, uses = np.unique(words.row[at] * size + term, return_counts=True)
    return pair // size, pair % size, uses


def _statistics(docs: DataFrame, code: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents with any term, and all terms with repeats."""
    lookup = Lookup(code)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(code) + 2, np.int64)
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"), lower=True, kinds=TERMS)
            total[:-2] += np.bincount(_uses(words, lookup)[1], minlength=len(code))
            total[-2:] += np.count_nonzero(np.diff(words.first)), len(words.code)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(code) + 2, np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total[:-2], int(total[-2]), int(total[-1])


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The rarer a term, the more it weighs; a whole number from 0 to 44,000."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


class Scorer:
    """Scores tiles of documents against all items."""

    def __init__(self, items: Items, weight: np.ndarray, documents: int, terms: int, length_share: int) -> None:
        self.items, self.weight, self.lookup = items, weight, Lookup(items.code)
        self.documents, self.terms, self.length_share = documents, terms, length_share

    def impacts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and impact; the more often a term occurs, and the shorter the text, the higher."""
        row, term, uses = _uses(words, self.lookup)
        size = np.diff(words.first).astype(object)  # Python's numbers: the product may pass 64 bits
        norm = (100 - self.length_share + size * (self.length_share * self.documents) // max(1, self.terms)).astype(np.int64)
        return row, term, IMPACT * 1000 * uses // (1000 * uses + 8 * norm[row])

    def tiles(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> Iterator[tuple[int, np.ndarray]]:
        """First item of each tile of items, and the scores of all rows for it."""
        count = len(self.items.ids)
        seen = np.zeros(len(self.items.code), bool)
        seen[term] = True
        for low in range(0, count, ITEMS):
            high = min(count, low + ITEMS)
            part = slice(*np.searchsorted(self.items.row, [low, high]))
            item, wanted = self.items.row[part] - low, self.items.term[part]
            item, wanted = item[seen[wanted]], wanted[seen[wanted]]
            shared = np.unique(wanted)
            place = np.full(len(self.items.code), -1)
            place[shared] = np.arange(len(shared))
            scores = np.zeros((rows, high - low), np.int64)
            for left in range(0, len(shared), WIDTH):
                # WIDTH terms of at most 44,000 x 1,000,000 each stay below 2^53.
                size = min(WIDTH, len(shared) - left)
                impacts, weights = np.zeros((rows, size)), np.zeros((size, high - low))
                here = (place[term] >= left) & (place[term] < left + size)
                impacts[row[here], place[term[here]] - left] = impact[here]
                here = (place[wanted] >= left) & (place[wanted] < left + size)
                weights[place[wanted[here]] - left, item[here]] = self.weight[wanted[here]]
                scores += (impacts @ weights).astype(np.int64)
            yield low, scores


class Best:
    """The ``k`` best documents of each item so far, ties by smaller id."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.bar = k, np.ones(items, np.int64)
        self.table: pa.Table | None = None

    def add(self, first: int, scores: np.ndarray, ids: pa.Array) -> None:
        """Take from a tile all that reach the tile's and the item's k-th best score, equal ones included."""
        bar = self.bar[first : first + scores.shape[1]]
        if len(scores) > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=0)[-self.k])
        row, item = np.nonzero(scores >= bar)
        if not len(row):
            return
        new = pa.table({"item": pa.array(item + first), "score": pa.array(scores[row, item]), "doc_id": ids.take(pa.array(row))})
        table = pa.concat_tables([self.table, new]) if self.table else new
        table = table.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]).combine_chunks()
        item = table.column("item").to_numpy()
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        last = np.flatnonzero(nth == self.k - 1)
        self.bar[item[last]] = table.column("score").to_numpy()[last]
        self.table = table.filter(pa.array(nth < self.k))


def _ranked(found: DataFrame, *groups: str, k: int) -> DataFrame:
    best = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, length_share: int = 90) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for every item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z
    count as a-z.  An item's repeated terms count once.  ``length_share`` percent of the
    length norm follow the document's length.  Equal scores rank by ascending doc_id, and
    documents that score 0 are left out, so an item may have fewer than ``k`` rows or none.

    Null and empty texts have no terms.  Documents without an id count in the statistics
    but are not ranked.  Repeated rows of either table each count and rank; other columns are
    ignored.  Terms are told apart by 64-bit hashes.  Items are held by every task, in
    blocks of ``ITEM_BYTES``; the documents are read twice for each block.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    texts = items.where(F.length("text") > 0).select("item_id", "text")
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    result = docs.sparkSession.createDataFrame([], f"{kinds}, score long, rank int")
    for block in range(blocks):
        held = _items(texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow())
        holding, documents, terms = _statistics(docs, held.code)
        scorer = Scorer(held, term_weights(holding, documents), documents, terms, length_share)

        def run(batches: Iterator[pa.RecordBatch], scorer: Scorer = scorer) -> Iterator[pa.RecordBatch]:
            ids = scorer.items.ids
            best = Best(len(ids), k)
            for batch in sliced(batches, "text"):
                for at in range(0, batch.num_rows, DOCUMENTS):
                    part = batch.slice(at, DOCUMENTS)
                    uses = scorer.impacts(words_of(part.column("text"), lower=True, kinds=TERMS))
                    for first, scores in scorer.tiles(*uses, part.num_rows):
                        best.add(first, scores, part.column("doc_id"))
            if best.table:
                item = best.table.column("item").combine_chunks()
                yield from best.table.append_column("item_id", ids.take(item)).select(["doc_id", "item_id", "score", "item"]).to_batches()

        found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, f"{kinds}, score long, item long")
        merged = _ranked(found.withColumn("merged_by", F.spark_partition_id() % MERGED), "item", "merged_by", k=k)
        result = result.unionByName(_ranked(merged, "item", k=k).drop("item", "merged_by"))
    return result.select("item_id", "rank", "doc_id", "score")
