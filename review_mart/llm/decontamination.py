"""Finding test items inside training documents, edited copies included.

Three words in a row that hardly ever meet by chance are a seed.  Where a document has
a seed of a test item, the passage around it is aligned with the whole item by
Smith-Waterman, so changed, added or missing words lower the score but hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.words import Words, inside, runs_of, sliced, words_of

SEED_WORDS = 3
#: A seed's chance of turning up at a given place, if words came independently.
RARE = 1e-8
#: Words of test items held at once; a larger benchmark is searched in several passes.
ITEM_WORDS = 2_000_000
#: Passages aligned at once.
ALIGNED = 2_000


def _plain(column: pa.Array) -> Words:
    """Lower-cased words without ASCII punctuation."""
    words = words_of(pc.utf8_lower(column.cast(pa.string())), pieces=True)
    sign = words.data[words.start] if len(words.start) else np.zeros(0, np.uint8)
    kept = (sign >= 128) | (sign >= 48) & (sign < 58) | (sign >= 97) & (sign < 123) | (sign >= 65) & (sign < 91)
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return Words(words.data, words.start[kept], words.end[kept], first, words.code[kept])


class Lookup:
    """Finds which of many codes are among a few known ones."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = known
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(known)] = True

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(42)).astype(np.int64)

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``code`` that are known, and the first place of each in ``known`` (sorted)."""
        at = np.flatnonzero(self.maybe[self._slot(code)])
        found = np.searchsorted(self.known, code[at])
        same = self.known[np.minimum(found, len(self.known) - 1)] == code[at] if len(self.known) else np.zeros(0, bool)
        return at[same], found[same]


def _word_shares(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the test items occurs among all words of all documents."""
    lookup = Lookup(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in sliced(batches, "text"):
            code = _plain(batch.column("text")).code
            total += np.bincount(lookup.find(code)[1], minlength=len(total))
            total[-1] += len(code)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[found.word.to_numpy(np.int64)] = found.n
    return (counts[:-1] + 1) / (counts[-1] + 1)


@dataclass
class Items:
    """Test items: words, ids, and seeds as sorted codes with the item and place of each."""

    words: Words
    ids: pa.Array
    code: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _with_seeds(items: pa.Table, docs: DataFrame, least: float) -> Items:
    """Rare seeds are enough for an item if changed words cannot spoil all of them in a copy that scores ``least``.

    A changed word costs two points and one of the seeds that share no word.  A plainly
    worded item has too few of those, so all its seeds are used, common ones included.
    """
    words = _plain(items.column("text").combine_chunks())
    vocabulary, number = np.unique(words.code, return_inverse=True)
    share = np.log(_word_shares(docs, vocabulary))[number]
    at = inside(words, SEED_WORDS)
    chance = sum(share[at + k] for k in range(SEED_WORDS)) if len(at) else np.zeros(0)
    rare, item = chance < np.log(RARE), words.row[at]
    apart, end = np.zeros(items.num_rows), 0
    for start, of in zip(at[rare].tolist(), item[rare].tolist(), strict=True):
        if start >= end:
            apart[of] += 1
            end = start + SEED_WORDS
    at = at[rare | (apart <= np.diff(words.first) * (1 - least) / 2)[item]]
    code = runs_of(words.code, SEED_WORDS)[at]
    order = np.argsort(code, kind="stable")
    at = at[order]
    return Items(words, items.column("item_id").combine_chunks(), code[order], words.row[at], at - words.first[words.row[at]])


def align(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Best local alignment of each row's item and passage: 1 for an equal word, -1 for a changed, added or missing one.

    Rows are padded with zeros, which match nothing.
    """
    step = np.arange(passage.shape[1] + 1, dtype=np.int32)
    before, best = np.zeros((len(item), len(step)), np.int32), np.zeros(len(item), np.int32)
    for word in item.T:
        same = np.where((passage == word[:, None]) & (word[:, None] != 0), 1, -1)
        now = np.zeros_like(before)
        now[:, 1:] = np.maximum(np.maximum(before[:, :-1] + same, before[:, 1:] - 1), 0)
        before = np.maximum.accumulate(now + step, axis=1) - step
        best = np.maximum(best, before.max(axis=1))
    return best


def _padded(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    at = start[:, None] + np.arange(int((end - start).max()))
    return np.where(at < end[:, None], code[np.minimum(at, len(code) - 1)], np.uint64(0))


def _leaks(column: pa.Array, items: Items, seeds: Lookup, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and score of every leak in a text column."""
    words = _plain(column)
    at, seed = seeds.find(runs_of(words.code, SEED_WORDS))
    inner = words.row[at] == words.row[np.minimum(at + SEED_WORDS - 1, len(words.code) - 1)] if len(at) else np.zeros(0, bool)
    at, seed = at[inner], seed[inner]
    if not len(at):
        return at, at, np.zeros(0)
    many = np.searchsorted(items.code, items.code[seed], "right") - seed
    at, seed = np.repeat(at, many), np.repeat(seed, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    row, item, start = words.row[at], items.item[seed], at - items.place[seed]
    order = np.lexsort((start, item, row))
    row, item, start = row[order], item[order], start[order]
    length = np.diff(items.words.first)
    slack = length[item] // 3 + 3
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > slack[1:])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    row, item, slack = row[first], item[first], slack[first]
    begin = np.maximum(start[first] - slack, words.first[row])
    end = np.minimum(start[last] + length[item] + slack, words.first[row + 1])
    score = np.zeros(len(row))
    by_size = np.argsort(end - begin, kind="stable")
    at = 0
    while at < len(by_size):
        widest = max(1, int((end - begin)[by_size[min(at + ALIGNED, len(by_size)) - 1]]))
        some = by_size[at : at + max(1, min(ALIGNED, 500_000 // widest))]
        of = item[some]
        score[some] = align(_padded(items.words.code, items.words.first[of], items.words.first[of + 1]), _padded(words.code, begin[some], end[some])) / length[of]
        at += len(some)
    found = np.flatnonzero(score >= least)
    pair, inverse = np.unique(row[found] * len(length) + item[found], return_inverse=True)
    top = np.zeros(len(pair))
    np.maximum.at(top, inverse, score[found])
    return pair // len(length), pair % len(length), top


def _blocks(docs: DataFrame, benchmark: DataFrame, least: float) -> Iterator[tuple[Items, Lookup]]:
    """The test items with their seeds, in blocks that fit in memory."""
    texts = benchmark.where("text is not null").select("item_id", "text")
    words = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(words / 6 // ITEM_WORDS) + 1
    for k in range(blocks):
        items = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        if items.num_rows:
            found = _with_seeds(items, docs, least)
            yield found, Lookup(found.code)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score) of every test item that a document contains.

    The score is the best local alignment of item and document, 1 for an exact copy; a
    pair is reported from ``least`` on.  Case and ASCII punctuation don't count.  Items of
    fewer than three words, and null texts, are never found.  Repeated rows each give
    their pairs.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double"
    result = docs.sparkSession.createDataFrame([], kinds)
    for items, seeds in _blocks(docs, benchmark, least):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items, seeds: Lookup = seeds) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                row, item, score = _leaks(batch.column("text"), items, seeds, least)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), items.ids.take(pa.array(item)), pa.array(score)], ["doc_id", "item_id", "score"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, kinds))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that contain no test item, as ``find_leaks`` defines it; all columns stay."""
    for items, seeds in _blocks(docs, benchmark, least):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items, seeds: Lookup = seeds) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[_leaks(batch.column("text"), items, seeds, least)[0]] = False
                yield batch.filter(pa.array(clean)).select(["doc"])

        rows = docs.select(F.struct("*").alias("doc"), "text")
        docs = rows.mapInArrow(run, rows.select("doc").schema).select("doc.*")
    return docs
