"""Scoring texts with a log-bilinear language model over words.

Every word that tasks can hold has three vectors: two for the places before the word to
predict, and one as the word that follows.  Words lie in groups of groups, which have vectors too.
Training is noise-contrastive: at each level, the vectors learn to tell the word or
group that does follow from a few drawn by their counts.  All tokens of a step share that noise, so
a step is a handful of matrix products.  The probability of a word is that of its upper
group, of the group within it, and of the word within that, each normalised over its few
neighbours, again by matrix products.

A word too rare for vectors of its own is predicted as one of its class, the rare words with such an
ending, and within the class from its count.  Tasks train copies of the vectors on their
share of the texts, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.stored import stored
from review_mart.llm.words import Words, sliced, words_of

#: Classes of rare words.
CLASSES = 128
ENDING_BYTES = 3
#: Added to every count, and once for words never seen.
EXTRA = 0.1
#: Words with vectors and counts that every task holds; the counts of rarer words are joined.
COMMON_WORDS = 500_000
COUNTED_WORDS = 4_000_000
#: Numbers in a vector, and the most tokens that change the vectors together.
SIZE, STEP_TOKENS = 16, 16_384
#: Levels of words and groups, noise drawn for a level and step, and the size of a training step.
LEVELS, NOISE, RATE = 3, 32, 0.1
#: Tokens that a task shuffles and learns from at once, and the most that one task learns from.
HELD_TOKENS, TASK_TOKENS = 1_000_000, 30_000_000
#: Vectors sent as one row when copies are averaged.
BLOCK = 8_192


def _classes(words: Words) -> np.ndarray:
    ending = np.zeros(len(words.start), np.int64)
    for k in range(ENDING_BYTES):
        at = words.end - 1 - k
        ending = ending * 257 + np.where(at >= words.start, words.data[np.maximum(at, 0)].astype(np.int64) + 1, 0)
    return ending * 2654435761 % (1 << 32) * (CLASSES - 1) // (1 << 32) + 1


def _triples(words: Words, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves (before last, last, this) of every token, ends of texts included, and its row."""
    sizes = np.diff(words.first)
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    token = np.zeros(len(row) + 2, np.int32)
    token[2 + np.arange(len(leaf)) + words.row] = leaf
    # At a text's second token, the one before last belongs to the text before.
    early = token[:-2].copy()
    second = words.first[:-1] + np.arange(len(sizes)) + 1
    early[second[sizes > 0]] = 0
    early[second - 1] = 0
    return np.stack([early, token[1:-1], token[2:]]), row


def count_words(docs: DataFrame) -> DataFrame:
    """(code, class, n) of every distinct word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            code, kind = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            code, first, n = np.unique(code, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(kind[first].astype(np.int32)), pa.array(n)], ["code", "class", "n"])

        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"), lower=True)
            held.append((words.code, _classes(words).astype(np.uint8)))
            if sum(len(c) for c, _ in held) > COUNTED_WORDS:
                yield counted()
        if held:
            yield counted()

    return docs.select("text").mapInArrow(run, "code long, class int, n long").groupBy("code", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What can be predicted, as leaves: 0 is the end of a text, which also stands before its first word.

    ``code`` are the common words in order, ``leaf`` theirs, ``rest`` the leaf of each class
    of rarer words, and ``weight`` says how often each leaf occurs.
    """

    code: np.ndarray
    leaf: np.ndarray
    rest: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, code: np.ndarray, kind: np.ndarray, n: np.ndarray, rest: np.ndarray, ends: int) -> Vocabulary:
        """From the common words' codes, classes and counts, and how often each class has rarer ones.

        Words of one class lie side by side, so groups are mostly words with one ending.
        """
        kinds = np.concatenate([np.arange(CLASSES), kind])
        order = np.lexsort((-np.concatenate([np.full(CLASSES, np.inf), n]), kinds))
        leaf = np.empty(len(order), np.int32)
        leaf[order] = np.arange(len(order))
        by_code = np.argsort(code)
        weight = np.concatenate([[ends + EXTRA], rest[1:], n + EXTRA])[order]
        return cls(np.append(code[by_code], ~np.uint64(0)), np.append(leaf[CLASSES:][by_code], 0), leaf[:CLASSES], weight)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's leaf, and whether it is the word's own."""
        at = np.searchsorted(self.code, words.code)
        own = self.code[at] == words.code
        return np.where(own, self.leaf[at], self.rest[_classes(words)]), own


def _sums(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of each run of rows, from where the runs start."""
    total = np.concatenate([np.zeros((1, rows.shape[1]), rows.dtype), np.cumsum(rows, 0)])
    return np.diff(total.take(np.append(start, len(rows)), 0), axis=0)


@dataclass
class LogBilinear:
    """Vectors of the leaf before last, of the last leaf, and of the nodes of each level, in rows one after the other.

    ``fan`` neighbouring leaves are a group, and so are ``fan`` neighbouring groups.  ``share``
    has each node's share of all tokens by level, from the leaves up, ``until`` the sums of
    the shares, and ``first`` each level's first row.  With all vectors at zero, leaves follow their shares.
    """

    vectors: np.ndarray
    share: list[np.ndarray]
    until: list[np.ndarray]
    first: list[int]
    fan: int

    @classmethod
    def untrained(cls, weight: np.ndarray, size: int = SIZE, seed: int = 3) -> LogBilinear:
        leaves = len(weight)
        fan = max(2, int(np.ceil(leaves ** (1 / LEVELS))))
        share = [weight / weight.sum()]
        for _ in range(LEVELS - 1):
            share.append(np.add.reduceat(share[-1], np.arange(0, len(share[-1]), fan)))
        first = np.cumsum([2 * leaves, *(len(x) for x in share)])
        vectors = np.zeros((first[-1], size), np.float32)
        vectors[: 2 * leaves] = np.random.default_rng(seed).normal(0, 0.1, (2 * leaves, size))
        return cls(vectors, [x.astype(np.float32) for x in share], [np.cumsum(x) for x in share], first[:-1].tolist(), fan)

    def _context(self, triples: np.ndarray) -> np.ndarray:
        return self.vectors.take(triples[0], 0) + self.vectors.take(triples[1] + len(self.share[0]), 0)

    def log10_probabilities(self, triples: np.ndarray) -> np.ndarray:
        """Of the last leaf of each triple after the two before it."""
        order = np.argsort(triples[2])
        triples = triples.take(order, 1)
        context, out = self._context(triples), np.zeros(len(order))
        one = np.ones((self.fan, 1), np.float32)
        for level, share in enumerate(self.share):
            node = triples[2] // self.fan**level
            group, place = np.divmod(node, self.fan)
            # Tokens whose node is in one group are scored together, a bounded number at once.
            edge = np.union1d(np.flatnonzero(np.diff(group)) + 1, np.append(np.arange(0, len(node), STEP_TOKENS), len(node))).tolist()
            own, all_ = np.empty(len(node), np.float32), np.empty((len(node), 1), np.float32)
            each = np.arange(STEP_TOKENS)
            for start, end in zip(edge[:-1], edge[1:], strict=True):
                low = int(group[start]) * self.fan
                vector = self.vectors[self.first[level] + low : self.first[level] + min(low + self.fan, len(share))]
                chance = context[start:end] @ vector.T
                np.exp(np.clip(chance, -40, 40, out=chance), out=chance)
                chance *= share[low : low + self.fan]
                own[start:end] = chance[each[: end - start], place[start:end]]
                np.matmul(chance, one[: len(vector)], out=all_[start:end])
            out += np.log10(own / all_[:, 0])
        result = np.empty(len(order))
        result[order] = out
        return result

    def learn(self, triples: np.ndarray, squares: np.ndarray, times: np.ndarray, random: np.random.Generator, rate: float = RATE) -> None:
        """One step of noise-contrastive estimation; ``squares`` and ``times`` sum up each vector's changes."""

        def change(row: np.ndarray, slope: np.ndarray, n: np.ndarray | int) -> None:
            square = squares[row] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            squares[row] = square
            times[row] += n
            self.vectors[row] = self.vectors.take(row, 0) + slope * (rate / np.sqrt(square + 1e-8))[:, None]

        def change_sorted(row: np.ndarray, slopes: np.ndarray) -> None:
            start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            size = np.diff(np.append(start, len(row)))
            change(row[start], _sums(slopes, start), size)

        # In the order of leaves, tokens with one node lie side by side at every level.
        triples = triples.take(np.argsort(triples[2]), 1)
        context, even = self._context(triples), np.float32(np.log(NOISE))
        slopes = np.zeros_like(context)
        with np.errstate(over="ignore"):  # an infinite exponential makes an error of zero
            for level, until in enumerate(self.until):
                node = triples[2] // self.fan**level + self.first[level]
                noise, drawn = np.unique(np.searchsorted(until, random.random(NOISE) * until[-1]), return_counts=True)
                noise += self.first[level]
                vector, against = self.vectors.take(node, 0), self.vectors.take(noise, 0)
                # Shares cancel out: nodes and noise are both expected at their share.
                missed = (1 / (1 + np.exp(np.einsum("ij,ij->i", context, vector) - even)))[:, None]
                taken = drawn.astype(np.float32) / (1 + np.exp(even - context @ against.T))
                slopes += missed * vector - taken @ against
                change_sorted(node, missed * context)
                change(noise, -(taken.T @ context), drawn)
        for place in (0, 1):
            order = np.argsort(triples[place])
            change_sorted(triples[place][order] + place * len(self.share[0]), slopes.take(order, 0))


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Every task trains a copy on its share of all texts; a vector counts as often as a copy has changed it."""
    context, tokens = docs.sparkSession.sparkContext, int(vocabulary.weight.sum())
    shared = context.broadcast(vocabulary)
    step = min(STEP_TOKENS, max(256, tokens // 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, random = shared.value, np.random.default_rng(1)
        model = LogBilinear.untrained(known.weight)
        squares, times = (np.zeros(len(model.vectors), np.float32) for _ in range(2))
        held: list[np.ndarray] = []

        def learn() -> None:
            triples = np.concatenate(held, 1)
            held.clear()
            order = random.permutation(triples.shape[1])
            for start in range(0, len(order), step):
                model.learn(triples.take(order[start : start + step], 1), squares, times, random)

        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"), lower=True)
            held.append(_triples(words, known.find(words)[0])[0])
            if sum(x.shape[1] for x in held) >= HELD_TOKENS:
                learn()
        if held:
            learn()
        for start in range(0, len(times), BLOCK):
            n = times[start : start + BLOCK, None]
            if n.any():
                yield _block(start, model.vectors[start : start + BLOCK], n)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for start, *sums in zip(batch.column("start").to_pylist(), batch.column("vectors"), batch.column("times"), strict=True):
                n = np.frombuffer(sums[1].as_buffer(), np.float32)[:, None]
                sums = [np.frombuffer(sums[0].as_buffer(), np.float16).reshape(-1, SIZE) * n, n]
                total[start] = [a + b for a, b in zip(total[start], sums, strict=True)] if start in total else sums
        for start, (vectors, times) in total.items():
            yield _block(start, vectors / np.maximum(times, 1), times)

    model = LogBilinear.untrained(vocabulary.weight)
    schema = "start long, vectors binary, times binary"
    tasks = max(1, min(context.defaultParallelism, tokens // HELD_TOKENS), tokens // TASK_TOKENS)
    copies = docs.select("text").coalesce(tasks).mapInArrow(run, schema)
    for row in copies.repartition("start").mapInArrow(merge, schema).toLocalIterator():
        changed = np.flatnonzero(np.frombuffer(row.times, np.float32))
        model.vectors[row.start + changed] = np.frombuffer(row.vectors, np.float16).reshape(-1, SIZE)[changed]
    return model


def _block(start: int, vectors: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Vectors travel in half precision, and those never changed as zeros."""
    parts = [pa.array([x.tobytes()], pa.binary()) for x in ((vectors * (times > 0)).astype(np.float16), times)]
    return pa.RecordBatch.from_arrays([pa.array([start]), *parts], ["start", "vectors", "times"])


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Log10 probability of every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the documents outside the held-out fold (a hash of doc_id decides; a null
    id is outside).  A-Z count as lower case, and the end of a text is a token of its own, so
    a null or empty text has one.  ``base_score`` takes every token by its count alone.
    Both scores are normalised over all words, with a share for those never seen.
    Repeated rows each give a row.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(1))
    learned = docs.where(fold != 0)
    counts = stored(count_words(learned), "word-counts")
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    ends = learned.count()
    total, distinct = int(by_class.n.sum()) + ends, int(by_class.distinct.sum()) + (ends > 0)
    # The least count from which on words are few enough for every task to hold.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    known, least = 0, None
    for row in sizes.where("n > 1").toLocalIterator():
        known += row.words
        if known > COMMON_WORDS:
            break
        least = row.n
    common = counts.where(F.col("n") >= (least or 1 << 62)).select("code", "class", "n").toArrow()
    code, kind, n = (common.column(c).to_numpy() for c in ("code", "class", "n"))
    rest = np.full(CLASSES, EXTRA)
    rest[by_class["class"]] += by_class.n + EXTRA * by_class.distinct
    rest -= np.bincount(kind, n + EXTRA, CLASSES)
    vocabulary = Vocabulary.of(code.view(np.uint64), kind, n, np.maximum(rest, EXTRA), ends)
    model = train(learned, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, replace(model, vectors=model.vectors.astype(np.float16))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, after = shared.value
        after, weight = replace(after, vectors=after.vectors.astype(np.float32)), np.log10(known.weight)
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"), lower=True)
            leaf, found = known.find(words)
            triples, row = _triples(words, leaf)
            rare, of = words.code[~found], words.row[~found]
            model = np.bincount(row, after.log10_probabilities(triples), batch.num_rows) - np.bincount(of, weight[leaf[~found]], batch.num_rows)
            nothing = np.zeros(len(rare))
            line, id_ = batch.column("line"), batch.column("doc_id")
            # One row sums up each text; its code is no word's, and it counts no token to look up.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([line, line.take(pa.array(of))]),
                    pa.concat_arrays([id_, id_.take(pa.array(of))]),
                    pa.array(np.concatenate([line.to_numpy() * 0x9E3779B97F4A7, rare.view(np.int64)])),
                    pa.array(np.concatenate([np.zeros(batch.num_rows, np.int64), np.ones(len(rare), np.int64)])),
                    pa.array(np.concatenate([np.diff(words.first) + 1, nothing.astype(np.int64)])),
                    pa.array(np.concatenate([np.bincount(words.row[found], minlength=batch.num_rows), nothing.astype(np.int64)])),
                    pa.array(np.concatenate([np.bincount(words.row[found], weight[leaf[found]], batch.num_rows), nothing])),
                    pa.array(np.concatenate([model, nothing])),
                ],
                ["line", "doc_id", "code", "rare", "n_tokens", "n_known", "counted", "model"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"line long, doc_id {kind}, code long, rare long, n_tokens long, n_known long, counted double, model double"
    parts = docs.select(F.monotonically_increasing_id().alias("line"), "doc_id", "text").mapInArrow(run, schema)
    parts = parts.join(counts.select("code", "n"), "code", "left")
    times = F.coalesce("n", F.lit(0))
    sums = parts.groupBy("line", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(times > 0, F.col("rare")).otherwise(0)).alias("words_known"),
        F.sum("counted").alias("counted"),
        F.sum(F.col("rare") * F.log10(times + EXTRA)).alias("rarely"),
        F.sum("model").alias("model"),
    )
    return sums.select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "n_tokens",
        (F.col("words_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("rarely") + float(np.log10(ends + EXTRA)) - F.col("n_tokens") * float(np.log10(total + EXTRA * (distinct + 1)))).alias("base_score"),
        (F.col("rarely") + F.col("model")).alias("score"),
    )
