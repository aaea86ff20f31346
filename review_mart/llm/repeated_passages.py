"""Removing passages that an earlier document already has.

Any two equal windows of words share their anchor: the smallest hash among the window's
short runs of words.  Passages are dealt to shards by anchor, so equal windows always
meet, and each shard finds the repeats among its passages with an FM-index.  Data
moved and indexed grow in proportion to the text.  Windows around a phrase that very many
passages share are compared by a hash of the whole window instead, so no shard has to
hold all surroundings of one phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.fm_index import FmIndex
from review_mart.llm.stored import stored
from review_mart.llm.words import Words, inside, runs_of, sliced, text_bytes, words_of

#: Words of the runs that anchors are chosen from.
RUN = 5
#: The filter of anchors seen in several documents: parts, and bits in each. 32 MB, whatever the corpus.
PARTS, PART_BITS = 256, 20
#: Words that a shard indexes at once.
BLOCK_WORDS = 1_000_000
#: The most passages with one anchor that go to a shard.
MOST_PASSAGES = 5_000


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of windows of each stretch of windows with one anchor."""
    run = min(RUN, window)
    least, span, want = runs_of(words.code, run), 1, window - run + 1
    while span < want:
        step = min(span, want - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    at = inside(words, window)
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    row, least = words.row[at], least[at]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
    return least[first], at[first], np.diff(np.append(first, len(at)))


def _place(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part and bit of an anchor in the filter.

    Anchors are minima, so their highest bits are mostly zeros; the lower ones are even.
    """
    return (anchor >> np.uint64(20 + PART_BITS)).astype(np.int64) % PARTS, (anchor >> np.uint64(20) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)


def _shared_anchors(docs: DataFrame, window: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters with a set bit for every anchor that several documents and that over ``most`` passages have, and few others.

    The first only spares shards the passages that cannot repeat.  In a corpus so large that
    most bits are set, more passages are checked and the result stays the same.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            anchor, first, _ = _anchors(words, window)
            part, bit = _place(anchor)
            every = np.sort((part << PART_BITS | bit) * batch.num_rows + words.row[first])
            again = np.concatenate([[False], every[1:] == every[:-1]])[: len(every)]
            every //= max(1, batch.num_rows)
            # The highest bit marks a further passage of the same document.
            parts, start = np.unique(every >> PART_BITS, return_index=True)
            marked = (every & (1 << PART_BITS) - 1 | again.astype(np.int64) << 31).astype(np.uint32)
            packed = [x.tobytes() for x in np.split(marked, start[1:])] if len(every) else []
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(packed, pa.binary())], ["part", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count one part after the other; rows come sorted by part."""
        part, owners, passages = None, np.zeros(0, np.int32), np.zeros(0, np.int32)

        def packed() -> pa.RecordBatch:
            bits = [pa.array([np.packbits(x).tobytes()], pa.binary()) for x in (owners > 1, passages > most)]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *bits], ["part", "shared", "crowded"])

        for batch in batches:
            for of, bits in zip(batch.column("part").to_pylist(), batch.column("bits"), strict=True):
                if of != part:
                    if part is not None:
                        yield packed()
                    part, owners, passages = of, np.zeros(1 << PART_BITS, np.int32), np.zeros(1 << PART_BITS, np.int32)
                new = np.frombuffer(bits.as_buffer(), np.uint32)
                np.add.at(owners, new[new >> 31 == 0], 1)
                np.add.at(passages, new & (1 << PART_BITS) - 1, 1)
        if part is not None:
            yield packed()

    shared, crowded = (np.zeros((PARTS, (1 << PART_BITS) // 8), np.uint8) for _ in range(2))
    found = docs.select("text").mapInArrow(gather, "part long, bits binary").repartition("part").sortWithinPartitions("part")
    for row in found.mapInArrow(merge, "part long, shared binary, crowded binary").toLocalIterator():
        shared[row.part], crowded[row.part] = np.frombuffer(row.shared, np.uint8), np.frombuffer(row.crowded, np.uint8)
    return shared, shared & crowded


def _has(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    part, bit = _place(anchor)
    return (bits[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The pieces ``data[start:end]`` as one binary column."""
    to = np.cumsum(end - start)
    source = np.arange(to[-1] if len(to) else 0) + np.repeat(end - to, end - start)
    offsets = np.concatenate([[0], to]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])


def _passages(docs: DataFrame, window: int, wanted: np.ndarray) -> DataFrame:
    """(anchor, doc_id, at, passage): the stretches of text with wanted anchors, with their first word's place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            anchor, first, count = _anchors(words, window)
            hit = np.flatnonzero(_has(wanted, anchor))
            anchor, first, last, row = anchor[hit], first[hit], first[hit] + count[hit] + window - 2, words.row[first[hit]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(first - words.first[row]), _cut(words.data, words.start[first], words.end[last])],
                ["anchor", "doc_id", "at", "passage"],
            )

    return docs.mapInArrow(run, "anchor long, doc_id long, at long, passage binary")


def _crowded_repeats(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """Windows (doc_id, at, until) with crowded anchors that also start in a document with a smaller id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            anchor, first, count = _anchors(words, window)
            hit = np.flatnonzero(_has(crowded, anchor))
            anchor, first, count = anchor[hit], first[hit], count[hit]
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            row = words.row[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(anchor, count).view(np.int64)), pa.array(runs_of(words.code, window)[at].view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(at - words.first[row])],
                ["anchor", "window", "doc_id", "at"],
            )

    windows = stored(docs.mapInArrow(run, "anchor long, window long, doc_id long, at long"), "crowded-windows")
    firsts = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return windows.join(firsts, ["anchor", "window"]).where("doc_id > first").select("doc_id", "at", (F.col("at") + window).alias("until"))


def _find_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stretches (doc_id, at, until) whose windows also start in a document with a smaller id.

    Rows come sorted by anchor and doc_id and are indexed in blocks.  If an anchor goes on
    in the next block, the passages that brought something new go with it: later
    documents need no more than those to find their repeats.
    """

    def work(rows: pa.Table, old: int) -> tuple[pa.RecordBatch, pa.Table]:
        words = words_of(rows.column("passage").combine_chunks().cast(pa.string()))
        doc, at = rows.column("doc_id").to_numpy(), rows.column("at").to_numpy()
        row = words.row
        repeated = FmIndex(words.code, words.first, doc, window).first_owners() < doc[row]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], (repeated * (row + 1)), [0]])))
        begin = edge[repeated[np.minimum(edge, len(row) - 1)] & (edge < len(row))]
        end = edge[repeated[edge - 1] & (edge > 0)]
        new = row[begin] >= old
        begin, end, of = begin[new], end[new], row[begin[new]]
        place = at[of] - words.first[of]
        spans = pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(begin + place), pa.array(end + place + window - 1)], ["doc_id", "at", "until"])
        windows = np.diff(words.first) - window + 1
        fresh = np.bincount(row[repeated], minlength=len(doc)) < windows
        anchor = rows.column("anchor").to_numpy()
        return spans, rows.filter(pa.array(fresh & (anchor == anchor[-1])))

    held, size, carried = [], 0, None
    for batch in batches:
        for start in range(0, batch.num_rows, 2_000):
            held.append(batch.slice(start, 2_000))
            size += held[-1].column("passage").nbytes // 6
            if size >= BLOCK_WORDS:
                rows = pa.Table.from_batches(held)
                old = carried.num_rows if carried is not None else 0
                spans, carried = work(pa.concat_tables([carried, rows]) if old else rows, old)
                yield spans
                held, size = [], 0
    if held:
        rows, old = pa.Table.from_batches(held), carried.num_rows if carried is not None else 0
        yield work(pa.concat_tables([carried, rows]) if old else rows, old)[0]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words under ``spans`` out of ``text``, each with the white space behind it."""
    for batch in sliced(batches, "text"):
        text, spans = batch.column("text"), batch.column("spans")
        words = words_of(text)
        n_words = np.diff(words.first)
        row = np.repeat(np.arange(len(text)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
        at, until = (np.minimum(pc.struct_field(pc.list_flatten(spans), k).to_numpy(), n_words[row]) + words.first[row] for k in ("at", "until"))
        depth = np.bincount(at, minlength=len(words.code) + 1) - np.bincount(until, minlength=len(words.code) + 1)
        removed = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
        data, offsets = text_bytes(text)
        of = words.row[removed]
        start, end = words.start[removed], np.minimum(np.append(words.start, len(data))[removed + 1], offsets[of + 1])
        keep = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] == 0
        left = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
        cut = pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(left), pa.py_buffer(data[keep])])
        cut = pc.if_else(pc.is_null(text), pa.scalar(None, pa.string()), cut)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), cut, pa.array(n_words), pa.array(np.bincount(of, minlength=len(text)))], ["doc", "text", "n_words", "n_removed"]
        )


def remove_repeated_passages(docs: DataFrame, window: int = 13, most: int = MOST_PASSAGES) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start in a document with a smaller id.

    Windows are judged on the input, not on what is left.  All columns stay, with ``text``
    cut, and ``n_words`` and ``n_removed`` are added (columns of these names are replaced).
    doc_id is an integer that names one text.  A null text stays null and a shorter one
    stays whole.  A row without an id is left as it is, and repeated rows are cut alike.
    ``most`` bounds the passages around one phrase that a shard holds, and changes no result.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared, crowded = _shared_anchors(texts, window, most)
    sorted_ = _passages(texts, window, shared & ~crowded).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at")
    found = sorted_.mapInArrow(lambda rows: _find_repeats(rows, window), "doc_id long, at long, until long")
    if crowded.any():
        found = found.unionByName(_crowded_repeats(texts, window, crowded))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "until")).alias("spans")).withColumnRenamed("doc_id", "of")
    doc = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    rows = docs.select(doc, "text", F.col("doc_id").cast("long").alias("id")).join(spans, F.col("id") == F.col("of"), "left").select("doc", "text", "spans")
    schema = rows.select("doc", "text").schema.add("n_words", "long").add("n_removed", "long")
    cut = rows.mapInArrow(_without, schema)
    kept = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*kept, "n_words", "n_removed")
