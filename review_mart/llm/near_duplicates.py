"""Near-duplicate documents by SimHash, with pigeonring filtering.

Fingerprints of 64 bits that differ in at most ``distance`` bits are linked.  The bits
form a ring of ``distance + 1`` segments.  If two fingerprints are that close, some
segment starts a chain in which the first segment has no difference, the first two
have one at most, the first three two, and so on: the budget grows in proportion.
Fingerprints therefore only meet where one segment and half of the next are equal,
and most pairs that meet fail the chain before their full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.components import connected_components
from review_mart.llm.stored import stored
from review_mart.llm.words import sliced

#: Shingles summed at once: their bit counts fit lanes of 16 bits.
LANE = 1 << 15
#: Fingerprints that meet and are still compared with each other; larger groups are split.
CROWD = 5_000


def _majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of each row's hashes, the bits set in over half; 0 for a row without hashes."""
    out = np.zeros(len(sizes), np.uint64)
    if not len(hashes):
        return out
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero((np.arange(len(hashes)) - first[row]) % LANE == 0)
    ones, lanes = np.uint64(0x0001000100010001), np.uint64(0xFFFF)
    for k in range(16):
        sums = np.add.reduceat(hashes >> np.uint64(k) & ones, cuts)
        for lane in range(0, 64, 16):
            total = np.bincount(row[cuts], (sums >> np.uint64(lane) & lanes).astype(float), len(sizes))
            out |= (total * 2 > sizes).astype(np.uint64) << np.uint64(lane + k)
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every document with an id.

    A-Z count as lower case.  A text shorter than ``shingle`` words is one shingle, and a
    null, empty or blank text has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in sliced(batches, "text"):
            hashes, sizes = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().lower().split()
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                to = (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]) - 1
                start = np.concatenate([[0], ends[:-1]])[: len(to)]
                hashes += [xxh64_intdigest(joined[a:b], 42) for a, b in zip(start.tolist(), to.tolist(), strict=True)]
                sizes.append(len(to))
            found = _majorities(np.array(hashes, np.uint64), np.array(sizes, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _bits(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _meeting_places(distance: int) -> list[tuple[int, int]]:
    """(segment, mask): two fingerprints meet where the bits under the mask are equal."""
    parts, out = _segments(distance), []
    for k, part in enumerate(parts):
        first, width = parts[(k + 1) % len(parts)]
        out += [(k, _bits(*part) | _bits(first, width // 2)), (k, _bits(*part) | _bits(first + width // 2, width - width // 2))]
    return out


def _further(mask: int, print_: np.ndarray, distance: int) -> np.ndarray:
    """Masks that each add a share of the free bits to ``mask``, one share more than bits may differ.

    Close fingerprints agree on a share.  Bits are dealt out in the order of how evenly
    they divide the fingerprints, so that every share splits the group.
    """
    free = np.array([k for k in range(64) if not mask >> k & 1], np.uint64)
    uneven = np.abs((print_[:, None] >> free & np.uint64(1)).mean(0) - 0.5)
    free = free[np.argsort(uneven, kind="stable")]
    shares = [sum(1 << int(k) for k in free[n :: distance + 1]) for n in range(distance + 1)]
    return np.array([mask | share for share in shares], np.uint64)


def _linked(group: np.ndarray, segment: np.ndarray, print_: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group, enough to connect all that are close.

    Rows are sorted by ``group``, which counts from 0.  ``root`` holds what is connected
    already, so that many close fingerprints give about one link each, and a group that is
    connected as a whole is left.
    """
    parts = _segments(distance)
    chains = np.zeros((len(parts), len(parts)), np.uint64)
    for k in range(len(parts)):
        for n in range(len(parts)):
            chains[k, n] = sum(_bits(*parts[(k + i) % len(parts)]) for i in range(n + 1))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    root, at, step, links = np.arange(len(group)), np.arange(len(group)), 0, []
    while len(at):
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        pair = at[root[at] != root[at + step]]
        differ = print_[pair] ^ print_[pair + step]
        for n in range(1, len(parts)):
            near = np.bitwise_count(differ & chains[segment[pair], n]) <= (n + 1) * distance // len(parts)
            pair, differ = pair[near], differ[near]
        if len(pair):
            links.append((print_[pair], print_[pair + step]))
            a, b = root[pair], root[pair + step]
            root[np.maximum(a, b)] = np.minimum(a, b)
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
        if step & (step - 1) == 0 and len(at):
            whole = np.minimum.reduceat(root, first) == np.maximum.reduceat(root, first)
            at = at[~whole[group[at]]]
    none = np.zeros(0, np.uint64)
    return tuple(np.concatenate([x[k] for x in links]) if links else none for k in (0, 1))


def link_fingerprints(distinct: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """(node, other) links that connect all distinct fingerprints within ``distance`` bits of each other.

    Where more than ``crowd`` fingerprints meet, they aren't compared but meet again where
    further bits are equal, in groups of their own; no task holds more than ``crowd`` of a
    group and one batch.
    """
    # With more fingerprints than this, enough bits vary to split a group by every share.
    crowd = max(crowd, 2 << distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        splitting, masks = None, np.zeros(0, np.uint64)

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            group = np.cumsum(np.any([np.diff(x, prepend=x[:1]) != 0 for x in rows[:3]], axis=0))
            a, b = _linked(group, rows[0], rows[3].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64())] * 2 + [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names)

        def split(rows: list[np.ndarray]) -> pa.RecordBatch:
            columns = [np.repeat(rows[0], len(masks)), np.tile(masks.view(np.int64), len(rows[0])), np.repeat(rows[3], len(masks))]
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int64())], names)

        names = ["segment", "mask", "node", "other"]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("segment", "mask", "value", "fingerprint"), strict=True)]
            last = len(rows[0]) - int(np.all([x == x[-1] for x in rows[:3]], axis=0).sum())
            if splitting is not None:
                old = int(np.all([x == key for x, key in zip(rows[:3], splitting, strict=True)], axis=0).sum())
                yield split([x[:old] for x in rows])
                rows, last = [x[old:] for x in rows], max(last - old, 0)
            yield links([x[:last] for x in rows])  # all but the last key is complete
            held = [x[last:] for x in rows]
            if len(held[0]) > crowd:
                splitting = [x[0] for x in held[:3]]
                masks = _further(int(held[1][:1].view(np.uint64)[0]), held[3].view(np.uint64), distance)
                yield split(held)
                held = [x[:0] for x in held]
        yield links(held)

    places = [(k, mask - (1 << 64) if mask >> 63 else mask) for k, mask in _meeting_places(distance)]
    places = F.explode(F.array(*(F.struct(F.lit(k).cast("long").alias("segment"), F.lit(m).cast("long").alias("mask")) for k, m in places)))
    waiting, found = distinct.select(places.alias("place"), "fingerprint").select("place.*", "fingerprint"), []
    while True:
        key = ["segment", "mask", "value"]
        met = waiting.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))).repartition(*key).sortWithinPartitions(*key, "fingerprint")
        step = stored(met.mapInArrow(run, "segment long, mask long, node long, other long"), "fingerprint-links")
        found.append(step.where("other is not null").select("node", "other"))
        waiting = step.where("other is null").select("segment", "mask", F.col("node").alias("fingerprint"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found)


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document with an id.

    Fingerprints of at most ``distance`` differing bits are linked, and the component is
    the smallest doc_id that links reach, the document's own included.  Equal
    fingerprints are one node, so thousands of copies cost no more than one text.  Repeated
    rows each give a row.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Keep the document with the smallest id of every group; rows without an id stay, as nothing tells them apart.

    Of repeated rows with one id, one stays.  All columns stay.
    """
    kept = near_duplicates(docs, shingle, distance).where("doc_id = component_id").select("doc_id")
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null")).select(docs.columns)
