"""Packing token sequences of documents into training windows.

Every partition keeps a fixed number of open windows and reads its documents once.  A
document goes into the open window that it fills best.  Where none has room, the fullest
window is done: a part of the document fills it up, and the rest goes on elsewhere.  At the end the open
windows are joined: first those of a partition, then what is left of all partitions, so
only the last few windows of the whole output are shorter than the others.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.stored import stored
from review_mart.llm.token_counts import _AS_CHARACTER, default_vocabulary
from review_mart.llm.words import sliced

#: Windows that a partition holds open.
OPEN_WINDOWS = 64
#: How byte-level BPE cuts a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Sequence numbers of a partition start at its number times this.
SEQUENCES = 1 << 33

#: A part of a document: its id, ids before the part, the part's ids, ids of the whole document.
Piece = tuple[object, int, np.ndarray, int]


class Encoder:
    """Token ids of texts, as the tokenizer file gives them without added begin or end tokens.

    Where the file's ids follow the order of its merges, a faster library with the same
    rules encodes; texts that it refuses, such as a million line breaks, go to the
    tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        pairs = ("".join(m.split(" ") if isinstance(m, str) else m) for m in merges)
        plain = parts["normalizer"] is None and parts["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if plain and all(vocabulary.get(pair) == 256 + k for k, pair in enumerate(pairs)):
            from tiktoken import Encoding

            special = {t["content"]: t["id"] for t in parts["added_tokens"]}
            as_byte = {c: b for b, c in _AS_CHARACTER.items()}
            ranks = {s.translate(as_byte).encode("latin-1"): i for s, i in vocabulary.items() if s not in special}
            self.fast = Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class Packer:
    """The open windows of one partition."""

    def __init__(self, window: int, most: int, padding: int) -> None:
        self.window, self.most, self.padding = window, most, padding
        #: Free places and number of each open window, the fullest first.
        self.free: list[tuple[int, int]] = []
        self.open: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; gives the windows that it completes."""
        at, end = 0, len(ids)
        while end - at >= self.window:
            yield [(doc, at, ids[at : at + self.window], end)]
            at += self.window
        while at < end:
            best = bisect_left(self.free, (end - at, -1))
            if best == self.most and self.free[0][0] <= self.padding:
                yield self.open.pop(self.free.pop(0)[1])
                best -= 1
            if best == len(self.free) < self.most:
                free, number = self.window, self.opened
                self.open[number] = []
                self.opened += 1
            else:
                free, number = self.free.pop(best if best < len(self.free) else 0)
            to = min(end, at + free)
            self.open[number].append((doc, at, ids[at:to].copy(), end))
            if free == to - at:
                yield self.open.pop(number)
            else:
                insort(self.free, (free - (to - at), number))
            at = to

    def rest(self) -> tuple[list[list[Piece]], list[Piece]]:
        """The open windows joined to full ones, and what is left, which is shorter than a window."""
        full, now, free = [], [], self.window
        for _, number in self.free:
            for doc, start, ids, size in self.open[number]:
                while len(ids) >= free:
                    full.append([*now, (doc, start, ids[:free], size)])
                    start, ids, now, free = start + free, ids[free:], [], self.window
                if len(ids):
                    now.append((doc, start, ids, size))
                    free -= len(ids)
        self.free, self.open = [], {}
        return full, now


def _edges(total: int, window: int) -> np.ndarray:
    """Where the last sequences begin and end: full windows, then powers of two, largest first."""
    full = np.arange(0, total + 1, window)
    rest = total - int(full[-1])
    sizes = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.concatenate([full, full[-1] + np.cumsum(sizes, dtype=np.int64)])


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, window: int = 1024, end_id: int = 0, most_open: int = OPEN_WINDOWS, padding: int = 0
) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``window`` tokens.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian
    32-bit integers), doc_tokens, sequence_id and offset (the piece's place there).
    ``end_id`` is added to every document, so a null or empty text has one token.  All
    sequences are full but the last few of the output, whose sizes are powers of two.
    With ``padding``, a window with so few free places or fewer is done without being filled
    up, which cuts fewer documents.
    Repeated rows are packed each; other columns are ignored.  ``vocabulary`` is a
    path that every worker can open.

    The pieces are stored in the shared checkpoint folder, so a lost executor doesn't
    change the layout.  The driver holds one number for each partition.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, part = _encoder(path), Packer(window, most_open, padding), TaskContext.get().partitionId()
        done, id_type = 0, None

        def rows(sequences: list[list[Piece]], numbers: list[int | None]) -> pa.RecordBatch:
            places = [np.cumsum([0, *(len(p[2]) for p in s[:-1])]) for s in sequences]
            pieces = [p for s in sequences for p in s]
            number = [n for s, n in zip(sequences, numbers, strict=True) for _ in s]
            columns = [
                pa.array([p[0] for p in pieces], id_type),
                pa.array([p[1] for p in pieces], pa.int64()),
                pa.array([len(p[2]) for p in pieces], pa.int64()),
                pa.array([p[2].astype("<u4", copy=False).tobytes() for p in pieces], pa.binary()),
                pa.array([p[3] for p in pieces], pa.int64()),
                pa.array(number, pa.int64()),
                pa.array(np.concatenate(places) if places else [], pa.int64()),
                pa.array([part] * len(pieces), pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in sliced(batches, "text"):
            id_type, full = batch.column("doc_id").type, []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                full += packer.add(doc, np.append(encoder.encode(text or ""), np.uint32(end_id)))
            yield rows(full, list(range(part * SEQUENCES + done, part * SEQUENCES + done + len(full))))
            done += len(full)
        if id_type:
            full, left = packer.rest()
            yield rows([*full, left] if left else full, [*range(part * SEQUENCES + done, part * SEQUENCES + done + len(full)), *([None] if left else [])])

    packed = stored(docs.select("doc_id", "text").mapInArrow(run, f"{schema}, part long"), "packed-pieces")
    left = packed.where("sequence_id is null")
    sizes = {r.part: r.size for r in left.groupBy("part").agg(F.sum("length").alias("size")).collect()}
    parts = np.array(sorted(sizes), np.int64)
    before = np.concatenate([[0], np.cumsum([sizes[p] for p in parts], dtype=np.int64)])
    edges = _edges(int(before[-1]), window)
    base = (int(parts.max()) + 1 if len(parts) else 0) * SEQUENCES

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lay what the partitions left behind each other and cut it at the edges."""
        for batch in batches:
            column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("start", "length", "offset", "part")}
            begin = before[np.searchsorted(parts, column["part"])] + column["offset"]
            first, last = np.searchsorted(edges, begin, "right") - 1, np.searchsorted(edges, begin + column["length"])
            row = np.repeat(np.arange(batch.num_rows), last - first)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            low, high = np.maximum(edges[sequence], begin[row]), np.minimum(edges[sequence + 1], (begin + column["length"])[row])
            ids = batch.column("ids").to_pylist()
            cut = [ids[r][4 * a : 4 * b] for r, a, b in zip(row, low - begin[row], high - begin[row], strict=True)]
            taken = [batch.column(name).take(pa.array(row)) for name in ("doc_id", "doc_tokens")]
            columns = [taken[0], column["start"][row] + low - begin[row], high - low, pa.array(cut, pa.binary()), taken[1], base + sequence, low - edges[sequence]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names[:-1])

    return packed.where("sequence_id is not null").drop("part").unionByName(left.mapInArrow(joined, schema))
