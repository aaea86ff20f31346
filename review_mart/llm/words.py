"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts stay UTF-8 bytes: no Python object is made for
a word, so a core handles tens of millions of words a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Bytes of text handled at once, which bounds the memory of a task.
SLICE_BYTES = 4 << 20

_WORD = np.ones(256, np.uint8)
_WORD[list(SPACES)] = 0
_PIECE = _WORD.copy()
_PIECE[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
#: For ``words_of``: letters and digits of ASCII and all other characters are words, nothing else is.
TERMS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of row ``i``; word ``j`` is ``data[start[j]:end[j]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit arrays; the order of the two counts."""
    h = (state * _ODD_2 + np.uint64(1)) ^ value
    h *= _ODD_1
    h ^= h >> np.uint64(32)
    h *= _ODD_2
    h ^= h >> np.uint64(29)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text; a longer text is a batch of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words_of(column: pa.Array, lower: bool = False, pieces: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Split every text of a column.

    ``lower`` folds A-Z.  ``pieces`` also splits between ASCII punctuation and
    the rest, so ``end.`` gives two words.  ``kinds`` gives each byte a kind instead:
    a word is a run of one kind, and kind 0 lies between words.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    kind = (kinds if kinds is not None else _PIECE if pieces else _WORD)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edge = np.flatnonzero(edge)
    full = kind[edge[:-1]] > 0
    start, end = edge[:-1][full], edge[1:][full]
    return Words(data, start, end, np.searchsorted(start, offsets), _codes(data, start, end))


def _codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from eight of its bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = end - start
    code = left.astype(np.uint64)
    rest, at = slice(None), start
    while len(at):
        short = np.minimum(left, 8).astype(np.uint64)
        mask = np.where(short < 8, (np.uint64(1) << (short * np.uint64(8) & np.uint64(63))) - np.uint64(1), ~np.uint64(0))
        code[rest] = mixed(code[rest], eight[at] & mask)
        more = left > 8
        rest = np.flatnonzero(more) if isinstance(rest, slice) else rest[more]
        at, left = at[more] + 8, left[more] - 8
    return code


def runs_of(code: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by their first; runs may cross rows."""
    size = max(0, len(code) - n + 1)
    out = code[:size].copy()
    for k in range(1, n):
        out = mixed(out, code[k : k + size])
    return out


def inside(words: Words, n: int) -> np.ndarray:
    """First words of the runs of ``n`` words that lie within one row."""
    size = max(0, len(words.code) - n + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:size]
    return np.flatnonzero(np.arange(size) + n <= last)
