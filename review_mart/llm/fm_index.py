"""A compressed FM-index over words, in numpy.

The index of one shard holds the Burrows-Wheeler transform of its passages in a wavelet
matrix: one bit vector per bit of a word's number, with a count for every 64 bits.
Backward search narrows a range of sorted suffixes one word at a time.  Suffixes are
sorted by their first ``depth`` words only, which is all that matches of that length need.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, for arrays of both."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(-len(ones) % 64 + 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)[:-1]]).astype(np.int32)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.origin = self._trace(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _trace(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._trace(symbol, at) - self.origin[symbol]


def _ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix by its first ``depth`` words, by doubling."""
    power, size, out, done = text, 1, None, 0
    while True:
        if depth & size:
            out = power if out is None else _joined(out, power, done)
            done += size
        if done == depth:
            return out
        power, size = _joined(power, power, size), size * 2


def _joined(first: np.ndarray, then: np.ndarray, shift: int) -> np.ndarray:
    later = np.zeros_like(then)
    later[: len(then) - shift] = then[shift:]
    return np.unique(first.astype(np.int64) * (int(then.max()) + 1) + later, return_inverse=True)[1]


class FmIndex:
    """Index of passages; ``word`` codes, ``first`` word of each passage, and each passage's ``owner``."""

    def __init__(self, word: np.ndarray, first: np.ndarray, owner: np.ndarray, depth: int) -> None:
        sizes = np.diff(first)
        known, number = np.unique(word, return_inverse=True)
        self.depth, self.sizes = depth, sizes
        # Passages lie behind each other with a 0 after each, and words count from 1.
        self.begin = first[:-1] + np.arange(len(sizes))
        self.text = np.zeros(len(word) + len(sizes), np.int64)
        self.text[np.arange(len(word)) + np.repeat(np.arange(len(sizes)), sizes)] = number + 1
        shorter, full = _ranks(self.text, depth - 1), _ranks(self.text, depth)
        order = np.argsort(full, kind="stable")
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(known) + 1))])
        self.matrix = WaveletMatrix(self.text[order - 1], len(known) + 1)
        # The range of suffixes that agree with a row in all but the last word of a match.
        shorter = shorter[order]
        edge = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1], [True]]))
        part = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
        self.low, self.high = edge[part], edge[part + 1]
        full = full[order]
        edge = np.flatnonzero(np.concatenate([[True], full[1:] != full[:-1]]))
        owners = np.repeat(owner, sizes + 1)[order]
        self.least_owner = np.repeat(np.minimum.reduceat(owners, edge), np.diff(np.append(edge, len(full))))

    def first_owners(self) -> np.ndarray:
        """For each word of the passages, the least owner of a match of ``depth`` words that starts there.

        All passages are streamed through the index at once, each from its last word to
        its first.  A match that has reached full length gives up its last word before it
        grows by the next, so every word costs one step of backward search.  Where no full
        match starts, the result is the largest integer.
        """
        found = np.full(len(self.text), np.iinfo(np.int64).max)
        order = np.argsort(-self.sizes, kind="stable")
        sizes, last = self.sizes[order], (self.begin + self.sizes - 1)[order]
        live = int(np.searchsorted(-sizes, 0))
        low, high = np.zeros(live, np.int64), np.full(live, len(self.text))
        for step in range(int(sizes[0]) if live else 0):
            live = int(np.searchsorted(-sizes, -step))
            low, high = low[:live], high[:live]
            if step >= self.depth:
                low, high = self.low[low], self.high[low]
            word = self.text[last[:live] - step]
            low, high = (self.smaller[word] + self.matrix.rank(word, at) for at in (low, high))
            if step >= self.depth - 1:
                found[last[:live] - step] = self.least_owner[low]
        return found[self.text > 0]
