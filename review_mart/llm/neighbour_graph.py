"""A directed graph of near neighbours that greedy search can follow, in numpy.

Vectors get one more component that makes them equally long.  The largest inner product
with a query is then also the smallest distance, and the graph can prune by distance.
"""

from __future__ import annotations

import io

import numpy as np

#: Queries that one step of a search moves at once.
TOGETHER = 1_000


class NeighbourGraph:
    """Neighbours of every vector, ``-1`` where there are fewer; searches begin at ``start``."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray, start: int) -> None:
        lengths = (vectors.astype(np.float64) ** 2).sum(1)
        self.longest = float(lengths.max())
        self.points = np.column_stack([vectors, np.sqrt(self.longest - lengths)]).astype(np.float32)
        self.links, self.start = links, start

    @classmethod
    def built(cls, vectors: np.ndarray, degree: int = 32, beam: int = 48, slack: float = 1.2, seed: int = 1) -> NeighbourGraph:
        """Start from random links; twice, search every vector from the middle and keep diverse ones of those met.

        The second round relaxes the pruning by ``slack``, which leaves longer links in.
        """
        n, random = len(vectors), np.random.default_rng(seed)
        links = np.full((n, 2 * degree), -1, np.int64)
        if n > 1:
            # Distinct steps to the next links keep a row free of repeats.
            steps = random.choice(n - 1, min(n - 1, degree // 2), replace=False) + 1
            order = random.permutation(n)
            links[order, : len(steps)] = order[(np.arange(n)[:, None] + steps) % n]
        graph = cls(vectors, links, 0)
        graph.start = int(np.argmax(graph.points @ graph.points.mean(0)))
        for relaxed in (1.0, slack):
            for some in np.array_split(random.permutation(n), n // TOGETHER + 1):
                _, _, met = graph.search(graph.points[some], beam)
                graph.links[some] = -1
                graph.links[some, :degree] = graph._diverse(some, np.column_stack([met, links[some]]), degree, relaxed)
                graph._link_back(some, degree, relaxed)
        return graph

    def _diverse(self, of: np.ndarray, near: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
        """Robust pruning: take the nearest, drop those that it is closer to than ``of`` is, and so on."""
        near = np.sort(np.where(near == of[:, None], -1, near), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        points = self.points[near]
        away = np.where(near < 0, np.inf, self.longest - np.einsum("bcd,bd->bc", points, self.points[of]))
        kept, row = np.full((len(of), degree), -1, np.int64), np.arange(len(of))
        for k in range(degree):
            best = np.argmin(away, axis=1)
            some = np.isfinite(away[row, best])
            if not some.any():
                break
            kept[some, k] = near[row, best][some]
            between = self.longest - np.einsum("bcd,bd->bc", points, points[row, best])
            away[relaxed * between <= away] = np.inf
            away[row, best] = np.inf
        return kept

    def _link_back(self, some: np.ndarray, degree: int, relaxed: float) -> None:
        """Give every neighbour a link back; where the row is full, prune it first."""
        to, back = self.links[some, :degree].ravel(), np.repeat(some, degree)
        new = to >= 0
        new[new] = ~(self.links[to[new]] == back[new][:, None]).any(1)
        to, back = to[new], back[new]
        while len(to):
            order = np.argsort(to, kind="stable")
            to, back = to[order], back[order]
            nth = np.arange(len(to)) - np.searchsorted(to, to)
            used = (self.links[to] >= 0).sum(1)
            fits = used + nth < self.links.shape[1]
            self.links[to[fits], (used + nth)[fits]] = back[fits]
            to, back = to[~fits], back[~fits]
            full = np.unique(to)
            if len(full):
                kept = self._diverse(full, self.links[full], degree, relaxed)
                self.links[full] = -1
                self.links[full, :degree] = np.take_along_axis(kept, np.argsort(kept < 0, axis=1, kind="stable"), 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow links towards each query: the ``beam`` nearest found, their inner products, and all points visited.

        Every step visits the nearest point of each query's beam that it has not visited
        yet, and ends when there is none.
        """
        n, row = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.points)), bool)
        found, near = np.full((n, beam), -1, np.int64), np.full((n, beam), -np.inf, np.float32)
        found[:, 0], near[:, 0] = self.start, queries @ self.points[self.start]
        seen[:, self.start] = True
        open_, met = np.isfinite(near), []
        while open_.any():
            best = np.argmax(np.where(open_, near, -np.inf), axis=1)
            live = open_[row, best]
            open_[row, best] = False
            at = np.where(live, found[row, best], -1)
            met.append(at)
            next_ = np.where(at[:, None] >= 0, self.links[at], -1)
            new = (next_ >= 0) & ~seen[row[:, None], next_]
            seen[np.broadcast_to(row[:, None], new.shape)[new], next_[new]] = True
            close = np.where(new, np.einsum("bcd,bd->bc", self.points[next_], queries), -np.inf)
            found, near = np.column_stack([found, next_]), np.column_stack([near, close])
            open_ = np.column_stack([open_, new])
            top = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            found, near, open_ = (np.take_along_axis(x, top, 1) for x in (found, near, open_))
        return found, near, np.stack(met, 1)

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` vectors found nearest to each query, ``-1`` where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        parts = [self.search(part, beam) for part in np.array_split(queries, len(queries) // TOGETHER + 1)]
        return np.concatenate([np.where(np.isfinite(near), found, -1) for found, near, _ in parts])

    def beam_reaching(self, recall: float, k: int, beam: int, tests: int = 200, seed: int = 2) -> int:
        """``beam``, doubled until searches for some of the vectors find this share of their ``k`` nearest."""
        some = np.random.default_rng(seed).permutation(len(self.points))[:tests]
        queries, k = self.points[some, :-1], min(k, len(self.points))
        nearest = np.argpartition(-(queries @ self.points[:, :-1].T), k - 1, axis=1)[:, :k]
        while beam < len(self.points):
            found = self.nearest(queries, beam)
            if np.mean([np.isin(a, b).mean() for a, b in zip(nearest, found, strict=True)]) >= recall:
                break
            beam *= 2
        return beam

    def links_as_bytes(self) -> bytes:
        out = io.BytesIO()
        np.save(out, np.vstack([self.links, np.full((1, self.links.shape[1]), self.start)]).astype(np.int32))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, links: bytes) -> NeighbourGraph:
        stored = np.load(io.BytesIO(links)).astype(np.int64)
        return cls(vectors, stored[:-1], int(stored[-1, 0]))
