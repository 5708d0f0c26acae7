"""A compressed quadtree over a grid of terms and documents that keeps the largest impact of each cell."""

from __future__ import annotations

import numpy as np

# Document ranges that are split together, those with the highest bounds first.
SPLIT = 512


def _spread(x: np.ndarray) -> np.ndarray:
    """Move bit i of each 32-bit value to bit 2i."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class ImpactTree:
    """Impacts of terms (rows) in documents (columns), each pair given once.

    Each level splits a cell in four: term half, then document half. Only cells with an
    impact are stored. ``levels`` holds, from the root down, which quarters of each cell exist,
    the running number of existing quarters, and the largest impact inside each of them.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self.depth = max(1, int(max(terms.max(initial=0), documents.max(initial=0))).bit_length())
        code = _spread(terms) << np.uint64(1) | _spread(documents)
        order = np.argsort(code)
        code, largest = code[order], impacts[order]
        self.levels = []
        for _ in range(self.depth):
            above = code >> np.uint64(2)
            first = np.r_[True, above[1:] != above[:-1]] if len(above) else np.zeros(0, bool)
            exists = np.zeros(4 * int(first.sum()), bool)
            exists[4 * (np.cumsum(first) - 1) + (code & np.uint64(3)).astype(np.int64)] = True
            self.levels.append((exists, np.cumsum(exists) - 1, largest))
            begin = np.flatnonzero(first)
            largest = np.maximum.reduceat(largest, begin) if len(begin) else largest
            code = above[begin]
        self.levels.reverse()

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents by weighted sum of their impacts, equal sums by ascending id.

        The paths of all terms descend together over ranges of documents. The sum of the
        largest impacts bounds every document of a range, so ranges below the scores already
        found are never split. Returns the columns of documents with a sum above 0, and the sums.
        """
        column, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(ids) or not len(terms) or not len(self.levels[0][0]):
            return column, score
        waiting = [[] for _ in range(self.depth + 1)]
        waiting[0] = [(np.zeros(1, np.int64), np.zeros((1, len(terms)), np.int64), np.full(1, np.iinfo(np.int64).max))]
        highest = [np.iinfo(np.int64).max] + [0] * (self.depth - 1)
        least = 1
        while max(highest) >= least:
            level = int(np.argmax(highest))
            start, nodes, bound = (np.concatenate(parts) for parts in zip(*waiting[level]))
            order = np.argsort(-bound, kind="stable")
            order = order[bound[order] >= least]
            now, later = order[:SPLIT], order[SPLIT:]
            waiting[level] = [(start[later], nodes[later], bound[later])] if len(later) else []
            highest[level] = int(bound[later[0]]) if len(later) else 0
            exists, rank, largest = self.levels[level]
            quarter = 4 * nodes[now] + 2 * (terms >> (self.depth - 1 - level) & 1)
            for half in (0, 1):
                there = (nodes[now] >= 0) & exists[quarter + half]
                below = np.where(there, rank[quarter + half], -1)
                bounds = np.where(there, largest[below], 0) @ weights
                good = bounds >= least
                if not good.any():
                    continue
                starts = 2 * start[now][good] + half
                if level + 1 < self.depth:
                    waiting[level + 1].append((starts, below[good], bounds[good]))
                    highest[level + 1] = max(highest[level + 1], int(bounds[good].max()))
                    continue
                column, score = np.r_[column, starts], np.r_[score, bounds[good]]
                if len(column) > top:
                    best = np.lexsort((ids[column], -score))[:top]
                    column, score = column[best], score[best]
                    least = max(1, int(score[-1]))
        best = np.lexsort((ids[column], -score))
        return column[best], score[best]
