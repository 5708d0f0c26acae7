"""Exact Jaccard join of the sets of one group with a prefix tree.

The elements get one order for the whole group, the most common first. A set is then a row
of bit words, 64 elements each, and the tree shares equal leading words between sets. A
query walks down the tree one word at a time; the overlap of a node counts once for all sets
below it, and a subtree is left as soon as the elements that remain in the query or below
the node can't lift the overlap to the threshold.
"""

from __future__ import annotations

import numpy as np

# Pairs of a query and a tree node that are held at once.
FRONTIER = 1 << 19


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give both ends of every link the same label, the smallest of their component."""
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        for ends in (left, right):
            np.minimum.at(after, ends, low)
            np.minimum.at(after, label[ends], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def joined_labels(elements: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set when sets of enough Jaccard similarity are linked.

    ``elements`` holds the sets one after the other, without repeats in a set. Two sets link
    when ``100 * intersection >= percent * union``. Labels are positions of sets.
    """
    count = len(sizes)
    label = np.arange(count)
    owner = np.repeat(label, sizes)
    _, code, seen = np.unique(elements, return_inverse=True, return_counts=True)
    by_use = np.argsort(-seen, kind="stable")
    place = np.empty(len(seen), dtype=np.int64)
    place[by_use] = np.arange(len(seen))
    place, levels = place[code], -(-int((seen > 1).sum()) // 64)
    shared = place < int((seen > 1).sum())
    place, owner = place[shared], owner[shared]
    order = np.lexsort((place, owner, place >> 6))
    place, owner = place[order], owner[order]
    cut = np.searchsorted(place >> 6, np.arange(levels + 1))

    def words(level: int) -> np.ndarray:
        out = np.zeros(count, dtype=np.uint64)
        part = slice(cut[level], cut[level + 1])
        own = owner[part]
        if len(own):
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            out[own[first]] = np.bitwise_or.reduceat(np.uint64(1) << (place[part] & 63).astype(np.uint64), first)
        return out

    # Sort the sets by their leading words, so that the sets below a node lie side by side.
    lead = [words(level) for level in range(min(levels, 4))]
    rank = np.lexsort(lead[::-1]) if lead else label
    size = sizes[rank].astype(np.int64)
    usable = np.bincount(owner, minlength=count)[rank]  # elements that some other set holds too
    # A query starts with all sets behind it; queries go in blocks that bound the memory.
    step = max(1, FRONTIER // max(1, count))
    held = words_in_order(words, rank, levels, len(place), count)
    for begin in range(0, count, step):
        query = np.arange(begin, min(count, begin + step))
        left, right = _walk(query, size, usable, held, levels, percent)
        label = merge_labels(label, rank[left], rank[right]) if len(left) else label
    return label


def words_in_order(words, rank: np.ndarray, levels: int, entries: int, count: int):
    """The bit words by level, kept when that takes no more room than the sets themselves."""
    if levels * count <= 4 * entries + 4096:
        table = [words(level)[rank] for level in range(levels)]
        return table.__getitem__
    return lambda level: words(level)[rank]


def _walk(query, size, usable, held, levels, percent):
    """Links ``(left, right)`` of the queries with sets behind them in tree order."""
    count = len(size)
    rest = usable  # elements of each set on the levels still ahead
    smallest = np.array([size.min()])
    node_of = np.zeros(count, dtype=np.int64)  # node of each set on the present level
    first_of = np.zeros(1, dtype=np.int64)  # first set below each node
    q, node, overlap = query, np.zeros(len(query), dtype=np.int64), np.zeros(len(query), dtype=np.int64)
    end_of = np.array([count])
    for level in range(levels):
        word = held(level)
        if len(first_of) < count:
            # Children of the present nodes: runs of equal words inside a node.
            new = np.r_[True, (node_of[1:] != node_of[:-1]) | (word[1:] != word[:-1])]
            children, node_of = np.flatnonzero(new), np.cumsum(new) - 1
            low, high = node_of[first_of[node]], node_of[end_of[node] - 1] + 1
            fan = high - low
            at = np.repeat(np.arange(len(q)), fan)
            child = np.arange(len(at)) - np.repeat(np.cumsum(fan) - fan, fan) + low[at]
            first_of, end_of = children, np.r_[children[1:], count]
            q, node, overlap = q[at], child, overlap[at]
            behind = end_of[node] - 1 > q
            q, node, overlap = q[behind], node[behind], overlap[behind]
            smallest = np.minimum.reduceat(size, first_of)
        overlap = overlap + np.bitwise_count(word[q] & word[first_of[node]])
        rest = rest - np.bitwise_count(word)
        most = rest if len(first_of) == count else np.maximum.reduceat(rest, first_of)
        best = overlap + np.minimum(rest[q], most[node])
        keep = (100 + percent) * best >= percent * (size[q] + np.maximum(smallest[node], best))
        if not keep.all():
            q, node, overlap = q[keep], node[keep], overlap[keep]
        if not len(q):
            break
    # Sets that still share a node are equal in all shared elements.
    fan = end_of[node] - first_of[node]
    at = np.repeat(np.arange(len(q)), fan)
    right = np.arange(len(at)) - np.repeat(np.cumsum(fan) - fan, fan) + first_of[node][at]
    q, overlap = q[at], overlap[at]
    linked = (right > q) & ((100 + percent) * overlap >= percent * (size[q] + size[right]))
    return q[linked], right[linked]
