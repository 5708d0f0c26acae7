"""Sketches of sets that bound from below in how many elements two sets differ.

Each element flips one bit of the sketch. Elements that two sets share flip the same bits in
both, so the sketches differ in at most as many bits as the sets do in elements. A sketch has
one to two bits for each element, a power of two; folding one in half by exclusive or gives the
sketch of half the length.
"""

from __future__ import annotations

import numpy as np

from scrubline.llm.set_trie import merge_labels

# Words of two sketches that are compared at once.
COMPARED = 1 << 20


def sketches(row: np.ndarray, value: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketch words of all sets, one after the other, and how many words each set has.

    ``row`` names the set of each ``value``; ``sizes`` are the numbers of elements.
    """
    words = np.where(sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64), 0)
    first = np.cumsum(words) - words
    bit = value.astype(np.int64) & (64 * words[row] - 1)
    flips = np.bincount(64 * first[row] + bit, minlength=64 * int(words.sum())) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64), words


def close_labels(held: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set when all sets are linked whose sketches allow for the similarity.

    No two sets with ``100 * intersection >= percent * union`` get different labels. Labels are
    positions of sets.
    """
    label = np.arange(len(held))
    words = np.array([len(sketch) // 8 for sketch in held])
    for width in np.unique(words):
        # Larger sets that can still be similar take part with folded sketches.
        near = np.flatnonzero((words == width) | ((words > width) & (percent * sizes <= 100 * 64 * width)))
        near = near[np.argsort(sizes[near], kind="stable")]
        table = np.zeros((len(near), width), np.uint64)
        for length in np.unique(words[near]):
            at = np.flatnonzero(words[near] == length)
            rows = np.frombuffer(b"".join([held[i] for i in near[at]]), np.uint64).reshape(len(at), length // width, width)
            table[at] = np.bitwise_xor.reduce(rows, axis=1)
        label = _joined(label, near, table, sizes[near], percent)
    return label


def _joined(label: np.ndarray, near: np.ndarray, table: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Merge the labels of close sets; ``size`` ascends."""
    begin, left, right, waiting = 0, [], [], 0
    while begin < len(near):
        end = int(np.searchsorted(size, size[begin] * 100 // percent, side="right"))
        stop = min(len(near), begin + max(1, COMPARED // (table.shape[1] * (end - begin))))
        end = int(np.searchsorted(size, size[stop - 1] * 100 // percent, side="right"))
        differ = np.zeros((stop - begin, end - begin), np.int64)
        for word in table.T:
            differ += np.bitwise_count(word[begin:stop, None] ^ word[None, begin:end])
        close = (100 + percent) * differ <= (100 - percent) * (size[begin:stop, None] + size[None, begin:end])
        a, b = np.nonzero(close)
        a, b = a[a < b], b[a < b]
        left.append(near[begin + a]), right.append(near[begin + b])
        waiting, begin = waiting + len(a), stop
        if waiting > COMPARED or begin == len(near):
            label = merge_labels(label, np.concatenate(left), np.concatenate(right)) if waiting else label
            left, right, waiting = [], [], 0
    return label
