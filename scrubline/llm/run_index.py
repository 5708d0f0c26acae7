"""Lengths of repeated matches from a run-length compressed Burrows-Wheeler transform.

In the transform of a repetitive text equal bytes stand in long runs. Only where a run begins
or ends must a suffix be compared with its neighbour; everywhere else its match is the match
of the suffix one byte earlier, less that byte. So the match lengths of all positions follow
from samples at the run ends in one pass over the text.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in sorted order, by doubling the compared length."""
    n = len(text)
    # As many leading bytes as fit one number, written in the digits that the text uses.
    used = np.bincount(text, minlength=256) > 0
    base = int(used.sum()) + 1
    step = next(d for d in range(63, 0, -1) if base**d < 1 << 64)
    padded = np.concatenate([np.cumsum(used).astype(np.uint64)[text], np.zeros(step, np.uint64)])
    key = np.zeros(n, dtype=np.uint64)
    for j in range(step):
        key = key * np.uint64(base) + padded[j : j + n]
    order = np.argsort(key)
    new = np.r_[True, np.diff(key[order]) != 0]
    rank = np.empty(n, dtype=np.int64)
    # The rank of a group is the place of its first member, so other groups keep theirs.
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
    while len(tied):
        # Only suffixes that are still tied are sorted again, each group in its own place.
        members = order[tied]
        after = members + step
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        pair = rank[members] << 32 | second
        again = np.argsort(pair)
        members, pair = members[again], pair[again]
        order[tied] = members
        fresh = np.r_[True, np.diff(pair) != 0]
        rank[members] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    return order


def _common(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of pairs of suffixes."""
    n = len(text)
    words = np.zeros(n + 8, dtype=np.uint64)
    padded = np.concatenate([text.astype(np.uint64), np.zeros(16, np.uint64)])
    for j in range(8):
        words |= padded[j : j + n + 8] << np.uint64(8 * j)
    length = np.zeros(len(left), dtype=np.int64)
    live = np.arange(len(left))
    most = n - np.maximum(left, right)
    while len(live):
        differ = words[np.minimum(left[live] + length[live], n)] ^ words[np.minimum(right[live] + length[live], n)]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        length[live] += same
        live = live[(same == 8) & (length[live] < most[live])]
    return np.minimum(length, most)


def match_lengths(text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest match that starts anywhere else."""
    n = len(text)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    order = suffix_order(text)
    # The byte before each suffix; the first suffix has none and is a run of its own.
    transform = np.where(order > 0, text[order - 1].astype(np.int64), -1)
    edge = transform[1:] != transform[:-1]
    best = np.zeros(n, dtype=np.int64)
    for heads in (True, False):
        # Samples at run heads look at the suffix before, those at run ends at the one after.
        at = np.flatnonzero(edge) + (1 if heads else 0)
        near = at - 1 if heads else at + 1
        here = order[at]
        sample = np.full(n, -1, dtype=np.int64)
        sample[here] = here + _common(text, here, order[near])
        lone = order[0 if heads else -1]  # nothing stands before the first or after the last
        sample[lone] = lone
        if sample[0] < 0:
            sample[0] = _common(text, np.zeros(1, np.int64), order[np.flatnonzero(order == 0) + (-1 if heads else 1)])[0]
        last = np.maximum.accumulate(np.where(sample >= 0, np.arange(n), 0))
        best = np.maximum(best, sample[last] - np.arange(n))
    return best
