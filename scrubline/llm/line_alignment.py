"""The longest common subsequence of two lists of lines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Bits that are kept to trace a subsequence back; longer lists are halved first.
TRACED_BITS = 1 << 26


def _rows(a: Sequence, b: Sequence) -> list[int]:
    """Bit ``i`` of row ``j`` is 0 where line ``i`` of ``a`` lengthens the subsequence with ``b[:j + 1]``."""
    places: dict = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, rows = full, []
    for line in b:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    return rows


def _lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the common subsequence of ``b`` with each beginning of ``a``."""
    row = (_rows(a, b) or [(1 << len(a)) - 1])[-1]
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), count=len(a), bitorder="little")
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def common_lines(a: Sequence, b: Sequence) -> list[int]:
    """Positions in ``a`` of one longest common subsequence with ``b``, ascending."""
    begin = 0
    while begin < min(len(a), len(b)) and a[begin] == b[begin]:
        begin += 1
    end = 0
    while end < min(len(a), len(b)) - begin and a[-1 - end] == b[-1 - end]:
        end += 1
    inner_a, inner_b = a[begin : len(a) - end], b[begin : len(b) - end]
    if not len(inner_a) or not len(inner_b):
        inner = []
    elif len(inner_a) * len(inner_b) <= TRACED_BITS or len(inner_b) == 1:
        inner = _traced(inner_a, inner_b)
    else:
        half = len(inner_b) // 2
        after = _lengths(inner_a[::-1], inner_b[half:][::-1])[::-1]
        cut = int(np.argmax(_lengths(inner_a, inner_b[:half]) + after))
        inner = common_lines(inner_a[:cut], inner_b[:half]) + [cut + i for i in common_lines(inner_a[cut:], inner_b[half:])]
    return [*range(begin), *(begin + i for i in inner), *range(len(a) - end, len(a))]


def _traced(a: Sequence, b: Sequence) -> list[int]:
    rows = _rows(a, b)
    i, j, found = len(a) - 1, len(b) - 1, []
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]
