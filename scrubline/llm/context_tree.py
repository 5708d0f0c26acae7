"""Context-tree weighting over counted byte runs.

A context is the bytes before the next one, nearest first, so contexts form a tree. The next
byte is eight binary decisions. Every context holds a Krichevsky-Trofimov estimate for each
decision; weighting decides, from how well the counts fit, how much a context trusts its own
estimate and how much the longer contexts below it. All functions take the counts of whole
subtrees: ``key`` holds four context bytes and the next byte, the oldest in the highest bits.
"""

from __future__ import annotations

import numpy as np

# Bytes of the longest context; six at most, for keys of 64 bits.
DEPTH = 5
# Contexts whose 255 decisions are held at once.
_AT_ONCE = 2048
# Keys whose eight decisions are mixed at once.
_MIXED_AT_ONCE = 1 << 15
_BITS = np.arange(7, -1, -1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values."""
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    inverse = 1 / shifted
    series = inverse * (1 / 12 - inverse**2 * (1 / 360 - inverse**2 / 1260))
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.9189385332046727 + series - np.log(product)


def log_kt(totals: np.ndarray) -> np.ndarray:
    """Log probability of all decisions at each node under its own estimate."""
    zeros, ones = totals[:, 2::2], totals[:, 3::2]
    out = np.zeros((len(totals), 256))
    out[:, 1:] = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return out


def node_totals(context: np.ndarray, byte: np.ndarray, seen: np.ndarray, contexts: int) -> np.ndarray:
    """How often each node of the next byte's decision tree was passed; leaves are 256 to 511."""
    totals = np.bincount(context * 512 + 256 + byte, weights=seen, minlength=contexts * 512).reshape(contexts, 512)
    for low in (128, 64, 32, 16, 8, 4, 2, 1):
        totals[:, low : 2 * low] = totals[:, 2 * low : 4 * low : 2] + totals[:, 2 * low + 1 : 4 * low : 2]
    return totals


def weigh(totals: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of each node and the share that its own estimate gets."""
    own = log_kt(totals)
    both = np.logaddexp(own, below) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def paths(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes that lead to each byte, and the nodes that follow them."""
    leaf = byte[:, None].astype(np.int64) + 256
    return leaf >> (_BITS + 1), leaf >> _BITS


def mix(totals: np.ndarray, share: np.ndarray | float, context: np.ndarray, byte: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probability of each decision from a context and what the contexts below it say.

    Where a context was never seen the result is NaN, and the context above decides alone.
    """
    node, after = paths(byte)
    there = totals[context[:, None], node]
    own = (totals[context[:, None], after] + 0.5) / (there + 1)
    part = share if isinstance(share, float) else share[context[:, None], node]
    out = part * own + (1 - part) * np.where(np.isnan(below), own, below)
    return np.where(there > 0, out, np.nan)


def subtree(key: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weigh all contexts that share their two nearest bytes.

    Returns the totals and weighted log probabilities of the shared context's nodes, and for
    each key the probabilities of its eight decisions from that context on.
    """
    order = np.argsort(key)
    key, seen = key[order], seen[order].astype(np.float64)
    byte, deep, below = key & 0xFF, np.empty((len(key), 8)), np.zeros((1, 256))
    third = np.flatnonzero(np.r_[True, np.diff(key >> _shift(3)) != 0])
    new = np.r_[True, np.diff(key >> 8) != 0]
    # Whole subtrees of three-byte contexts, as many as bring enough contexts together.
    batch = np.cumsum(new)[third] // _AT_ONCE
    edges = np.append(third[np.r_[True, np.diff(batch) != 0]], len(key))
    for first, last in zip(edges, edges[1:]):
        part = slice(first, last)
        found, weights = np.full((last - first, 8), np.nan), None
        for depth in range(DEPTH, 2, -1):
            change = np.r_[True, np.diff(key[part] >> _shift(depth)) != 0]
            context = np.cumsum(change) - 1
            totals = node_totals(context, byte[part], seen[part], context[-1] + 1)
            if weights is None:
                weights, share = log_kt(totals), 1.0
            else:
                weights, share = weigh(totals, np.add.reduceat(weights, inner[change], axis=0))
            found, inner = mix(totals, share, context, byte[part], found), context
        deep[part] = found
        below += weights.sum(axis=0)
    alone = np.zeros(len(key), dtype=np.int64)
    totals = node_totals(alone, byte, seen, 1)
    weighted, share = weigh(totals, below)
    for at in range(0, len(key), _MIXED_AT_ONCE):
        part = slice(at, at + _MIXED_AT_ONCE)
        deep[part] = mix(totals, share, alone[part], byte[part], deep[part])
    back = np.empty_like(deep)
    back[order] = deep
    return totals[0], weighted[0], back


def _shift(depth: int) -> int:
    """Bits of a key below its context of ``depth`` bytes."""
    return 8 * (DEPTH - depth + 1)


class Top:
    """The root of the tree and its contexts of one byte."""

    def __init__(self, totals: np.ndarray, below: np.ndarray):
        """``totals`` has 512 and ``below`` 256 columns, with one row per nearest byte."""
        self.near = totals
        weighted, self.near_share = weigh(totals, below)
        self.root = totals.sum(axis=0, keepdims=True)
        _, self.root_share = weigh(self.root, weighted.sum(axis=0, keepdims=True))

    def log10(self, key: np.ndarray, deep: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's last byte after its context."""
        parts = [slice(at, at + _MIXED_AT_ONCE) for at in range(0, len(key), _MIXED_AT_ONCE)]
        return np.concatenate([np.zeros(0), *(self._log10(key[part], deep[part]) for part in parts)])

    def _log10(self, key: np.ndarray, deep: np.ndarray) -> np.ndarray:
        byte, near = key & 0xFF, key >> _shift(1)
        chance = mix(self.near, self.near_share, near, byte, deep)
        chance = mix(self.root, self.root_share, np.zeros(len(key), np.int64), byte, chance)
        return np.log10(np.where(np.isnan(chance), 0.5, chance)).sum(axis=1)
