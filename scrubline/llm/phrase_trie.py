"""A double-array trie over phrases of word numbers, followed for all positions of a text at once."""

from __future__ import annotations

import numpy as np

# A word number is read in digits of this many bits, so that a node has few children, close together.
DIGIT_BITS = 6
DIGITS = 1 << DIGIT_BITS
# Nodes with more children get a stretch of slots of their own.
FEW = 16
# How often the other nodes of one size try slots before they get such a stretch too.
TRIES = 40


class PhraseTrie:
    """Phrases of one length, at least two words, as two arrays.

    The child of state ``s`` for digit ``d`` lies in slot ``base[s] + d``, and only if
    ``check`` of that slot is ``s``. Words count from 1; the state after the first word of a
    phrase is the word itself, so the root needs no slots. ``base`` of a last state holds the
    number of its phrase, from ``first`` on in the order of the sorted phrases.
    """

    def __init__(self, phrases: np.ndarray, first: int = 1):
        phrases = phrases[np.lexsort(phrases.T[::-1])]
        self.length = phrases.shape[1]
        self.words = int(phrases.max(initial=0))
        self.shifts = list(range(0, max(1, self.words.bit_length()), DIGIT_BITS))[::-1]
        self.base = np.zeros(max(self.words + 1, DIGITS), np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        state = phrases[:, 0].astype(np.int64)
        for word in phrases.T[1:]:
            for shift in self.shifts:
                digit = (word >> shift).astype(np.int64) & (DIGITS - 1)
                new = np.ones(len(phrases), bool)
                new[1:] = (state[1:] != state[:-1]) | (digit[1:] != digit[:-1])
                state = self._place(state[new], digit[new])[np.cumsum(new) - 1]
        self.base[state] = np.arange(first, first + len(phrases))
        self._extend(DIGITS)

    @classmethod
    def restored(cls, fields: dict) -> PhraseTrie:
        """The trie with the given ``vars``, which tasks can read without this package."""
        trie = object.__new__(cls)
        vars(trie).update(fields)
        return trie

    def _extend(self, slots: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(slots, np.int32)])
        self.check = np.concatenate([self.check, np.full(slots, -1, np.int32)])

    def _place(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Find slots for the children of one level; ``parent`` is grouped, digits ascend in it."""
        begin = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]]) if len(parent) else np.zeros(0, int)
        count = np.diff(np.r_[begin, len(parent)])
        start, room = len(self.base), 2 * int(count[count <= FEW].sum()) + DIGITS
        used, claimed = np.zeros(room + DIGITS, bool), np.zeros(room + DIGITS, np.int64)
        offset, apart = np.zeros(len(begin), np.int64), [np.flatnonzero(count > FEW)]
        random = np.random.default_rng(0)
        # Nodes with many children first, while most slots are free. All nodes of one size try at once.
        for size in range(FEW, 1, -1):
            left = np.flatnonzero(count == size)
            for _ in range(TRIES):
                if not len(left):
                    break
                at = random.integers(0, room, len(left))
                slots = at[:, None] + digit[begin[left][:, None] + np.arange(size)]
                free = np.flatnonzero(~used[slots].any(axis=1))
                claimed[slots[free]] = free[:, None]
                free = free[(claimed[slots[free]] == free[:, None]).all(axis=1)]
                used[slots[free]] = True
                offset[left[free]] = at[free]
                left = np.delete(left, free)
            apart.append(left)
        # Single children fit into any free slot.
        single = np.flatnonzero(count == 1)
        offset[single] = np.flatnonzero(~used)[: len(single)] - digit[begin[single]]
        apart = np.concatenate(apart)
        offset[apart] = len(used) + DIGITS * np.arange(len(apart))
        self._extend(len(used) + DIGITS * len(apart))
        slots = start + np.repeat(offset, count) + digit
        self.check[slots] = parent
        self.base[parent] = slots - digit
        return slots

    def starts(self, words: np.ndarray) -> np.ndarray:
        """For each position of a word sequence the number of the phrase that starts there, or 0.

        Word 0 belongs to no phrase. All positions advance together, one digit at a time.
        """
        out = np.zeros(len(words), np.int32)
        at = np.flatnonzero((words[: max(0, len(words) - self.length + 1)] > 0) & (words[: max(0, len(words) - self.length + 1)] <= self.words))
        state = words[at].astype(np.int64)
        for depth in range(1, self.length):
            word = words[at + depth]
            known = (word > 0) & (word <= self.words)
            at, state, word = at[known], state[known], word[known]
            for shift in self.shifts:
                slot = self.base[state] + (word >> shift & DIGITS - 1)
                go = self.check[slot] == state
                at, state, word = at[go], slot[go], word[go]
        out[at] = self.base[state]
        return out
