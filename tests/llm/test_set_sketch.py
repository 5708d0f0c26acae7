"""Sketches of sets must never part two similar sets, and part those that only share a phrase."""

import random

import numpy as np

from scrubline.llm.set_sketch import close_labels, sketches


def labels(sets, percent):
    sizes = np.array([len(s) for s in sets])
    words, length = sketches(np.repeat(np.arange(len(sets)), sizes), np.array([x for s in sets for x in s], np.uint64), sizes)
    ends = np.cumsum(length)
    return close_labels([words[end - n : end].tobytes() for end, n in zip(ends, length)], sizes, percent)


def test_similar_sets_stay_together():
    rng = random.Random(5)
    sets = []
    for _ in range(40):
        base = rng.sample(range(1 << 50), rng.randint(1, 300))
        for _ in range(5):
            kept = [x for x in base if rng.random() > 0.06] or base
            sets.append(set(kept) | {rng.randrange(1 << 50) for _ in range(rng.randint(0, len(base) // 12))})
    for percent in (40, 85):
        label = labels(sets, percent)
        linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
        assert len(linked) > 50 and all(label[i] == label[j] for i, j in linked)


def test_sets_around_one_phrase_are_parted():
    rng = random.Random(6)
    phrase = set(range(12))
    assert len(set(labels([phrase | {rng.randrange(1 << 50) for _ in range(100)} for _ in range(500)], 85))) == 500
