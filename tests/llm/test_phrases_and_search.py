"""Phrase mining and ranked search against plain versions.

All texts are made up for these tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scrubline.llm import phrases, ranked_search
from scrubline.llm.impact_tree import ImpactTree
from scrubline.llm.phrase_trie import PhraseTrie
from scrubline.llm.phrases import collocations
from scrubline.llm.ranked_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = ["the", "Of", "new", "york", "city", "são", "paulo", "a-b", "x"]
    rare = ["".join(rng.choices("abcdeé", k=6)) for _ in range(300)]
    texts = []
    for _ in range(120):
        words = [rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.randint(5, 60))]
        words += ["New", "York", "City"] * rng.randint(0, 2)
        texts.append("".join(w + rng.choice([" ", " ", " ", " ", "\t", ", ", ".", "\n", " ; "]) for w in words))
    texts += [None, "", " \t\n", "...", "x " * 3000, texts[0], texts[0], "É é", "new york" * 2]
    langs = ["en", "pt", None, "und", ""]
    return [(i, text, langs[i % 5], i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like the operators' own must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")


def plain_collocations(rows, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(phrase)
                      and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in around):
                continue
            score, cut = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("part", [None, 3])
def test_collocations_equal_a_plain_count(monkeypatch, docs, rows, part):
    if part:  # Words and phrases then come in several broadcasts.
        monkeypatch.setattr(phrases, "PART_WORDS", part)
        monkeypatch.setattr(phrases, "PART_PHRASES", 20)
    got = collocations(docs, min_count=5, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(rows, 5, 40)
    assert len(want) > 60
    assert sorted(tuple(row) for row in got.collect()) == want


def test_trie_finds_the_phrases_that_start_at_each_position():
    rng = np.random.default_rng(1)
    for length in (2, 3):
        listed = np.unique(rng.integers(1, 40, (400, length)).astype(np.int32), axis=0)
        text = rng.integers(0, 45, 5000).astype(np.int32)
        number = {tuple(phrase): i + 7 for i, phrase in enumerate(listed.tolist())}
        want = [number.get(tuple(text[i : i + length].tolist()), 0) for i in range(len(text))]
        assert PhraseTrie(listed, 7).starts(text).tolist() == want


def test_phrase_trie_grows_with_its_phrases():
    # Common words are followed by many others, far apart in number.
    rng = np.random.default_rng(3)
    listed = np.unique(np.minimum(rng.zipf(1.3, (40_000, 2)), 50_000).astype(np.int32), axis=0)
    listed = np.unique(np.r_[listed, np.c_[listed[:, 0], rng.integers(1, 50_000, len(listed))].astype(np.int32)], axis=0)
    trie = PhraseTrie(listed)
    assert trie.starts(listed.reshape(-1))[::2].tolist() == list(range(1, len(listed) + 1))
    assert len(trie.base) < 50_001 + 8 * len(listed)


def plain_search(rows, items, top):
    docs = [(i, Counter(TERM.findall(lower(text)))) for i, text, *_ in rows]
    docs = [(i, terms, terms.total()) for i, terms in docs if terms]
    n_docs, n_terms = len(docs), sum(n for *_, n in docs)
    holders, out = Counter(term for _, terms, _ in docs for term in terms), []
    for item, text in items:
        scores = []
        for i, terms, n in docs:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                for t in TERM.findall(lower(text)) if t in terms
            )
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_a_plain_ranking(monkeypatch, spark, docs, rows, small):
    if small:  # Items then come in several blocks and documents in many trees.
        monkeypatch.setattr(ranked_search, "SEARCH_TERMS", 10)
        monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 7)
    items = [(1, "new YORK city, são são"), (2, rows[3][1]), (3, None), (4, "?!"), (5, "unknownword"), (6, "É")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = best_documents(docs, table, top=9)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(row) for row in got.collect()) == plain_search(rows, items, 9)


def test_tree_search_finds_the_best_sums():
    rng = np.random.default_rng(2)
    for _ in range(20):
        grid = rng.integers(0, 9, (int(rng.integers(1, 30)), int(rng.integers(1, 3000))))
        grid[rng.random(grid.shape) < 0.7] = 0
        terms, documents = grid.nonzero()
        asked = rng.permutation(len(grid))[: int(rng.integers(1, 9))]
        weights, ids = rng.integers(1, 5, len(asked)), rng.permutation(grid.shape[1])
        sums = weights @ grid[asked]
        column, score = ImpactTree(terms, documents, grid[terms, documents]).search(asked, weights, ids, 5)
        want = sorted((-s, i, c) for c, (s, i) in enumerate(zip(sums.tolist(), ids.tolist())) if s)[:5]
        assert [(-s, ids[c], c) for c, s in zip(column, score)] == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert collocations(none).count() == 0
    items = spark.createDataFrame([(1, "new york")], "item_id long, text string")
    assert best_documents(none, items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
