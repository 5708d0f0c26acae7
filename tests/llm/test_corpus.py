"""The corpus operators against plain versions, on small tables with odd rows.

All texts are made up for these tests.
"""

import bisect
import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrubline.llm import context_tree, ngram_join, passages, phrases
from scrubline.llm.decontaminate import contained_items
from scrubline.llm.lm_score import score_documents
from scrubline.llm.ngram_join import ngram_components
from scrubline.llm.packing import load_tokenizer, pack_documents, plan_packing
from scrubline.llm.passages import _similar_parts, remove_passages, repeated_passages
from scrubline.llm.quality import binomial_tail, choose_cutoff, quality_verdicts
from scrubline.llm.repeated_bytes import remove_repeats
from scrubline.llm.run_index import match_lengths, suffix_order
from scrubline.llm.set_trie import joined_labels
from scrubline.llm.sharding import hash_shards
from scrubline.llm.toxicity import fit_severity, score_severity
from scrubline.llm.warc import read_archives, write_archives

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text):
    return [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in WORD.findall((text or "").encode())]


def make_texts(seed=3, count=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(70)
    out = [text(120), *(text(rng.randint(20, 300)) for _ in range(count - 1))]
    out += [out[0], out[0], out[1].upper(), out[2] + " end", out[3].replace(" ", "\n", 5)]
    out += [f"{text(40)} {passage} {text(40)}" for _ in range(4)]
    out += [None, "", " \t\n", "one", "one two", "ONE two", "x" * 5000, "ab " * 3000, "same line here\n" * 40]
    return out


# A column named like one of the operators' own must not get in the way.
def table(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long")


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def components(texts, n, percent):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_ngram_components_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs).collect()}
    assert got == components(texts, 4, 85)


def test_trie_join_matches_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(20):
        base = rng.integers(0, 10**9, 120)
        sets = [np.unique(np.r_[rng.permutation(base)[: 120 - k], rng.integers(0, 10**9, k)]) for k in rng.integers(0, 25, 30)]
        label = joined_labels(np.concatenate(sets), np.array([len(s) for s in sets]), 85)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                assert label[i] == label[j] or 100 * both < 85 * (len(a) + len(b) - both)


def test_run_index_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        text = rng.integers(97, 97 + int(rng.integers(1, 4)), int(rng.integers(1, 40))).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_order(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        longest = lambda i, j: next((k for k in range(len(raw) - max(i, j)) if raw[i + k] != raw[j + k]), len(raw) - max(i, j))
        want = [max([longest(i, j) for j in range(len(raw)) if i != j], default=0) for i in range(len(raw))]
        assert match_lengths(text).tolist() == want


def test_repeated_strings_are_removed_exactly(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for row in remove_repeats(docs).collect():
        b = raw[row.doc_id]
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(b) else 0
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(b), int(gone.sum()), runs, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_packing_keeps_every_token_in_full_sequences(docs, texts):
    rows = pack_documents(docs, size=256).collect()
    tokenizer, places, ids = load_tokenizer(), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == r.length <= 256 and (r.piece == 0 or r.length == 256)
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: tokenizer.encode_ordinary(t or "") + [2] for i, t in enumerate(texts)}
    for placed in map(sorted, places.values()):
        assert [p[0] for p in placed] == [sum(p[1] for p in placed[:i]) for i in range(len(placed))]
        assert sum(p[1] for p in placed) <= 256


def test_plan_uses_each_piece_once_and_fills_exact_complements():
    counts = np.zeros(101, dtype=int)
    counts[[60, 40, 50, 30, 20, 25]] = [7, 7, 5, 3, 3, 4]
    used = Counter()
    for times, content in plan_packing(counts):
        assert sum(length * many for length, many in content) <= 100
        used.update({length: times * many for length, many in content})
    assert used == {60: 7, 40: 7, 50: 5, 30: 3, 20: 3, 25: 4}
    assert sum(times for times, _ in plan_packing(counts)) == 12  # 1200 tokens in 100 each


def best_fit_decreasing(lengths, size):
    """The number of sequences when each piece, longest first, goes where it fits best."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else size
        bisect.insort(gaps, gap - length)
    return len(gaps)


def test_packing_takes_no_more_sequences_than_best_fit(spark, data_root):
    tokens = load_tokenizer()
    texts = [row.text or "" for row in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    given = [len(ids) + 1 for ids in tokens.encode_ordinary_batch(texts)]
    rng = random.Random(6)
    for sizes in (given, [rng.randint(1, 1024) for _ in range(3000)], [rng.randint(100, 400) for _ in range(3000)]):
        pieces = [piece for size in sizes for piece in [1024] * (size // 1024) + [size % 1024] if piece]
        plan = plan_packing(np.bincount(pieces, minlength=1025))
        used = Counter()
        for times, content in plan:
            assert sum(length * many for length, many in content) <= 1024
            used.update({length: times * many for length, many in content})
        assert used == Counter(pieces)
        assert sum(times for times, _ in plan) <= best_fit_decreasing(pieces, 1024)


def test_quality_counts_and_safe_cutoffs(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    for r in quality_verdicts(docs, labels).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text.encode())
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(inside), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w)) and r.kept <= (not r.base_failed)
    assert binomial_tail(0, 100, 0.02) == pytest.approx(0.98**100)
    good, bad = np.zeros(101), np.zeros(101)
    good[0], good[60], bad[80] = 1000, 5, 50
    assert choose_cutoff(good, bad, 0.02, 0.05) == 79
    assert choose_cutoff(good / 100, bad, 0.02, 0.05) is None  # too few to be sure


def test_leaks_match_exact_containment(spark, docs, texts):
    items = [" ".join(texts[5].split()[3:20]), texts[66].upper(), "one two", None, "not there at all in any text"]
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    want = set()
    for i, item in enumerate(items):
        mine = runs((item or "").lower().split())
        want |= {(d, i) for d, t in enumerate(texts) if mine and 100 * len(mine & runs((t or "").lower().split())) >= 80 * len(mine)}
    found = contained_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_shared_passages_are_found_and_cut_once(docs, texts):
    found = repeated_passages(docs)
    with_passage = range(65, 69)
    covered = {r.doc_id: r for r in found.collect() if r.doc_id in with_passage}
    assert sorted(covered) == [66, 67, 68] and all(r.source_id == 65 and r.n_words >= 70 for r in covered.values())
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    passage = " ".join(texts[65].split()[40:110])
    assert [i for i in with_passage if passage in left[i]] == [65]
    assert left[10] == texts[10] and 60 not in left


@pytest.mark.parametrize("n_words", [50, 60, 70])
def test_a_passage_with_one_changed_word_is_similar_wherever_the_change_is(n_words):
    rng = np.random.default_rng(5)
    runs = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    passage = runs(n_words - 4)
    for change in range(n_words):
        changed = passage.copy()
        broken = slice(max(0, change - 4), change + 1)
        changed[broken] = runs(len(changed[broken]))
        found = _similar_parts(np.concatenate([runs(90), changed, runs(90)]), np.concatenate([runs(30), passage, runs(60)]), 80, 46)
        assert len(found) == 1 and found[0][1] - found[0][0] >= 46 and found[0][4] >= 0.8
    # An exact repeat that is too short to be one with any words around it.
    assert not _similar_parts(np.concatenate([runs(90), passage[:38], runs(90)]), np.concatenate([runs(30), passage[:38], runs(60)]), 80, 46)


def test_passages_of_several_sources_in_one_document_are_all_found(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows = []
    for i in range(0, 60, 3):
        one, other = text(90), text(90)
        rows += [(i, f"{text(60)} {one} {text(60)}"), (i + 1, f"{text(60)} {other} {text(60)}"), (i + 2, f"{text(50)} {one} {text(50)} {other} {text(50)}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {(i + 2, i + k) for i in range(0, 60, 3) for k in (0, 1)}
    # An exact repeat has the same signatures as its source.
    assert {(r.doc_id, r.source_id) for r in found} == want and all(r.n_words >= 90 for r in found)


def test_a_passage_is_found_though_an_older_document_holds_parts_of_it(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows = []
    for i in range(0, 60, 3):
        start, end = text(40), text(40)
        rows += [(i, f"{text(60)} {start} {text(60)} {end}"), (i + 1, f"{text(60)} {start} {end} {text(60)}"), (i + 2, f"{text(50)} {start} {end} {text(50)}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found if r.n_words >= 80} == {(i + 2, i + 1) for i in range(0, 60, 3)}


def test_changed_passages_are_found_among_documents_with_a_common_text(spark):
    """All pairs of documents share a text of 38 words, which is too short to be a passage."""
    rng = random.Random(10)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    common, rows = text(38), []
    for i in range(0, 120, 2):
        passage = text(70)
        changed = passage.copy()
        changed[rng.randrange(70)] = "changed"
        rows += [(i + k, " ".join(text(60) + common + text(60) + p + text(60))) for k, p in enumerate((passage, changed))]
    found = {(r.doc_id, r.source_id) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {(i + 1, i) for i in range(0, 120, 2)}
    assert found <= want and len(found) >= 0.9 * len(want)


def test_repeated_strings_do_not_reach_into_the_next_text(spark):
    rows = [(1, "b" * 100 + "\0" * 150), (2, "\0" * 200), (3, "b" * 100 + "\0" * 120)]
    left = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: 220, 2: 0, 3: 220}


def test_scores_match_plain_counts(docs, texts):
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 == 2).collect()}
    tokens = {i: words(t) + [None] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    plain, nasty = [f"word{i}" for i in range(300)], ["vilefoo", "vilebar", "grimbaz"]  # made-up insults
    rows = []
    for i in range(600):
        grade = (i % 5 == 0) + (i % 10 == 0)
        rows.append((i, " ".join(rng.choices(plain, k=40) + rng.choices(nasty, k=4 * grade)), grade))
    texts = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(texts, texts.where("doc_id < 400").select("doc_id", "grade"))
    scored = score_severity(texts, model).join(texts.select("doc_id", F.col("grade").alias("actual")), "doc_id").where("doc_id >= 400")
    assert scored.where("toxic <> (actual > 0)").count() <= 2
    assert scored.where("grade = actual").count() >= 190


def test_shards_fit_and_hot_ids_are_spread(spark, docs, texts):
    rows = hash_shards(docs, max_bytes=20000).collect()
    held = Counter()
    for r in rows:
        held[r.shard] += r.n_bytes
    assert len(rows) == len(texts) and all(held[r.shard] == r.shard_bytes <= 20000 for r in rows)
    assert not [a for a in held for b in held if a != b and b.startswith(a)]
    hot = spark.range(500).select(F.lit(1).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"))
    assert all(r.shard_bytes <= 5000 for r in hash_shards(hot, max_bytes=5000).collect())


def test_archives_round_trip(spark, tmp_dir):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 100_000, "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://made.example/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in read_archives(write_archives(pages, tmp_dir)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {0: 3, 1: 2, 2: None, 3: None, 4: None, 5: None}
    assert all(r.intact and r.payload_bytes == len((html[i] or "").encode()) for i, r in got.items())


def test_empty_tables(spark, docs):
    empty, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [x.count() for x in (
        ngram_components(empty), remove_repeats(empty), pack_documents(empty), quality_verdicts(empty, labels), contained_items(empty, items),
        repeated_passages(empty), score_documents(empty, F.lit(False)), hash_shards(empty),
    )] == [0] * 8


def test_memory_of_scoring_does_not_grow_with_the_keys_of_a_context(monkeypatch):
    sizes, mix = [], context_tree.mix

    def watched(totals, share, context, byte, below):
        sizes.append(len(byte))
        return mix(totals, share, context, byte, below)

    monkeypatch.setattr(context_tree, "mix", watched)
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 32, 60_000))
    context_tree.subtree(keys, np.ones(len(keys)))
    assert max(sizes) <= 1 << 15


def test_memory_of_counting_words_does_not_grow_with_the_batch():
    text = " ".join(f"w{i * 7919 % 100_003}" for i in range(1000))
    batch = pa.record_batch([pa.array(["en"] * 1000), pa.array([text] * 1000)], names=["lang", "text"])
    list(phrases._count_words(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    for _ in phrases._count_words(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20, peak


def test_few_similar_sets_leave_the_other_texts_in_place(spark, monkeypatch):
    plans, staged = {}, ngram_join.staged

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(ngram_join, "staged", watched)
    # Only tables of a known small size are sent to all texts.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    rows = [(i, " ".join(f"w{i // 2}x{j}" for j in range(60 + i % 2))) for i in range(40)]
    try:
        found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(40)}
    assert "BroadcastHashJoin" in plans["links"] and "SortMergeJoin" not in plans["links"]


def shuffled_texts(df):
    """How many rows with a text are sent to other tasks when ``df`` is evaluated."""
    df.collect()
    todo, sent = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        plan = todo.pop()
        if plan.nodeName() == "Exchange" and "text" in [plan.output().apply(i).name() for i in range(plan.output().size())]:
            sent += plan.metrics().get("shuffleRecordsWritten").get().value()
        todo += [plan.children().apply(i) for i in range(plan.children().size())]
    return sent


@pytest.fixture()
def large_tables(spark):
    """Spark joins as it does when all tables are too large to be sent whole."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_texts_without_a_similar_one_are_not_shuffled(spark, monkeypatch, large_tables):
    sent, staged = {}, ngram_join.staged

    def watched(df, name):
        sent[name] = shuffled_texts(df) if name == "links" else 0
        return staged(df, name)

    monkeypatch.setattr(ngram_join, "staged", watched)
    # Of 400 texts, the first 20 are pairs.
    rows = [(i, " ".join(f"w{i // 2 if i < 20 else i}x{j}" for j in range(60 + i % 2))) for i in range(400)]
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 if i < 20 else i for i in range(400)}
    assert 20 <= sent["links"] < 100


def test_texts_without_a_repeated_passage_are_not_shuffled(spark, monkeypatch, large_tables):
    sent, staged = [], passages.staged

    def watched(df, name):
        sent.append(shuffled_texts(df) if name == "similar-parts" else 0)
        return staged(df, name)

    monkeypatch.setattr(passages, "staged", watched)
    # Of 400 texts, the first 20 share a passage with one other.
    text = lambda name, n: " ".join(f"{name}x{j}" for j in range(n))
    rows = [(i, f"{text(f'a{i}', 60)} {text(f'p{i // 2}', 70) if i < 20 else text(f'b{i}', 70)} {text(f'c{i}', 60)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.source_id) for r in found.collect()} == {(i + 1, i) for i in range(0, 20, 2)}
    assert 20 <= max(sent) < 100
    cut = remove_passages(docs, found)
    assert 10 <= shuffled_texts(cut) < 100
    assert {i: t for i, t in cut.collect()} == {i: t.replace(f"{text(f'p{i // 2}', 70)} ", "") if i < 20 and i % 2 else t for i, t in rows}
