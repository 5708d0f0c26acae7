"""Scores of documents under language models of the corpus.

Two models learn from the training documents: word counts with one added to each count, and
a context tree over bytes (:mod:`scrubline.llm.context_tree`). The documents are dealt into
parts; each part gets the counts of the words and byte runs that occur in it, so neither
the vocabulary nor the tree has to fit one machine.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.context_tree import DEPTH, Top, subtree
from scrubline.llm.corpus import corpus_table, staged
from scrubline.llm.words import Words, blocks

# Text bytes of the documents that are counted and scored together.
PART_BYTES = 24 << 20
# Text bytes whose byte runs are held at once; each takes some hundred bytes of memory.
BLOCK = 1 << 18
# Newly counted keys that are held before they are added to the counts so far.
MERGE_KEYS = 400_000
_SPACE, _END = 32, 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U64 = np.uint64
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"


def _byte_runs(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with those before it as a key of the context tree, and its row.

    A text is its words in lower case, one space between them and a line feed at the end;
    before its start stand line feeds.
    """
    lengths = words.end - words.start
    size = np.maximum(np.bincount(words.row, weights=lengths + 1, minlength=rows).astype(np.int64), 1)
    first = np.concatenate([[0], np.cumsum(size + DEPTH)])
    before = np.cumsum(lengths + 1) - (lengths + 1)
    begin = first[words.row] + DEPTH + before - before[words.first[words.row]] if len(before) else before
    along = np.cumsum(lengths) - lengths
    steps = np.arange(int(lengths.sum()))
    text = np.full(first[-1], _SPACE, dtype=np.uint8)
    text[steps + np.repeat(begin - along, lengths)] = _LOWER[words.data[steps + np.repeat(words.start - along, lengths)]]
    inside = np.ones(len(text), dtype=bool)
    for back in range(DEPTH):
        text[first[:-1] + back] = _END
        inside[first[:-1] + back] = False
    text[first[1:] - 1] = _END
    wide = text.astype(np.int64)
    runs = wide.copy()
    for back in range(1, DEPTH + 1):
        runs[back:] |= wide[:-back] << 8 * (DEPTH - back + 1)
    return runs[inside], np.repeat(np.arange(rows), size)


def _word_keys(words: Words) -> np.ndarray:
    """Keys of words are negative, those of byte runs are not."""
    return (words.hash >> _U64(1) | _U64(1 << 63)).astype(np.int64)


class _Lookup:
    """Values by key, found through hash tables instead of a search for each key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.tables = keys, values, []
        left = np.arange(len(keys))
        while len(left):
            bits = max(4, int(4 * len(left)).bit_length())
            factor = _U64((0x9E3779B97F4A7C15 + 2 * len(self.tables)) % (1 << 64))
            slot = self._slot(keys[left], factor, bits)
            table = np.zeros(1 << bits, dtype=np.int32)
            table[slot] = left
            self.tables.append((factor, bits, table))
            # Keys that lost their slot to another one go to the next, smaller table.
            left = left[table[slot] != left]

    @staticmethod
    def _slot(keys: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
        return (keys.view(_U64) * factor >> _U64(64 - bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(0)
        at, missing = None, None
        for factor, bits, table in self.tables:
            if at is None:
                at = table[self._slot(keys, factor, bits)]
                missing = np.flatnonzero(self.keys[at] != keys)
            else:
                wanted = keys[missing]
                at[missing] = found = table[self._slot(wanted, factor, bits)]
                missing = missing[self.keys[found] != wanted]
            if not len(missing):
                break
        return self.values[at]


def _merged(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    keys, times = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _count_part(table: pa.Table) -> pa.Table:
    """Words and byte runs of one part with how often training documents hold them."""
    found: tuple[list, list] = ([], [])
    for batch in blocks(iter(table.to_batches()), size=BLOCK):
        words = Words(batch.column("text"))
        runs, row = _byte_runs(words, batch.num_rows)
        trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for pairs, keys, rows in zip(found, (_word_keys(words), runs), (words.row, row)):
            # The lowest bit says whether a training document holds the key.
            pairs.append(np.unique(keys.view(_U64) << _U64(1) | trains[rows].astype(_U64), return_counts=True))
            if sum(len(marked) for marked, _ in pairs[1:]) > MERGE_KEYS:
                pairs[:] = [_merged(pairs)]
    out = []
    for pairs, sign in zip(found, (_U64(1 << 63), _U64(0))):
        marked, times = _merged(pairs)
        pairs.clear()
        # Sorted keys lie side by side with and without the mark.
        keys, times = marked >> _U64(1), times * (marked & _U64(1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        keys, seen = keys[first], np.add.reduceat(times, first) if len(first) else times
        part = pa.array(np.full(len(keys), table.column("part")[0].as_py()), pa.int32())
        out.append(pa.table({"part": part, "key": (keys | sign).view(np.int64), "seen": seen}))
    return pa.concat_tables(out)


def _weigh_nearest(table: pa.Table) -> pa.Table:
    key = table.column("key").to_numpy()
    totals, weighted, _ = subtree(key, table.column("seen").to_numpy())
    node = np.flatnonzero(totals)
    value = np.concatenate([weighted, np.zeros(256)])[node]
    return pa.table({"near": pa.array(np.full(len(node), key[0] >> 8 * DEPTH), pa.int32()), "node": pa.array(node, pa.int32()), "seen": totals[node], "weighted": value})


def _run_scores(runs: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of every counted run: ``(key, value)``."""
    group = F.shiftright("key", 8 * (DEPTH - 1)).alias("nearest")
    near = runs.groupBy(group).applyInArrow(_weigh_nearest, "near int, node int, seen double, weighted double")
    near = near.groupBy("near", "node").agg(F.sum("seen").alias("seen"), F.sum("weighted").alias("weighted")).toPandas()  # 256 * 511 rows at most
    totals, below = np.zeros((256, 512)), np.zeros((256, 512))
    totals[near["near"], near["node"]] = near["seen"]
    below[near["near"], near["node"]] = near["weighted"]
    top = Top(totals, below[:, :256])

    def score(table: pa.Table) -> pa.Table:
        key = table.column("key").to_numpy()
        _, _, deep = subtree(key, table.column("seen").to_numpy())
        return pa.table({"key": key, "value": top.log10(key, deep)})

    return runs.groupBy(group).applyInArrow(score, "key long, value double")


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts under both models, which learn from the rows that are not ``held_out``.

    Words are compared in lower case (A-Z); a text's tokens are its words and one end. Returns
    one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training documents hold), ``train_tokens``, ``base_score`` (log10 probability under the
    word counts), ``score`` (log10 probability under the context tree) and ``n_bytes`` (of
    the scored text), so ``-score * log2(10) / n_bytes`` is the code length per byte. A null
    text is empty and has an end only. An empty table gives an empty result.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    volume, train_docs = named.agg(F.sum(F.octet_length("text") + 1), F.count_if(~F.col("held_out"))).first()
    parts = max(1, -(-(volume or 0) // PART_BYTES))
    dealt = named.withColumn("part", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(parts)).cast("int"))

    counted = staged(dealt.groupBy("part").applyInArrow(_count_part, "part int, key long, seen long"), "part-counts")
    totals = staged(counted.groupBy("key").agg(F.sum("seen").alias("seen")), "counts")
    known = totals.where("key < 0 and seen > 0").agg(F.count("*"), F.coalesce(F.sum("seen"), F.lit(0))).first()
    # The end is a token of its own, once in every training document.
    distinct, tokens = known[0] + (train_docs > 0), known[1] + train_docs
    by_word = totals.where("key < 0").select("key", F.col("seen").cast("double").alias("value"))
    values = by_word.unionByName(_run_scores(totals.where("key >= 0")))
    values = counted.select("part", "key").join(values, "key")

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys, value = values.column("key").to_numpy(), values.column("value").to_numpy()
        seen, chance = _Lookup(keys[keys < 0], value[keys < 0]), _Lookup(keys[keys >= 0], value[keys >= 0])
        del keys, value, values
        out = []
        for batch in blocks(iter(texts.to_batches()), size=BLOCK):
            rows, words = batch.num_rows, Words(batch.column("text"))
            times = seen(_word_keys(words))
            runs, row = _byte_runs(words, rows)
            score = np.bincount(row, weights=chance(runs), minlength=rows)
            base = np.bincount(words.row, weights=np.log10(times + 1), minlength=rows) + np.log10(train_docs + 1)
            n_tokens = words.per_row + 1
            base -= n_tokens * np.log10(tokens + distinct + 1)
            n_known = np.bincount(words.row, weights=times > 0, minlength=rows).astype(np.int64) + (train_docs > 0)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": n_tokens, "n_known": n_known,
                "train_tokens": np.full(rows, tokens), "base_score": base, "score": score, "n_bytes": np.bincount(row, minlength=rows),
            }))
        return pa.concat_tables(out)

    return dealt.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the checksum of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(corpus_table(spark, data_dir, "documents"), held_out)
