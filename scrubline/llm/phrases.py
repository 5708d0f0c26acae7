"""Collocations: phrases whose words occur together far more often than their parts do.

Phrases grow level by level. A phrase of k words can only be frequent if its first k - 1 and
its last k - 1 words are, so only places where two such phrases overlap are counted. The
frequent phrases of the level before are broadcast as double-array tries, in parts of bounded
size, and every position of the text follows them at once. Each task counts its own
candidates; Spark adds the counts up. Texts are split into words once and kept as word numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged
from scrubline.llm.phrase_trie import PhraseTrie
from scrubline.llm.words import Words, binaries, blocks, mix64
from scrubline.operators.position import dense_position

LONGEST = 4
# Largest parts of the frequent words and phrases that are broadcast at once.
PART_WORDS = 4_000_000
PART_PHRASES = 1_000_000
# Bytes of texts, or of their word numbers, that a task works on at once.
BLOCK = 1 << 20

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"] + list(range(0x0A, 0x0E)))
_BETWEEN = _ENDS | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WORD_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _language_codes(column: pa.Array) -> np.ndarray:
    """A number for the language of each row, the same in every task."""
    coded = column.dictionary_encode()
    names = Words(coded.dictionary, lower=False, between=np.zeros(256, bool))
    codes = np.zeros(len(coded.dictionary), np.uint64)
    codes[names.row] = names.hash
    return codes[coded.indices.to_numpy(zero_copy_only=False)]


def _keys(words: Words, languages: np.ndarray) -> np.ndarray:
    return mix64(words.hash + mix64(languages)[words.row]).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=BLOCK):
        words = Words(block.column(1), between=_BETWEEN)
        if not len(words.hash):
            continue
        key = _keys(words, _language_codes(block.column(0)))
        key, at, n = np.unique(key, return_index=True, return_counts=True)
        length = words.end[at] - words.start[at]
        ends = np.cumsum(length)
        data = _LOWER[words.data[np.arange(ends[-1]) + np.repeat(words.start[at] - ends + length, length)]]
        offsets = np.r_[0, ends].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        yield pa.record_batch([block.column(0).take(pa.array(words.row[at])), text, pa.array(key), pa.array(n.astype(np.int64))],
                              names=["lang", "word", "key", "a"])


def _number_words(keys: np.ndarray, first: int, keep: bool) -> Callable:
    """Write the numbers of the known words of each text, 0 for others and between pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK):
            words = Words(block.column(1), between=_BETWEEN)
            key = _keys(words, _language_codes(block.column(0)))
            found = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            number = np.where(keys[found] == key, found + first, 0) if len(keys) else np.zeros(len(key), np.int64)
            piece = np.cumsum(_ENDS[words.data])[words.start] if len(key) else number
            gap = np.ones(len(key), np.int64)
            gap[1:] = (words.row[1:] != words.row[:-1]) | (piece[1:] != piece[:-1])
            out = np.zeros(len(key) + int(gap.sum()), np.int32)
            out[np.arange(len(key)) + np.cumsum(gap)] = number
            per_row = words.per_row + np.bincount(words.row, weights=gap, minlength=block.num_rows).astype(np.int64)
            if keep or block.column(2).null_count < block.num_rows:
                before = _flat(block.column(2))
                out = out + before if len(before) else out
            column = binaries(out, per_row)
            yield pa.record_batch([*block.columns[:2], column] if keep else [column], names=["lang", "text", "words"] if keep else ["words"])

    return run


def _flat(column: pa.Array, kind=np.int32) -> np.ndarray:
    """The values of all rows of a binary column, one after the other."""
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if data is not None and len(offsets) else np.zeros(0, kind)


def _follow(shared) -> Callable:
    """Add the phrases of one trie to those that start at each position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie.restored(shared.value)
        for batch in blocks(batches, "words", BLOCK):
            words, known = _flat(batch.column(0)), _flat(batch.column(1))
            starts = trie.starts(words) + (known if len(known) else 0)
            lengths = pa.compute.binary_length(batch.column(0)).to_numpy(zero_copy_only=False) // 4
            yield pa.record_batch([batch.column(0), binaries(starts.astype(np.int32), lengths)], names=["words", "starts"])

    return run


def _count_phrases(length: int) -> Callable:
    """Count the phrases of ``length`` words whose first and last ``length - 1`` are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "words", BLOCK):
            words = _flat(batch.column(0))
            starts = _flat(batch.column(1)) if length > 2 else words
            if len(words) < length:
                continue
            here, after = starts[: len(words) - length + 1], starts[1 : len(words) - length + 2]
            at = np.flatnonzero((here > 0) & (after > 0))
            key = here[at].astype(np.int64) << 32 | words[at + length - 1]
            _, first, state = np.unique(key, return_index=True, return_inverse=True)
            n, at = np.bincount(state, minlength=len(first)).astype(np.int64), at[first]
            columns = [words[at + i] if i < length else np.zeros(len(at), np.int32) for i in range(LONGEST)]
            yield pa.record_batch([*map(pa.array, columns), pa.array(n)], names=[*WORD_COLUMNS, "a"])

    return run


def frequent_phrases(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to four words with at least ``min_count`` occurrences.

    ``texts`` has the columns ``lang`` and ``text`` without nulls. Returns the phrases (word
    numbers ``w1`` to ``w4``, 0 beyond the end, and the count ``a``), the words (``id``,
    ``lang``, ``word``) and the number ``n`` of all words of each language.
    """
    spark = texts.sparkSession
    counts = texts.mapInArrow(_count_words, "lang string, word string, key long, a long")
    counts = counts.groupBy("lang", "word", "key").agg(F.sum("a").alias("a"))
    # Rare words are needed for their total only.
    counts = counts.groupBy("lang", F.when(F.col("a") >= min_count, F.struct("word", "key")).alias("w")).agg(F.sum("a").alias("a"))
    counts = staged(counts.select("lang", "w.*", "a"), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    known = counts.where("word is not null")
    known = staged(known.join(dense_position(known, "key", [F.col("key").asc()], ["key"]), "key").withColumn("id", (F.col("pos") + 1).cast("int")), "known-words")
    number = known.count()

    rows = texts.select("lang", "text", F.lit(None).cast("binary").alias("words"))
    for first in range(0, max(number, 1), PART_WORDS):
        keep = first + PART_WORDS < number
        part = known.where(F.col("id").between(first + 1, first + PART_WORDS)).select("key").toPandas()["key"].to_numpy(np.int64)
        run = _number_words(np.sort(part), first + 1, keep)
        rows = staged(rows.mapInArrow(run, "lang string, text string, words binary" if keep else "words binary"), "numbered-texts")

    found = known.select(F.col("id").alias("w1"), *[F.lit(0).alias(c) for c in WORD_COLUMNS[1:]], "a")
    texts_at = rows
    for length in range(2, LONGEST + 1):
        if length > 2:
            texts_at = _phrases_at(spark, rows, level, length - 1)
        level = texts_at.mapInArrow(_count_phrases(length), ", ".join(f"{c} int" for c in WORD_COLUMNS) + ", a long")
        level = staged(level.groupBy(*WORD_COLUMNS).agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), f"phrases-{length}")
        found = found.unionByName(level)
    return found, known.select("id", "lang", "word"), totals


def _phrases_at(spark: SparkSession, rows: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Add ``starts``: which of the ``phrases`` starts at each position of a text."""
    parts = max(1, -(-phrases.count() // PART_PHRASES))
    rows, first = rows.withColumn("starts", F.lit(None).cast("binary")), 1
    for part in range(parts):
        if part:
            rows = staged(rows, "followed-texts")
        chosen = phrases.where(F.pmod(F.xxhash64(*WORD_COLUMNS), F.lit(parts)) == part)
        chosen = chosen.select(*WORD_COLUMNS[:length]).toPandas().to_numpy(np.int32).reshape(-1, length)
        rows = rows.mapInArrow(_follow(spark.sparkContext.broadcast(vars(PhraseTrie(chosen, first)))), "words binary, starts binary")
        first += len(chosen)
    return rows


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, top: int = 2000,
                 covered: int = 80) -> DataFrame:
    """Rank the phrases of two to four words of each language by how firmly they hold together.

    ASCII letters are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line breaks, and
    pieces into words at spaces and tabs; a phrase lies within one piece. A phrase with ``a``
    occurrences, cut in two parts with ``l`` and ``r`` occurrences, scores
    ``2000000 * a div (l + r)``; its worst cut counts, the first of equal ones. Phrases that lie
    in a longer one with at least ``covered`` % of their occurrences are left out. Returns the
    ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``. Null texts are empty and a null language is
    ``und``; repeated rows count each time. Languages without a frequent phrase give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found, words, totals = frequent_phrases(texts, min_count)
    found = found.select(F.array_remove(F.array(*WORD_COLUMNS), 0).alias("ids"), "a")
    phrases = found.where(F.size("ids") > 1)

    cut = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
    cut = cut.select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("left"), F.slice("ids", F.col("cut") + 1, F.lit(LONGEST)).alias("right"))
    cut = cut.join(found.select(F.col("ids").alias("left"), F.col("a").alias("l")), "left")
    cut = cut.join(found.select(F.col("ids").alias("right"), F.col("a").alias("r")), "right")
    cut = cut.withColumn("score", F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    scored = cut.groupBy("ids", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("ids", "a", "worst.*")

    inner = F.expr("""filter(flatten(transform(sequence(1, size(ids) - 1), i ->
        transform(sequence(2, size(ids) - 1), k -> slice(ids, i, k)))), x -> size(x) > 1)""")
    longer = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), F.col("a").alias("around"))
    longer = longer.groupBy("ids").agg(F.max("around").alias("around"))
    kept = scored.join(longer, "ids", "left").where(F.expr(f"around is null or 100 * around < {covered} * a"))

    named = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(words, "id").groupBy("ids").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"),
        F.first("lang").alias("lang"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = kept.join(named, "ids").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language in all documents."""
    return collocations(corpus_table(spark, data_dir, "documents"))
