"""Quality rules for documents with cutoffs that bound how many good documents are lost.

A document's junk share is the largest of its symbol, shouting, repeated-line and
repeated-word shares. Per stratum, labelled documents choose the cutoff above which a
document is rejected: a cutoff is allowed only if an exact binomial test shows, on good
documents, that it rejects no more than the promised share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged
from scrubline.llm.words import Words, blocks, span_hash, word_grams

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Junk shares are compared in steps of this size.
STEPS = 1000

MEASURES = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, junk double"


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Count words, symbols and repetition of whole texts; one row per input row.

    A null text counts as empty; all its counts and its junk share are 0. A null stratum is
    a stratum of its own, named ``""``.
    """
    named = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.col(text_col).cast("string").alias("text"),
    )
    return named.mapInArrow(_measure, MEASURES)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = Words(batch.column("text"), lower=False)
        data, first = words.data, words.offsets
        n_words = words.per_row

        def per_row(hit: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(hit)])
            return total[first[1:]] - total[first[:-1]]

        characters = (data & 0xC0) != 0x80
        characters &= ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
        n_symbols = per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
        upper, lower = per_row((data >= 65) & (data <= 90)), per_row((data >= 97) & (data <= 122))
        n_lines, n_dup_lines = _lines(words, batch.num_rows)
        n_repeat_words = _repeated_words(words, batch.num_rows)
        # Headings and acronyms make up to a tenth of capital letters normal.
        shares = [_share(n_symbols, n_words), _share(upper, upper + lower) - 0.1, _share(n_dup_lines, n_lines), _share(n_repeat_words, n_words)]
        junk = np.max(shares, axis=0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("stratum")]
            + [pa.array(x.astype(np.int64)) for x in (n_words, per_row(characters), n_symbols, n_dup_lines, n_repeat_words)]
            + [pa.array(np.clip(junk, 0.0, 1.0))],
            names=["doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "junk"],
        )


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _lines(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of the same text."""
    feeds = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.offsets[:-1], feeds + 1]))
    # A line ends at the next line feed or at the end of its text.
    text = np.sort(np.concatenate([np.arange(rows), np.searchsorted(words.offsets, feeds, side="right") - 1]))
    stops = np.append(feeds, len(words.data))
    end = np.minimum(stops[np.searchsorted(feeds, start)], words.offsets[text + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    value = span_hash(words.sums, start, end)
    order = np.lexsort((value, text))
    again = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    return np.bincount(text, minlength=rows), np.bincount(text[order][1:][again], minlength=rows)


def _repeated_words(words: Words, rows: int) -> np.ndarray:
    """Words inside a run of eight words that occurs twice or more in the same text."""
    row, at, value = word_grams(words, REPEAT_WINDOW, whole_if_shorter=False)
    key = row.astype(np.uint64) << np.uint64(52) | value >> np.uint64(12)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else at
    edge = np.bincount(twice, minlength=len(words.hash) + 1)[: len(words.hash) + 1].astype(np.int64)
    edge -= np.bincount(twice + REPEAT_WINDOW, minlength=len(words.hash) + 1)[: len(words.hash) + 1]
    covered = np.cumsum(edge)[:-1] > 0
    return np.bincount(words.row[covered], minlength=rows)


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Probability of at most ``hits`` hits in ``trials`` trials of probability ``rate``."""
    i = np.arange(1, hits + 1)
    steps = np.log((trials - i + 1) / i) + np.log(rate / (1 - rate))
    log_terms = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(log_terms).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_loss: float, error: float) -> int | None:
    """The cutoff step for one stratum, or None when no cutoff can be shown to be safe.

    ``good`` and ``bad`` count labelled documents per step of junk share; documents above
    the cutoff are rejected. Cutoffs are tested from the loosest on, each only if all looser
    ones passed, so one error level serves all of them. Of the safe ones, the cutoff wins
    that rejects the most bad documents less good ones; ties go to the loosest.
    """
    lost, caught = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    best, gain = None, 0
    for cutoff in range(len(good) - 2, -1, -1):
        out = int(lost[cutoff + 1])
        if binomial_tail(out, int(lost[0]), max_loss) > error:
            break
        if int(caught[cutoff + 1]) - out > gain:
            best, gain = cutoff, int(caught[cutoff + 1]) - out
    return best


def safe_cutoffs(measures: DataFrame, labels: DataFrame, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from labelled documents: ``(stratum, cutoff)``.

    With probability ``1 - error`` every cutoff rejects at most the share ``max_loss`` of the
    good documents of its stratum; the error level is divided among the strata. A stratum
    with too few labels to show that has no row. ``labels`` holds ``doc_id`` and ``quality``
    (1 good, 0 bad); of contradicting labels the lower one counts, null ones don't.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("quality is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    step = F.floor(F.col("junk") * STEPS).cast("int")
    counts = measures.join(known, "doc_id").groupBy("stratum", step.alias("step"), "quality").count()
    counts = staged(counts, "label-counts")
    strata = max(1, counts.select("stratum").distinct().count())

    def one(group: pd.DataFrame) -> pd.DataFrame:
        tally = [np.bincount(part["step"], weights=part["count"], minlength=STEPS + 1) for part in (group[group.quality == 1], group[group.quality != 1])]
        cutoff = choose_cutoff(*tally, max_loss, error / strata)
        return pd.DataFrame({"stratum": group.stratum.iloc[:1], "cutoff": [cutoff]}).dropna()

    return counts.groupBy("stratum").applyInPandas(one, "stratum string, cutoff int")


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                     max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts, base rules and verdict for every document.

    ``base_failed`` marks fewer than 20 words, or more than 30 % of words in repeated runs of
    eight. ``kept`` is false for those, and else for a junk share above the cutoff of the
    document's stratum; strata without a safe cutoff keep all other documents. One row per
    input row, repeated ids included; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = staged(measure_texts(docs, id_col, text_col, stratum_col).withColumn("base_failed", failed), "measures")
    cutoffs = safe_cutoffs(measures.where("not base_failed"), labels, max_loss, error)
    above = F.floor(F.col("junk") * STEPS) > F.coalesce(F.col("cutoff"), F.lit(STEPS))
    return measures.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~above).alias("kept"), "stratum", "junk", "cutoff",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents, with cutoffs per language from the labels."""
    return quality_verdicts(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
