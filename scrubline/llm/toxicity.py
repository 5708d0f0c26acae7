"""Severity of toxic text by ordinal regression on the words it contains.

All grades share one weight per word; ordered thresholds on the weighted sum separate the
grades (a cumulative logit model). The expected severity is the mean grade under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged
from scrubline.llm.words import PUNCTUATION, Words, binaries, blocks, span_hash

# The model is fitted on at most so many labelled documents, chosen by the hash of their id.
TRAINING_ROWS = 20_000
# Features of the model at most: those whose use differs most between the grades.
FEATURES = 4_096
# Lengths in bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 6, 8)
# A text has the highest grade that it reaches with this probability.
REACHED = 0.4
_U64 = np.uint64


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features, with these as sorted codes, and the thresholds between the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        """Probability of each text (row) to lie above each threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - total[:, None], -50, 50)))


def _features(column: pa.Array, maybe: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: ``(row, 52-bit code)``, sorted by both.

    A feature is a word or the beginning of one, and whether it occurs once, three times or
    six times and more. Beginnings catch inflected and compound forms, counts catch what is
    harmless once. ``maybe`` marks the leading 20 bits of all codes that are of interest.
    """
    words = Words(column, between=PUNCTUATION)
    found = []
    for size in (*BEGINNINGS, None):
        at = np.arange(len(words.start)) if size is None else np.flatnonzero(words.end - words.start > size)
        end = words.end[at] if size is None else words.start[at] + size
        value = span_hash(words.sums, words.start[at], end)
        if maybe is not None:
            near = maybe[(value >> _U64(44)).astype(np.int64)]
            at, value = at[near], value[near]
        found.append(words.row[at].astype(_U64) << _U64(52) | value >> _U64(14) << _U64(2))
    packed, times = np.unique(np.concatenate(found), return_counts=True)
    levels = [packed, packed[times >= 3] | _U64(1), packed[times >= 6] | _U64(2)]
    packed = np.sort(np.concatenate(levels))
    return (packed >> _U64(52)).astype(np.int64), packed & _U64((1 << 52) - 1)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        row, word = _features(batch.column("text"))
        sets = binaries(word, np.bincount(row, minlength=batch.num_rows))
        yield pa.RecordBatch.from_arrays([batch.column("grade"), sets], names=["grade", "words"])


def _feature_use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each feature, and the sum of their grades."""
    for batch in batches:
        if batch.num_rows:
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column("words")]
            feature, place = np.unique(np.concatenate(sets), return_inverse=True)
            grades = np.repeat(batch.column("grade").to_numpy(), [len(x) for x in sets])
            sums = np.bincount(place, weights=grades, minlength=len(feature)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature.astype(np.int64)), pa.array(np.bincount(place, minlength=len(feature))), pa.array(sums)], names=["feature", "texts", "grades"]
            )


def fit_severity(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> SeverityModel:
    """Fit the model on labelled documents; ``grades`` holds ``doc_id`` and ``grade`` from 0 up.

    Null grades are ignored and of several grades of a document the highest counts. Without
    any labelled document every text gets grade 0.
    """
    graded = grades.where("grade is not null").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = staged(named.join(chosen, "doc_id").select("grade", "text").mapInArrow(_word_sets, "grade int, words binary"), "word-sets")
    rows, highest, mean, spread = sets.agg(F.count("*"), F.max("grade"), F.avg("grade"), F.stddev_pop("grade")).first()
    if not highest or not spread:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]))
    # Screen the features: how far their texts' mean grade lies from the overall one, in
    # standard errors, with a few texts of caution for rare features.
    used = sets.mapInArrow(_feature_use, "feature long, texts long, grades long").groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("grades").alias("grades"))
    lean = F.abs(F.col("grades") - F.col("texts") * mean) / (F.sqrt(F.col("texts") + 4) * spread)
    strong = used.where("texts > 2").withColumn("lean", lean).where("lean > 3").orderBy(F.desc("lean"), "feature").limit(features)
    word = np.sort(np.array([r.feature for r in strong.select("feature").collect()], dtype=np.uint64))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(word, np.intersect1d(word, np.frombuffer(x.as_buffer(), np.uint64))).astype(np.int32) for x in batch.column("words")]
            held = binaries(np.concatenate(found), np.array([len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), held], names=["grade", "features"])

    table = sets.mapInArrow(keep, "grade int, features binary").toArrow()  # ``training_rows`` rows of strong features
    grade = table.column("grade").to_numpy().astype(np.int64)
    held = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("features")]
    owner = np.repeat(np.arange(rows), [len(x) for x in held])
    weights, thresholds = _fit(owner, np.concatenate(held).astype(np.int64), grade, len(word))
    return SeverityModel(word, weights, thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit(owner: np.ndarray, feature: np.ndarray, grade: np.ndarray, features: int, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Full-batch Adam on the cumulative logit likelihood with an L2 penalty on the weights."""
    top = int(grade.max())
    shares = np.array([(grade <= j).mean() for j in range(top)]).clip(1e-3, 1 - 1e-3)
    first = np.log(shares / (1 - shares))
    # Thresholds are the first one and positive steps, so they stay in order.
    gaps = np.log(np.maximum(np.diff(first), 1e-2))
    state = np.concatenate([np.zeros(features), first[:1], gaps])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, ups = state[:features], np.exp(state[features + 1 :])
        thresholds = np.concatenate([[-np.inf], state[features] + np.concatenate([[0], np.cumsum(ups)]), [np.inf]])
        total = np.bincount(owner, weights=weights[feature], minlength=len(grade))
        high = np.where(grade == top, 1.0, _sigmoid(np.minimum(thresholds[grade + 1], 1e9) - total))
        low = np.where(grade == 0, 0.0, _sigmoid(np.maximum(thresholds[grade], -1e9) - total))
        chance = np.maximum(high - low, 1e-12)
        slope = (1 - high - low) / len(grade)
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, grade[grade < top], -(high * (1 - high) / chance)[grade < top] / len(grade))
        np.add.at(by_threshold, grade[grade > 0] - 1, (low * (1 - low) / chance)[grade > 0] / len(grade))
        behind = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, weights=slope[owner], minlength=features) + decay * weights, behind[:1], behind[1:] * ups])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = state[features] + np.concatenate([[0], np.cumsum(np.exp(state[features + 1 :]))])
    return state[:features], thresholds


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of whole texts, one row per input row.

    Returns ``doc_id``, ``severity`` (mean grade), ``grade`` (the highest grade that the text
    reaches with a probability of at least ``REACHED``) and ``toxic`` (a grade above 0). A null
    or empty text has no words and is judged by the thresholds alone.
    """
    words, weights = model.words, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most words are not in the model; a table of leading hash bits finds them at once.
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[(words >> np.uint64(32)).astype(np.int64)] = True
        for batch in blocks(batches):
            row, word = _features(batch.column("text"), maybe)
            total = np.zeros(batch.num_rows)
            if len(word):
                at = np.minimum(np.searchsorted(words, word), len(words) - 1)
                known = words[at] == word
                total = np.bincount(row[known], weights=weights[at[known]], minlength=batch.num_rows)
            above = model.above(total)
            grade = (above >= REACHED).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return named.mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all documents: 0 for clean text, 1 for toxic text, 2 for toxic text of low quality."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return score_severity(docs, fit_severity(docs, labels.select("doc_id", grade.alias("grade"))))
