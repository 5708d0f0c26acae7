"""Near-duplicate documents by an exact join on the Jaccard similarity of word n-grams.

All n-grams have one global order, their hash. If two sets are similar enough, the first
n-grams of both hold a common one, so only documents that share such a leading n-gram can
link. Documents that meet are first held against each other by small sketches
(:mod:`scrubline.llm.set_sketch`), which rule out most pairs and never one that links. Each
group that the sketches leave together goes into a prefix tree of the whole sets
(:mod:`scrubline.llm.set_trie`), which tests the similarity exactly. So a set travels once,
however many n-grams it shares and however common they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged, texts
from scrubline.llm.set_sketch import close_labels, sketches
from scrubline.llm.set_trie import joined_labels
from scrubline.llm.words import Words, binaries, blocks, gram_sets, lists, mix64
from scrubline.operators.graph import connected_components
from scrubline.operators.joins import join_few

# Leading n-grams kept per document, and how many of those that others share are used to
# meet them. Two sets at the least similarity miss each other only if none of the first
# eight n-grams of their union is common: below one link in three million at 0.85.
LEADING = 16
MEETING = 8
# Elements of all sets that one task compares at once; larger groups are cut in blocks, and
# each pair of blocks becomes one comparison.
BLOCK_ELEMENTS = 600_000
# The same for the sketches around one leading n-gram, by their number.
BLOCK_SKETCHES = 8192


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """Group documents that are linked by similar sets of word ``n``-grams.

    Words are lower-cased in A-Z only. Two documents link when ``100 * intersection >=
    percent * union`` of their sets. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id`` (the smallest id reachable over
    links, its own included).

    A text with fewer than ``n`` words has its whole word sequence as its only element. A
    null text or one without words has an empty set and links with nothing. Equal sets
    always link. Rows that repeat an id count as one document with several texts. An empty
    table gives an empty result.
    """
    named = texts(docs, id_col, text_col)
    seeds = staged(named.mapInArrow(_leading(n), "doc_id long, n_shingles long, low long, high long, leading array<long>, sketch binary"), "sets")
    filled = seeds.where("n_shingles > 0")
    # Equal sets are one set from here on, under their smallest id.
    same = ["n_shingles", "low", "high"]
    one = filled.groupBy(*same).agg(F.min("doc_id").alias("set_id"), F.first("leading").alias("leading"), F.first("sketch").alias("sketch"))
    classes = staged(one, "classes")

    met = _meetings(classes).join(classes.select("set_id", *same, "sketch"), ["set_id", *same])
    met = met.select("set_id", "cell", "n_shingles", "sketch").repartition("cell").sortWithinPartitions("cell")
    close = connected_components(staged(met.mapInArrow(_by_cell(_close_sets(percent)), "left long, right long"), "close-sets"))
    groups = staged(classes.select("set_id", *same).join(close, F.col("set_id") == F.col("node")).drop("node"), "close-groups")

    volumes = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    asked = _in_blocks(groups.join(volumes, "component"), "component").groupBy("set_id", *same).agg(F.collect_list("cell").alias("cells"))
    # Few texts are asked for; the others stay where they are.
    whole = join_few(named, staged(asked.withColumnRenamed("set_id", "doc_id"), "asked-sets"), "doc_id")
    whole = whole.mapInArrow(_whole_sets(n), "set_id long, cells array<long>, elements binary")
    whole = whole.select("set_id", F.explode("cells").alias("cell"), "elements").repartition("cell").sortWithinPartitions("cell")
    links = staged(whole.mapInArrow(_by_cell(_linked_sets(percent)), "left long, right long"), "links")

    reached = connected_components(links)
    labels = classes.select("set_id", *same).join(reached, F.col("set_id") == F.col("node"), "left")
    labels = labels.select(*same, F.coalesce("component", "set_id").alias("component_id"))
    return seeds.join(labels, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal each group into its number of ``blocks``, and give every pair of blocks a ``cell``."""
    own = F.pmod(F.xxhash64("set_id", group), F.col("blocks")).cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))


def _meetings(classes: DataFrame) -> DataFrame:
    """Which sets meet in which cell: ``(set_id, n_shingles, low, high, cell)``.

    Only sets of which enough leading elements are shared can have a partner. Groups with the
    same members would be compared with the same result, so one of them stays.
    """
    held = classes.select("set_id", "n_shingles", "low", "high", F.size("leading").alias("n"), F.explode("leading").alias("element"))
    shared = held.groupBy("element").agg(F.count("*").alias("sets")).where("sets > 1").select("element")
    held = held.join(shared, "element")
    likely = held.groupBy("set_id", "n_shingles", "low", "high", "n").agg(F.sort_array(F.collect_list(F.col("element"))).alias("elements"))
    likely = likely.where("4 * size(elements) >= n").select(
        "set_id", "n_shingles", "low", "high", F.explode(F.slice("elements", 1, MEETING)).alias("element")
    )
    likely = staged(likely, "likely")
    groups = likely.groupBy("element").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("volume"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"),
    )
    groups = groups.where("sets > 1").groupBy("sets", "volume", "members").agg(F.min("element").alias("element"))
    groups = groups.select("element", F.ceil(F.col("sets") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    return _in_blocks(likely.join(groups, "element"), "element").select("set_id", "n_shingles", "low", "high", "cell")


def _leading(n: int):
    """The size, a fingerprint, the first elements and a sketch of the set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, value = gram_sets(Words(batch.column("text")), n)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            sizes = np.diff(first)
            prints = [_sums(mix64(value + np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            taken = np.arange(len(row)) - first[row] < LEADING
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]),
                 lists(value[taken].astype(np.int64), np.minimum(sizes, LEADING), pa.int64()), binaries(*sketches(row, value, sizes))],
                names=["doc_id", "n_shingles", "low", "high", "leading", "sketch"],
            )

    return run


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _whole_sets(n: int):
    """The whole sorted set of each text that has the asked-for fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, value = gram_sets(Words(batch.column("text")), n)
            sizes = np.bincount(row, minlength=batch.num_rows)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            right = _sums(mix64(value + np.uint64(1)), first).view(np.int64) == batch.column("low").to_numpy()
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("cells"), binaries(value, sizes)], names=["set_id", "cells", "elements"])
            yield out.filter(pa.array(right))

    return run


def _close_sets(percent: int):
    """Join the sets of a cell whose sketches allow for a link."""

    def labels(rows: pa.Table) -> np.ndarray:
        return close_labels(rows.column("sketch").to_pylist(), rows.column("n_shingles").to_numpy(), percent)

    return labels


def _linked_sets(percent: int):
    """Join the sets of a cell that link, by their whole elements."""

    def labels(rows: pa.Table) -> np.ndarray:
        sets = rows.column("elements").to_pylist()
        return joined_labels(np.frombuffer(b"".join(sets), dtype=np.uint64), np.array([len(x) // 8 for x in sets]), percent)

    return labels


def _by_cell(labels):
    """Links between the sets of each cell to which ``labels`` gives one label; rows arrive sorted by cell."""

    def links(parts: list[pa.RecordBatch]) -> np.ndarray:
        rows = pa.Table.from_batches(parts)
        ids, at = np.unique(rows.column("set_id").to_numpy(), return_index=True)
        if len(ids) < 2:
            return np.zeros((2, 0), np.int64)
        label = labels(rows.take(at) if len(ids) < rows.num_rows or (np.diff(at) < 0).any() else rows)
        linked = label != np.arange(len(label))
        return np.stack([ids[linked], ids[label[linked]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cell, parts, found = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            for a, b in zip(starts, np.r_[starts[1:], len(cell)]):
                if parts and cell[a] != open_cell:
                    found.append(links(parts))
                    parts = []
                open_cell = cell[a]
                parts.append(batch.slice(a, b - a))
        if parts:
            found.append(links(parts))
        if found:
            pair = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], names=["left", "right"])

    return run


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, similarity of 0.85 or more."""
    return ngram_components(corpus_table(spark, data_dir, "documents"))
