"""Ranked word search: the documents that fit a text best, by an integer form of BM25.

Documents are read once into postings of the searched terms. Each task then builds a
quadtree of impacts over its documents, a bounded number at a time, and answers all items from
it; only the best documents of each tree leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged, texts
from scrubline.llm.impact_tree import ImpactTree
from scrubline.llm.words import PUNCTUATION, Words, binaries, blocks

# Documents of one tree, and terms of the items that are searched at once.
TREE_DOCUMENTS = 1 << 15
TREE_POSTINGS = 1 << 22
SEARCH_TERMS = 1_000_000


def _postings(keys: np.ndarray) -> Callable:
    """Number of terms of each text, and its wanted terms with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column(1), between=PUNCTUATION)
            at = np.minimum(np.searchsorted(keys, words.hash), len(keys) - 1)
            wanted = np.flatnonzero(keys[at] == words.hash)
            pair, times = np.unique(words.row[wanted].astype(np.int64) << 32 | at[wanted], return_counts=True)
            per_row = np.bincount(pair >> 32, minlength=block.num_rows)
            both = np.stack([pair & 0xFFFFFFFF, times], axis=1).astype(np.int32)
            out = pa.record_batch([block.column(0), pa.array(words.per_row.astype(np.int64)), binaries(both.ravel(), 2 * per_row)],
                                  names=["doc_id", "n", "found"])
            yield out.filter(pa.array(words.per_row > 0))

    return run


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms with their occurrences of all rows, and the row of each."""
    sizes = pa.compute.binary_length(column).to_numpy(zero_copy_only=False) // 8
    both = np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, 2)
    return both, np.repeat(np.arange(len(column)), sizes)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents that hold each term."""
    for batch in batches:
        holders = np.bincount(_pairs(batch.column(0))[0][:, 0])
        term = np.flatnonzero(holders)
        yield pa.record_batch([pa.array(term.astype(np.int32)), pa.array(holders[term].astype(np.int64))], names=["term", "df"])


def _search(items: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int, top: int) -> Callable:
    """Answer ``items``, each given by its terms and their weights, from the documents of a task."""

    def answers(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["doc_id"].to_numpy()
        both, row = _pairs(table["found"].combine_chunks())
        # Texts of similar length lie side by side, so that a range has similar impacts.
        length = 75 + 25 * table["n"].to_numpy() * n_docs // n_terms
        order = np.lexsort((ids, length))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        times = both[:, 1].astype(np.int64)
        tree = ImpactTree(both[:, 0], place[row], 1_000_000_000 * times // (1000 * times + 12 * length[row]))
        ids, out = ids[order], []
        for number, (terms, weights) in enumerate(items):
            column, score = tree.search(terms, weights, ids, top)
            out.append((np.full(len(column), number, np.int32), ids[column], score))
        return pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*out)], names=["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, postings = [], 0, 0
        for batch in batches:
            held.append(batch)
            documents, postings = documents + batch.num_rows, postings + batch.column(2).nbytes // 8
            if documents >= TREE_DOCUMENTS or postings >= TREE_POSTINGS:
                yield answers(held)
                held, documents, postings = [], 0, 0
        if held:
            yield answers(held)

    return run


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded size, so that any number of them can be searched."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += 1 + len(row["text"] or "") // 2
        if size >= SEARCH_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rank all documents for the text of each item and return the ``top`` best of each.

    Terms are runs of ASCII letters, digits and any other characters beyond ASCII; ASCII letters
    are lower-cased. A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, for ``N``
    documents with terms and ``df`` that hold it. A document with ``n`` terms, where all have
    ``L``, gets ``w * (10^9 tf div (1000 tf + 12 m))`` for each occurrence of a term in the item,
    with ``tf`` occurrences of its own and ``m = 75 + 25 n N div L``. Returns ``item_id``,
    ``rank``, ``doc_id`` and ``score``; equal scores are ranked by ascending id. Documents without
    a common term are left out. Null texts have no terms. Rows without a document id are not ranked
    and not counted. Equal items count once; different texts under one item id are ranked together
    as one text.
    """
    spark = docs.sparkSession
    schema = "item_id long, rank int, doc_id long, score long"
    named = texts(docs, id_col, text_col).where("doc_id is not null")
    wanted = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).distinct()
    wanted = wanted.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    found = None
    for block in _item_blocks(wanted):
        part = _ranked(spark, named, block, top)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def _ranked(spark: SparkSession, named: DataFrame, block: list, top: int) -> DataFrame | None:
    words = Words(pa.array([row["text"] for row in block], pa.string()), between=PUNCTUATION)
    keys = np.unique(words.hash)
    if not len(keys):
        return None
    rows = staged(named.mapInArrow(_postings(keys), "doc_id long, n long, found binary"), "postings")
    totals = rows.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(keys), np.int64)
    for row in rows.select("found").mapInArrow(_holders, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        holders[row["term"]] = row["df"]
    weight = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    numbers = np.searchsorted(keys, words.hash)
    asked = []
    for row in range(len(block)):
        terms, times = np.unique(numbers[words.first[row] : words.first[row + 1]], return_counts=True)
        used = (holders[terms] > 0) & (weight[terms] > 0)
        asked.append((terms[used], (times * weight[terms])[used]))
    best = rows.mapInArrow(_search(asked, totals["docs"], totals["terms"] or 1, top), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], "item int, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return best_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
