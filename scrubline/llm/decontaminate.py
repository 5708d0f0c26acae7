"""Benchmark items that occur inside documents.

A test item is short and a document may be very long, so their Jaccard similarity says
little; what counts is the share of the item's word runs that the document contains. Items
are partitioned by size. Each has a MinHash sketch, its smallest run hashes, as long as its
partition needs: a document that contains enough of the item must contain a hash of the
sketch. Documents that hit a sketch are then compared with the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged, texts

RUN_WORDS = 5
# Sketches of up to this many hashes go to every executor (16 bytes each); beyond it, both
# sides are shuffled by hash.
BROADCAST_HASHES = 2_000_000


def _words(text: str) -> Column:
    spaced = F.translate(F.lower(text), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def _runs(rows: DataFrame) -> DataFrame:
    """Add ``runs``: the hash of every run of five words, or of the whole text if shorter."""
    steps = ", ".join(f"w[i + {j}]" for j in range(RUN_WORDS))
    # The words are bound to a name of the outer function, so that the text is split once and
    # not again for each run.
    runs = f"""transform(array(words), w -> case
        when size(w) >= {RUN_WORDS} then transform(sequence(0, size(w) - {RUN_WORDS}), i -> xxhash64({steps}))
        when size(w) > 0 then array(xxhash64(array_join(w, ' '), size(w)))
        else array() end)[0]"""
    return rows.withColumn("words", _words("text")).withColumn("runs", F.expr(runs))


def _small(df: DataFrame) -> DataFrame:
    """Mark a staged table for broadcast when its rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_HASHES else df


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", percent: int = 80) -> DataFrame:
    """Find the items of which a document contains at least ``percent`` % of the word runs.

    Returns one row per pair: ``doc_id``, ``item_id``, ``n_runs`` (distinct runs of the item),
    ``n_found`` (those in the document) and ``containment``. Words are compared in lower case.
    An item with fewer than five words is one run, which only a document with exactly these
    words contains. Null and empty texts contain nothing and are contained nowhere. Rows that
    repeat an id count as one document or item.
    """
    whole = _runs(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")))
    whole = whole.select("item_id", F.explode("runs").alias("run")).distinct()
    sized = whole.groupBy("item_id").agg(F.count("*").alias("n_runs"), F.sort_array(F.collect_list("run")).alias("runs"))
    # Partition p holds items of 2**p to 2**(p+1) - 1 runs. An item lacks fewer runs than its
    # sketch has, so a document with enough of the item can't miss the whole sketch.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_runs")) + 1) - 1
    length = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    sized = staged(sized.withColumn("length", length), "items")
    sketch = staged(sized.select(F.explode(F.expr("slice(runs, 1, length)")).alias("run")).distinct(), "sketches")

    named = texts(docs, id_col, text_col)
    hits = _runs(named).select("doc_id", F.explode("runs").alias("run")).join(_small(sketch), "run")
    likely = staged(hits.select("doc_id").distinct(), "likely")

    wanted = staged(sized.select("item_id", "n_runs", F.explode("runs").alias("run")), "item-runs")
    pairs = _runs(named.join(likely, "doc_id", "left_semi")).select("doc_id", F.explode("runs").alias("run")).join(_small(wanted), "run")
    found = pairs.distinct().groupBy("doc_id", "item_id", "n_runs").agg(F.count("*").alias("n_found"))
    return found.where(100 * F.col("n_found") >= percent * F.col("n_runs")).select(
        "doc_id", "item_id", "n_runs", "n_found", (F.col("n_found") / F.col("n_runs")).alias("containment")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside all documents."""
    return contained_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
