"""From raw documents to packed training sequences, one stage after the other.

``run(spark, data_dir)`` applies the stages to the documents of a data folder, which also
holds the quality ``labels`` and the ``benchmark`` items. Each stage writes its result to the
shared working folder, so a lost executor never repeats more than the stage it was part of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged
from scrubline.llm.decontaminate import contained_items
from scrubline.llm.ngram_join import ngram_components
from scrubline.llm.packing import pack_documents
from scrubline.llm.passages import remove_passages, repeated_passages
from scrubline.llm.quality import quality_verdicts


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdicts = quality_verdicts(docs, corpus_table(spark, data_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of it."""
    groups = ngram_components(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each near-duplicate passage in one document only."""
    return remove_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contained_items(docs, corpus_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 1024 tokens."""
    return pack_documents(docs, keep_ids=False)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
