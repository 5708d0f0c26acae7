"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of each row's hash. A bucket that holds more
bytes than a shard may is split on the next bit, all others stay as they are, so shards have
between one and as many bits as their part of the table needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged, texts

SHARD_BYTES = 64 * 1024 * 1024
# Bits that one pass over the rows of oversized buckets can add to the directory.
BITS_PER_PASS = 10


def _bits(address: Column | str, depth: Column | int) -> Column:
    """The leading ``depth`` bits of a 64-bit address, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(address), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def hash_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign every row to a shard of at most ``max_bytes`` bytes of UTF-8 text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (a null text has none), ``shard``
    (the leading hash bits of the shard; ``""`` when one shard holds everything),
    ``shard_bytes`` and ``shard_docs``. Rows with one id share a shard unless they alone
    exceed the limit; such an id is spread like separate rows. Only a single text larger
    than the limit exceeds it, in a shard of its own. An empty table gives an empty result.
    """
    rows = texts(docs, id_col, text_col).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id").alias("key"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit("row")).alias("own"),
    )
    # Row numbers may change when rows are read again, so they are fixed on storage first.
    rows = staged(rows, "row-sizes")
    hot = rows.groupBy("key").agg(F.sum("n_bytes").alias("held"), F.count("*").alias("n")).where(f"held > {max_bytes} and n > 1")
    address = F.when(F.col("held").isNotNull(), F.col("own")).otherwise(F.col("key"))
    rows = staged(rows.join(hot, "key", "left").select("doc_id", "n_bytes", address.alias("address")), "addresses")

    passes, rest, depth = [], rows, 0
    while True:
        directory = staged(_split(rest, depth, max_bytes), "directory")
        passes.append((depth + BITS_PER_PASS, directory.where("shard is not null")))
        depth += BITS_PER_PASS
        open_cells = directory.where("shard is null").select("cell")
        if open_cells.isEmpty():
            break
        rest = rows.withColumn("cell", _bits("address", depth)).join(open_cells, "cell", "left_semi").drop("cell")
    found = [
        rows.withColumn("cell", _bits("address", bits)).join(directory, "cell").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")
        for bits, directory in passes
    ]
    return reduce(DataFrame.unionByName, found)


def _split(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Find a shard for each cell of ``depth + BITS_PER_PASS`` bits; null where more bits are needed."""
    last = min(64, depth + BITS_PER_PASS)
    cells = rows.groupBy(_bits("address", last).alias("cell")).agg(
        F.sum("n_bytes").alias("held"), F.count("*").alias("docs"), F.min("address").alias("low"), F.max("address").alias("high")
    )
    cells = staged(cells, "cells")
    # Bits up to ``depth`` are known to be too few, but for the whole table.
    levels = F.sequence(F.lit(depth + 1 if depth else 0), F.lit(last))
    nodes = cells.select("cell", "held", "docs", F.explode(levels).alias("bits")).withColumn("shard", F.expr("substring(cell, 1, bits)"))
    sizes = nodes.groupBy("shard", "bits").agg(F.sum("held").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
    fitting = nodes.select("cell", "shard", "bits").join(sizes.where(F.col("shard_bytes") <= max_bytes), ["shard", "bits"])
    chosen = fitting.groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_docs"), "bits").alias("fit"))
    # One address can't be split any further.
    alone = F.when(F.col("low") == F.col("high"), F.struct(F.col("cell").alias("shard"), F.col("held").alias("shard_bytes"), F.col("docs").alias("shard_docs")))
    return cells.join(chosen, "cell", "left").select("cell", F.coalesce("fit", alone).alias("fit")).select("cell", "fit.*")


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> None:
    """Write the rows of ``docs`` as Parquet with one folder per shard, for tables with unique ids."""
    shards = hash_shards(docs, id_col, text_col, max_bytes).select(F.col("doc_id").alias("_id"), F.concat(F.lit("b"), "shard").alias("shard"))
    placed = docs.join(shards, F.col(id_col) == F.col("_id")).drop("_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return hash_shards(corpus_table(spark, data_dir, "documents"))
