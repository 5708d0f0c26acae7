"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``width`` bytes has an anchor, the short string with the smallest hash inside
it. Equal windows have equal anchors, so all windows of one anchor that lie side by side make
a piece, and only pieces with the same anchor can share a window. Equal pieces are counted
before anything moves. Different pieces of one anchor go into a run-length index
(:mod:`scrubline.llm.run_index`), whose match lengths tell which windows occur elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import Scratch, corpus_table, staged
from scrubline.llm.run_index import match_lengths
from scrubline.llm.words import blocks, prefix_sums, span_hash, text_buffer

WIDTH = 200
ANCHOR_BYTES = 16
# Bytes of pieces that one index holds. The pieces of an anchor with more are cut into single
# windows, which are counted by their hash instead.
INDEX_BYTES = 2 << 20
_U64 = np.uint64

PIECE = "anchor long, print long"


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return named.withColumn("row", F.xxhash64("doc_id", "text"))


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of windows with one anchor: row, first byte, number of windows, anchor, hash of all bytes."""
    windows = len(data) - width + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U64),) * 2
    sums, span = prefix_sums(data), width - ANCHOR_BYTES + 1
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    value = span_hash(sums, at, at + ANCHOR_BYTES)
    # The smallest hash wins, the first place among equal ones.
    least, size = value >> _U64(32) << _U64(32) | at.astype(_U64), 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:windows], least[span - size : span - size + windows]) & _U64(0xFFFFFFFF)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    whole = np.arange(windows) + width <= offsets[row + 1]
    first = np.flatnonzero(whole & np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    # A run ends where the next one starts, or with the last whole window of its row.
    last = np.minimum(np.append(first[1:], len(data)), offsets[row[first] + 1] - width + 1)
    return row[first], first, last - first, value[least[first].astype(np.int64)], span_hash(sums, first, last + width - 1)


def _find_pieces(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_buffer(batch.column("text"))
            row, first, windows, anchor, mark = _pieces(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("row").to_numpy()[row]), pa.array((first - offsets[row]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(mark.view(np.int64))],
                names=["row", "first", "windows", "anchor", "print"],
            )

    return run


def _cut_pieces(width: int):
    """The bytes of the asked-for pieces of each text; of pieces of crowded anchors, the hashes of all windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_buffer(batch.column("text"))
            sums, out = prefix_sums(data), []
            for start, wanted in zip(offsets, batch.column("wanted").to_pylist()):
                for piece in wanted:
                    first = int(start) + piece["first"]
                    last = first + piece["windows"]
                    if piece["crowded"]:
                        at = np.arange(first, last)
                        out.append((piece["anchor"], piece["print"], None, span_hash(sums, at, at + width).view(np.int64)))
                    else:
                        out.append((piece["anchor"], piece["print"], data[first : last + width - 1].tobytes(), None))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["anchor", "print", "bytes", "hashes"])

    return run


def _ranges(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    return [{"from": int(a), "to": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _match_pieces(width: int):
    """Windows of each piece that occur elsewhere in its index; rows arrive sorted by anchor."""

    def matched(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        # No text in UTF-8 holds this byte, so no match goes from one piece into the next.
        text = np.frombuffer(b"\xff".join(r[2] for r in rows), dtype=np.uint8)
        hit, at, found = match_lengths(text) >= width, 0, []
        for _, _, piece in rows:
            found.append(_ranges(hit[at : at + len(piece) - width + 1]))
            at += len(piece) + 1
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array(found, kind)], names=["anchor", "print", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "print", "bytes"))):
                if size > INDEX_BYTES and row[0] != held[-1][0]:
                    yield matched(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield matched(held)

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Byte ranges of each text whose windows of ``width`` bytes also start somewhere else.

    Returns ``(row, spans)``, with ``row`` the hash of id and text, and each span the first
    and one past the last start of a repeated window. Texts without any have no row.
    """
    named = _named(docs, id_col, text_col)
    all_pieces = Scratch(named.select("row", "text").mapInArrow(_find_pieces(width), f"row long, first int, windows int, {PIECE}"), "pieces")
    anchors = staged(all_pieces.rows.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor"), "anchors")
    pieces = staged(all_pieces.rows.join(anchors, "anchor"), "shared-pieces")
    all_pieces.drop()

    distinct = pieces.groupBy("anchor", "print", "windows").agg(F.count("*").alias("times"), F.min(F.struct("row", "first")).alias("one"))
    distinct = staged(distinct, "distinct-pieces")
    # Different pieces are compared only where one of them is not known to be repeated yet.
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("times").alias("least"), F.sum(F.col("windows") + width).alias("volume"))
    rivals = rivals.where("n > 1 and least = 1")
    rivals = rivals.select("anchor", (F.col("volume") > INDEX_BYTES).alias("crowded"))
    asked = distinct.join(rivals, "anchor").groupBy("one.row").agg(F.collect_list(F.struct(F.col("one.first").alias("first"), "windows", "anchor", "print", "crowded")).alias("wanted"))
    source = named.select("row", "text").join(asked, "row").dropDuplicates(["row"])
    cut = staged(source.select("text", "wanted").mapInArrow(_cut_pieces(width), f"{PIECE}, bytes binary, hashes array<long>"), "piece-bytes")

    kind = f"{PIECE}, ranges array<struct<`from`: int, `to`: int>>"
    indexed = cut.where("bytes is not null").select("anchor", "print", "bytes").repartition("anchor").sortWithinPartitions("anchor", "print")
    matches = staged(indexed.mapInArrow(_match_pieces(width), kind), "matches").where("size(ranges) > 0")
    single = cut.where("bytes is null").select("anchor", "print", F.posexplode("hashes").alias("at", "window"))
    twice = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    windows = single.join(twice, "window").groupBy("anchor", "print").agg(
        F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("ranges")
    )
    # A piece that occurs more than once is repeated from end to end.
    whole = distinct.where("times > 1").select("anchor", "print", F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to"))).alias("ranges"))
    once = distinct.where("times = 1").select("anchor", "print")
    partly = matches.unionByName(windows).join(once, ["anchor", "print"])
    found = pieces.join(staged(partly.unionByName(whole), "repeats"), ["anchor", "print"])
    shifted = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("first")).alias("from"), (r["to"] + F.col("first")).alias("to")))
    return found.groupBy("row").agg(F.flatten(F.collect_list(shifted)).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, keep_bytes: bool = True) -> DataFrame:
    """Remove every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    The elsewhere may be the same text; strings never cross texts and are judged on the
    input. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (longest removed runs), ``kept_sha256`` of the remaining bytes and, with ``keep_bytes``,
    these as ``kept``. A null text is empty, and texts shorter than ``width`` stay whole. Rows
    that are equal in id and text repeat each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_buffer(batch.column("text"))
            out = []
            for doc_id, start, end, spans in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:], batch.column("spans")):
                text, n_removed, n_spans = data[start:end], 0, 0
                if spans.is_valid:
                    fields = spans.values
                    edge = np.bincount(fields.field("from").to_numpy(), minlength=len(text) + 1)
                    edge = edge - np.bincount(fields.field("to").to_numpy() + width - 1, minlength=len(text) + 1)
                    removed = np.cumsum(edge)[:-1] > 0
                    n_removed, n_spans = int(removed.sum()), int(np.count_nonzero(removed & ~np.r_[False, removed[:-1]]))
                    text = text[~removed]
                kept = text.tobytes()
                out.append((doc_id, int(end - start), n_removed, n_spans, hashlib.sha256(kept).hexdigest(), *([kept] * keep_bytes)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names[: len(out[0])])

    rows = _named(docs, id_col, text_col).join(repeated_spans(docs, id_col, text_col, width), "row", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if keep_bytes else "")
    return rows.select("doc_id", "text", "spans").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated strings of 200 bytes in all documents, and what is left without them."""
    return remove_repeats(corpus_table(spark, data_dir, "documents"), keep_bytes=False)
