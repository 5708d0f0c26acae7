"""Packing of tokenised documents into sequences of fixed length.

Only the number of pieces per length matters for the packing, so it is planned on those
counts. For the longest pieces first, the plan looks up which one, two or three lengths fill
the gap exactly and uses them up as often as their counts allow; what is left goes to the
sequence where it fits best. Fills of several pieces use up short ones that later gaps may need,
so plans with fewer lengths to a fill are made too, and the one with the fewest sequences is
taken. The plan then meets the pieces again by length and rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged, texts

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces of one length are ranked in groups of about this size.
RANK_ROWS = 20_000
# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file, by default that of ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def plan_packing(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan sequences for ``counts[length]`` pieces of each length up to ``len(counts) - 1``.

    Returns ``(times, [(length, how many), ...])``: so many sequences with that content. All
    pieces are used, none twice. There are never more sequences than when each piece, longest
    first, goes where it fits best.
    """
    plans = [_plan(counts, most) for most in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: np.ndarray, most: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """A plan that fills gaps exactly with up to ``most`` pieces before it looks for the best fit."""
    size = len(counts) - 1
    left, plan = counts.astype(np.int64).copy(), []

    def use(lengths: list[int]) -> None:
        need = sorted({x: lengths.count(x) for x in lengths}.items(), reverse=True)
        times = min(int(left[x]) // n for x, n in need)
        for x, n in need:
            left[x] -= times * n
        plan.append((times, need))

    rest = np.zeros_like(left)
    for longest in range(size, 0, -1):
        while left[longest]:
            fill = _exact_fill(left, longest, size - longest, most)
            if fill is None:
                rest[longest], left[longest] = left[longest], 0
            else:
                use([longest, *fill])
    left = rest
    for longest in range(size, 0, -1):
        while left[longest]:
            lengths, gap = [longest], size - longest
            while gap:
                # Pieces already in this sequence are not there twice.
                free = left[: gap + 1].copy()
                for x in lengths:
                    if x <= gap:
                        free[x] -= 1
                fitting = np.flatnonzero(free > 0)
                if not len(fitting):
                    break
                lengths.append(int(fitting[-1]))
                gap -= lengths[-1]
            use(lengths)
    return plan


def _exact_fill(left: np.ndarray, longest: int, gap: int, most: int) -> list[int] | None:
    """Up to ``most`` available lengths, three at best, that add up to ``gap``, the largest first."""
    if gap == 0:
        return []
    if most < 1:
        return None
    free = left[: gap + 1].copy()
    if longest <= gap:
        free[longest] -= 1
    if free[gap] > 0:
        return [gap]
    if most < 2:
        return None
    have = free > 0
    for first in np.flatnonzero(have)[::-1]:
        other = gap - first
        if other > first:
            break
        if have[other] and (other != first or free[first] > 1):
            return [int(first), int(other)]
    if most < 3:
        return None
    for first in np.flatnonzero(have)[::-1]:
        two = gap - int(first)
        if 3 * first < gap:
            break
        second = np.arange(min(int(first), two - 1), (two - 1) // 2, -1)
        third = two - second
        fits = have[second] & have[third]
        # The counts must cover lengths that occur more than once.
        fits &= free[second] >= 1 + (second == first) + (second == third)
        fits &= free[third] >= 1 + (third == first) + (second == third)
        if fits.any():
            at = int(np.argmax(fits))
            return [int(first), int(second[at]), int(third[at])]
    return None


class _Places:
    """Where the pieces of a plan go, looked up by length and rank within the length."""

    def __init__(self, plan: list[tuple[int, list[tuple[int, int]]]], size: int):
        taken, sequence, rows = np.zeros(size + 1, dtype=np.int64), 0, []
        for times, content in plan:
            offset = 0
            for length, many in content:
                rows.append((length, int(taken[length]), many, sequence, offset))
                taken[length] += times * many
                offset += length * many
            sequence += times
        rows.sort()
        self.length, self.first, self.many, self.sequence, self.offset = np.array(rows or [(0, 0, 1, 0, 0)], dtype=np.int64).T
        self.key = self.length << 48 | self.first

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length << 48 | rank, side="right") - 1
        along = rank - self.first[at]
        return self.sequence[at] + along // self.many[at], self.offset[at] + along % self.many[at] * length


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   vocabulary: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Tokenise documents and place them in as few sequences of ``size`` tokens as possible.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Longer documents are cut so that only the first piece may be shorter than ``size``.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id``, ``offset`` in the sequence and, with ``keep_ids``, the ``ids``. Rows that
    repeat an id are packed each. ``vocabulary`` is the path of a rank file.
    """
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    pieces = staged(texts(docs, id_col, text_col).mapInArrow(_tokenise(size, end_id, vocabulary, keep_ids), schema), "pieces")
    tally = pieces.groupBy("length").count().toPandas()  # at most ``size`` rows
    counts = np.zeros(size + 1, dtype=np.int64)
    counts[tally["length"]] = tally["count"]
    places = _Places(plan_packing(counts), size)

    groups = max(64, int(counts.sum()) // RANK_ROWS)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(parts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    names = [c.strip().split()[0] for c in PIECES.split(",")] + ["ids"] * keep_ids
    return ranked.select(*names, "rank").mapInArrow(place, schema + ", sequence_id long, offset long")


def _tokenise(size: int, end_id: int, vocabulary: str | None, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                    cuts = np.r_[0, np.arange(len(ids) % size or size, len(ids) + 1, size)]
                    rows += [
                        (doc_id, i, int(a), int(b - a), zlib.crc32(ids[a:b]), *([ids[a:b]] * keep_ids))
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names[: len(rows[0])])

    return run


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of all documents in sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), keep_ids=False)
