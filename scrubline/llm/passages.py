"""Near-duplicate passages inside documents, found with compact windows.

For one hash function, all long enough stretches of a text that share their smallest run hash
form one compact window ``(first, centre, last)``: every stretch within it that holds the
centre. The windows are the large nodes of the Cartesian tree over the hashes. Where windows of
several functions meet on one stretch, their smallest hashes together are its signature.

Each passage with a shared signature is compared run by run with one leader, the document with
the smallest id that has it. What differs from its leader is searched again under signatures of
more functions. A text that many documents hold inside different surroundings thus costs one
comparison for each of them and step, instead of one for each two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import Scratch, corpus_table, staged
from scrubline.llm.words import Words, binaries, blocks, mix64, word_grams
from scrubline.operators.joins import join_few, mark_possible_matches

RUN_WORDS = 5
LEAST_WORDS = 50
PERCENT = 80
# Signatures by which a stretch can be found. One of two functions agrees at the least
# similarity in 64 % of cases, at least one of three such signatures in 95 %.
SIGNATURES = 3
# Functions in a signature, step by step.
FUNCTIONS = (2, 5, 12)
# Passages of one document that are cut out at once.
REQUESTS = 500
_U64 = np.uint64
_WINDOW = "doc_id long, value long, centre int, low int, high int"


def _compact_windows(row: np.ndarray, value: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The compact windows of ``least`` runs and more that lie inside a row.

    Returns the number of the window that each stretch of ``least`` runs belongs to, and the
    first, centre and last run of each window.
    """
    count = len(value) - least + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 4
    # The smallest value of each stretch of ``least`` runs; these are the large tree nodes.
    bits = _U64(len(value).bit_length())
    best, size = value >> bits << bits | np.arange(len(value)).astype(_U64), 1
    while 2 * size <= least:
        best, size = np.minimum(best[:-size], best[size:]), 2 * size
    best = np.minimum(best[:count], best[least - size : least - size + count])[row[:count] == row[least - 1 :]]
    is_new = np.r_[True, best[1:] != best[:-1]][: len(best)]
    centre = best[is_new]
    place = (centre & ((_U64(1) << bits) - _U64(1))).astype(np.int64)
    edge = np.searchsorted(row, np.stack([row[place], row[place] + 1]))
    first, last, open_nodes = edge[0].copy(), edge[1] - 1, []
    # Only a larger node can end a window, so the tree is built from the centres alone.
    keys, places, rows = centre.tolist(), place.tolist(), row[place].tolist()
    for i, (key, own) in enumerate(zip(keys, rows)):
        while open_nodes and (rows[open_nodes[-1]] != own or keys[open_nodes[-1]] > key):
            ended = open_nodes.pop()
            if rows[ended] == own:
                last[ended] = places[i] - 1
        if open_nodes:
            first[i] = places[open_nodes[-1]] + 1
        open_nodes.append(i)
    return np.cumsum(is_new) - 1, first, place, last


def _signed_windows(row: np.ndarray, value: np.ndarray, least: int, functions: range) -> tuple[np.ndarray, ...]:
    """Where the windows of all ``functions`` meet: signature, centre, and first and last run."""
    member, parts = [], []
    for function in functions:
        hashed = mix64(value ^ _U64(0x9E3779B97F4A7C15 * (function + 1) % (1 << 64)))
        window, first, centre, last = _compact_windows(row, hashed, least)
        member.append(window)
        parts.append((hashed[centre], first, centre, last))
    is_new = np.zeros(len(member[0]), dtype=bool)
    is_new[:1] = True
    for window in member:
        is_new[1:] |= window[1:] != window[:-1]
    starts = np.flatnonzero(is_new)
    signature, centre = np.zeros(len(starts), _U64), parts[0][2][member[0][starts]]
    # Longer passages have more windows, so none needs to reach further than one least length.
    low, high = centre - least, centre + least
    for window, (hashed, first, _, last) in zip(member, parts):
        at = window[starts]
        signature = mix64(signature ^ hashed[at])
        low, high = np.maximum(low, first[at]), np.minimum(high, last[at])
    return signature, centre, low, high


def _near(row: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """Which runs lie in a stretch of ``least`` runs of their row that holds one of ``places``."""
    edge = np.zeros(len(row) + 1, np.int64)
    np.add.at(edge, np.maximum(places - least + 1, np.searchsorted(row, row[places])), 1)
    np.add.at(edge, np.minimum(places + least, np.searchsorted(row, row[places], side="right")), -1)
    return np.cumsum(edge)[:-1] > 0


def _find_windows(least: int, signatures: list[range]):
    """The signed windows of each text; with a column ``open``, those around its places only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, _, value = word_grams(Words(batch.column("text")), RUN_WORDS, whole_if_shorter=False)
            begin, kept, part = np.searchsorted(row, np.arange(batch.num_rows)), np.arange(len(row)), row
            if "open" in batch.schema.names:
                places = batch.column("open")
                places = places.flatten().to_numpy() + np.repeat(begin, np.diff(places.offsets.to_numpy()))
                kept = np.flatnonzero(_near(row, places, least))
                # Parts of a text that are searched apart from each other count as rows of their own.
                part = np.cumsum(np.r_[False, (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)][: len(kept)])
            for functions in signatures:
                signature, *bounds = _signed_windows(part, value[kept], least, functions)
                centre, low, high = (kept[x] for x in bounds)
                own = row[centre]
                columns = [pa.array(batch.column("doc_id").to_numpy()[own]), pa.array(signature.view(np.int64))]
                columns += [pa.array((x - begin[own]).astype(np.int32)) for x in (centre, low, high)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "value", "centre", "low", "high"])

    return run


def _candidates(low: np.ndarray, high: np.ndarray, source_low: np.ndarray, source_high: np.ndarray, least: int) -> list[tuple]:
    """Join the windows that one document shares with one source to passages.

    Windows belong together if they overlap and lie at about the same distance from their
    places in the source. Returns ``(first, last, source_first, source_last)``.
    """
    shift = source_low - low
    order = np.argsort(shift, kind="stable")
    track = np.zeros(len(low), np.int64)
    track[order] = np.cumsum(np.r_[False, np.diff(shift[order]) > least])
    order = np.lexsort((low, track))
    low, high, source_low, source_high, track = (x[order] for x in (low, high, source_low, source_high, track))
    apart = track * (int(high.max()) + 1)
    starts = np.flatnonzero(np.r_[True, (low + apart)[1:] > np.maximum.accumulate(high + apart)[:-1]])
    joined = [np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)]
    joined += [np.minimum.reduceat(source_low, starts), np.maximum.reduceat(source_high, starts)]
    # A passage may go on outside its windows; what is longer than this has windows of its own.
    joined = [np.maximum(joined[0] - least, 0), joined[1] + least, np.maximum(joined[2] - least, 0), joined[3] + least]
    return list(zip(*(x.tolist() for x in joined)))


def _join_intervals(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, met = [], batch.column("met")
            ends, windows = met.offsets.to_numpy(), met.values
            columns = [windows.field(name).to_numpy().astype(np.int64) for name in ("low", "high", "source_low", "source_high")]
            for i, pair in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("source_id").to_pylist())):
                one = slice(ends[i], ends[i + 1])
                out += [(*pair, *bounds) for bounds in _candidates(*(c[one] for c in columns), least)]
            kinds = [pa.int64()] * 2 + [pa.int32()] * 4
            if out:
                names = ["doc_id", "source_id", "first", "last", "source_first", "source_last"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The run hashes of the asked-for stretches of each text."""
    for batch in blocks(batches):
        row, _, value = word_grams(Words(batch.column("text")), RUN_WORDS, whole_if_shorter=False)
        begin, ids, parts = np.searchsorted(row, np.arange(batch.num_rows + 1)), [], []
        for start, stop, wanted in zip(begin, begin[1:], batch.column("wanted").to_pylist()):
            for one in wanted:
                ids.append((one["passage"], one["source"]))
                parts.append(value[start + one["first"] : min(start + one["last"] + 1, stop)])
        runs = binaries(np.concatenate(parts), np.array([len(p) for p in parts]))
        passage, source = zip(*ids)
        yield pa.RecordBatch.from_arrays([pa.array(passage, pa.int64()), pa.array(source, pa.bool_()), runs], names=["passage", "source", "runs"])


def _densest(hit: np.ndarray, cost: float, least: int) -> tuple[int, int, float]:
    """The best of all stretches of ``least`` places and more, and its worth.

    A stretch is worth its hits less ``cost`` for each miss.
    """
    total = np.concatenate([[0], np.cumsum(np.where(hit, 1, -cost))])
    gain = total[least:] - np.minimum.accumulate(total[: len(total) - least])
    end = int(np.argmax(gain))
    return int(np.argmin(total[: end + 1])), end + least, float(gain[end])


def _similar_parts(mine: np.ndarray, theirs: np.ndarray, percent: int, least: int) -> list[tuple]:
    """Stretches of ``mine`` that are similar enough to one of ``theirs``.

    With a similarity of p, each miss on either side is made up for by p / (1 - p) hits. The
    least length holds for a stretch with its misses, not for its unbroken parts.
    """
    if len(theirs) < least:
        return []
    hit, found = np.isin(mine, theirs), []
    cost = percent / max(100 - percent, 0.001)
    # A stretch that is too loose as a whole is tried again with changes counted on both
    # sides, and then without any.
    costs, todo = (cost, 2 * cost, float(len(mine) + 1)), [(0, len(mine), 0)]
    while todo:
        low, high, level = todo.pop()
        if high - low < least:
            continue
        start, end, worth = _densest(hit[low:high], costs[level], least)
        if worth < 0:
            continue
        start, end = outer = low + start, low + end
        while True:
            begin, stop, _ = _densest(np.isin(theirs, mine[start:end]), percent / 100, least)
            both = len(np.intersect1d(mine[start:end], theirs[begin:stop]))
            similarity = both / len(np.union1d(mine[start:end], theirs[begin:stop]))
            if 100 * similarity >= percent - 1e-9:
                break
            # Hits from elsewhere in the source do not count for this place of it.
            a, b, worth = _densest(np.isin(mine[start:end], theirs[begin:stop]), costs[level], least)
            if worth < 0 or b - a == end - start:
                break
            start, end = start + a, start + b
        if 100 * similarity >= percent - 1e-9:
            found.append((start, end, begin, stop, similarity))
            todo += [(low, start, level), (end, high, level)]
        else:
            todo += [(low, outer[0], level), (outer[1], high, level)]
            if level + 1 < len(costs):
                todo.append((*outer, level + 1))
    return found


def _verify(percent: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for passage, mine, theirs in zip(batch.column("passage").to_pylist(), batch.column("runs"), batch.column("source_runs")):
                mine, theirs = (np.frombuffer(x.as_buffer(), dtype=_U64) for x in (mine, theirs))
                found += [(passage, *part) for part in _similar_parts(mine, theirs, percent, least)]
            kinds = [pa.int64()] + [pa.int32()] * 4 + [pa.float64()]
            if found:
                names = ["passage", "start", "end", "source_start", "source_end", "similarity"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    return run


def _one_source_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the confirmed passages of each document, those that cover words no better one covers."""
    for batch in batches:
        kept = []
        for doc_id, spans in zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist()):
            covered = np.zeros(max(s["first_word"] + s["n_words"] for s in spans), dtype=bool)
            for span in sorted(spans, key=lambda s: (-s["n_words"], -s["similarity"], *s.values())):
                words = covered[span["first_word"] : span["first_word"] + span["n_words"]]
                if not words.all():
                    words[:] = True
                    kept.append({"doc_id": doc_id, **span})
        if kept:
            kinds = batch.schema.field("spans").type.value_type
            yield pa.RecordBatch.from_pylist(kept, pa.schema([pa.field("doc_id", pa.int64()), *kinds]))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Find passages that nearly repeat a passage of a document with a smaller id.

    Passages have at least ``least_words`` words, and the sets of their five-word runs a
    Jaccard similarity of at least ``percent`` %. Returns one row per passage: ``doc_id``,
    ``first_word`` and ``n_words`` in it, ``source_id``, ``source_first_word``,
    ``source_words`` and ``similarity``. A text that equals one with a smaller id is one
    passage as a whole. Each place has one source, that of the longest passage there. A passage
    that is similar only to passages which are repeats themselves need not be found: without
    them it is the only one left. Words are compared in lower case (A-Z). Null, empty and
    shorter texts have no passages; documents without any have no row. An id must stand for one
    text, but equal rows may repeat it.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    copies = staged(_copies(named, least_words), "copies")
    least = least_words - RUN_WORDS + 1
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    confirmed, searched = [], named
    for step, functions in enumerate(FUNCTIONS):
        signatures = [range(i * functions, (i + 1) * functions) for i in range(SIGNATURES)]
        # At first each signature has its own pass over the texts, so that only its windows are on disk.
        passes = [[one] for one in signatures] if searched is named else [signatures]
        shared = [_shared_windows(searched, copies, least, some) for some in passes]
        windows = reduce(DataFrame.unionByName, [s.rows for s in shared])
        likely = _likely(windows, least)
        # Long texts with many candidates are cut out many times: no more at once than the texts take.
        found, runs = [], likely.agg(F.sum(F.col("last") - F.col("first") + F.col("source_last") - F.col("source_first"))).first()[0] or 0
        parts = 1 + 8 * runs // max(size, 1)
        for part in range(parts if runs else 0):
            some = likely.where(F.pmod(F.xxhash64("passage"), F.lit(parts)) == part)
            found.append(staged(_confirmed(named, some, percent, least), "passages"))
        confirmed += found
        if found and step + 1 < len(FUNCTIONS):
            still_open = staged(_open_places(windows, reduce(DataFrame.unionByName, found)), "open-places")
            searched = join_few(named, still_open, "doc_id")
        for table in shared:
            table.drop()
        if not found:
            break
    if not confirmed:
        return copies
    found = reduce(DataFrame.unionByName, confirmed)
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct(*found.columns[1:])).alias("spans"))
    return staged(spans.mapInArrow(_one_source_each, found.schema), "chosen-passages").unionByName(copies)


def _shared_windows(texts: DataFrame, copies: DataFrame, least: int, signatures: list[range]) -> Scratch:
    """Windows whose signature several documents have, without whole copies of other documents.

    ``source_id`` is the smallest of these documents.
    """
    found = texts.mapInArrow(_find_windows(least, signatures), _WINDOW)
    windows = Scratch(found.join(copies.select("doc_id"), "doc_id", "left_anti"), "windows")
    # Signatures of one document only are most of all.
    several = windows.rows.groupBy("value").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("largest")).where("source_id < largest")
    sources = Scratch(several.select("value", "source_id"), "shared-values")
    result = Scratch(windows.rows.join(sources.rows, "value"), "shared-windows")
    windows.drop()
    sources.drop()
    return result


def _leaders(windows: DataFrame) -> DataFrame:
    """The first window of the leading document of each signature."""
    first = windows.where("doc_id = source_id").groupBy("value").agg(F.min(F.struct("centre", "low", "high")).alias("one"))
    return first.select("value", F.col("one.low").alias("source_low"), F.col("one.high").alias("source_high"))


def _likely(windows: DataFrame, least: int) -> DataFrame:
    """Passages whose signatures a document with a smaller id leads."""
    # The leaders are written first: Spark splits a signature with very many windows only in a join of plain tables.
    leaders = Scratch(_leaders(windows), "leaders")
    pairs = windows.where("source_id < doc_id").join(leaders.rows, "value")
    met = pairs.groupBy("doc_id", "source_id").agg(F.collect_set(F.struct("low", "high", "source_low", "source_high")).alias("met"))
    likely = met.mapInArrow(_join_intervals(least), "doc_id long, source_id long, first int, last int, source_first int, source_last int")
    likely = staged(likely.withColumn("passage", F.monotonically_increasing_id()), "candidates")
    leaders.drop()
    return likely


def _open_places(windows: DataFrame, found: DataFrame) -> DataFrame:
    """Places with a shared signature that are in no confirmed passage, without the leaders'.

    A leader has been compared with all that share its signature, but only at its first place.
    """
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", (F.col("first_word") + F.col("n_words") - RUN_WORDS).alias("last"))).alias("spans"))
    covered = F.exists("spans", lambda span: F.col("centre").between(span["first_word"], span["last"]))
    first = windows.where("doc_id = source_id").groupBy("value").agg(F.min("centre").alias("led"))
    later = windows.where("doc_id = source_id").join(first, "value").where("centre > led").select("doc_id", "centre")
    places = windows.where("doc_id > source_id").select("doc_id", "centre").unionByName(later)
    rest = places.join(spans, "doc_id", "left").where(~F.coalesce(covered, F.lit(False)))
    return rest.groupBy("doc_id").agg(F.collect_set("centre").alias("open"))


def _confirmed(named: DataFrame, likely: DataFrame, percent: int, least: int) -> DataFrame:
    """Compare both sides of each candidate run by run."""
    asked = likely.select("doc_id", "passage", F.lit(False).alias("source"), "first", "last").unionByName(
        likely.select(F.col("source_id").alias("doc_id"), "passage", F.lit(True).alias("source"), F.col("source_first").alias("first"), F.col("source_last").alias("last"))
    )
    # Both sides of a passage meet in one shuffle; repeated rows of a document give equal runs.
    sides = _cut(named, asked).groupBy("passage").agg(
        F.first(F.when(~F.col("source"), F.col("runs")), ignorenulls=True).alias("runs"),
        F.first(F.when(F.col("source"), F.col("runs")), ignorenulls=True).alias("source_runs"),
    )
    sure = sides.where("runs is not null and source_runs is not null").mapInArrow(
        _verify(percent, least), "passage long, start int, end int, source_start int, source_end int, similarity double"
    )
    return likely.join(staged(sure, "similar-parts"), "passage").select(
        "doc_id", (F.col("first") + F.col("start")).alias("first_word"), (F.col("end") - F.col("start") + RUN_WORDS - 1).alias("n_words"), "source_id",
        (F.col("source_first") + F.col("source_start")).alias("source_first_word"),
        (F.col("source_end") - F.col("source_start") + RUN_WORDS - 1).alias("source_words"), "similarity",
    )


def _cut(named: DataFrame, asked: DataFrame) -> DataFrame:
    """Cut stretches out of texts; a text with very many requests serves them in groups."""
    groups = asked.groupBy("doc_id").agg(F.ceil(F.count("*") / REQUESTS).alias("groups"))
    dealt = asked.join(groups, "doc_id").withColumn("group", F.pmod(F.xxhash64("passage"), F.col("groups")))
    wanted = dealt.groupBy("doc_id", "group").agg(F.collect_list(F.struct("passage", "source", "first", "last")).alias("wanted"))
    texts = join_few(named, staged(wanted, "requests"), "doc_id").select("text", "wanted")
    return texts.mapInArrow(_cut_passages, "passage long, source boolean, runs binary")


def _copies(named: DataFrame, least_words: int) -> DataFrame:
    """Whole texts that equal the text of a smaller id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            n_words = pa.array(Words(batch.column("text")).per_row.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), n_words], names=["doc_id", "text_id", "n_words"])

    sized = staged(named.withColumn("text_id", F.xxhash64("text")).mapInArrow(count, "doc_id long, text_id long, n_words int").where(F.col("n_words") >= least_words), "text-sizes")
    first = sized.groupBy("text_id").agg(F.min("doc_id").alias("source_id"), F.count("*").alias("n")).where("n > 1")
    zero = F.lit(0)
    return sized.join(first, "text_id").where("doc_id <> source_id").select(
        "doc_id", zero.alias("first_word"), "n_words", "source_id", zero.alias("source_first_word"), F.col("n_words").alias("source_words"), F.lit(1.0).alias("similarity")
    )


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the found passages out of ``docs``; the copy in the document with the smallest id stays.

    A passage goes from its first to its last word with the white space after it. All columns
    are kept, and documents of which nothing but white space is left go.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first_word", "n_words")).alias("_spans"))
    spans = staged(spans, "passages-by-text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            column = batch.column(text_col)
            words, texts = Words(column), []
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                text = words.data[words.offsets[i] : words.offsets[i + 1]]
                begin = np.append(words.start[words.first[i] : words.first[i + 1]], words.offsets[i + 1]) - words.offsets[i]
                kept = np.ones(len(text), dtype=bool)
                for span in spans:
                    last = min(span["first_word"] + span["n_words"], len(begin) - 1)
                    kept[begin[min(span["first_word"], last)] : begin[last]] = False
                texts.append(text[kept].tobytes().decode())
            at = batch.schema.get_field_index(text_col)
            out = [pa.array(texts, pa.string()) if j == at else batch.column(j) for j in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(out, names=batch.schema.names[:-1])

    # Texts that surely have no passage stay where they are.
    marked = mark_possible_matches(docs, spans, id_col, "_id", "_possible")
    possible, same_id = marked.where("_possible").drop("_possible"), F.col(id_col) == F.col("_id")
    untouched = marked.where("not _possible").drop("_possible").unionByName(possible.join(spans, same_id, "left_anti"))
    changed = possible.join(spans, same_id).drop("_id").mapInArrow(cut, docs.schema)
    return untouched.unionByName(changed.where(F.col(text_col).rlike(r"[^\x20\x09-\x0D]")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate passages of 50 words and more in all documents."""
    return repeated_passages(corpus_table(spark, data_dir, "documents"))
