"""Distributed fuzzy matching of label vocabularies.

Each value is compared only with candidates that can reach the cutoff. They are found by
joins on shared elements: the weighted score needs either many common characters or shared
words that make up most of one text. Of each text only its rarest elements are looked up, as
many as could be missing from a partner that qualifies, plus one; so no partner is missed. A
single shared word gives a fixed score to texts of different length, so of those partners only
the first matters.

Pairs that meet are held against the edit distance that the cutoff allows, which runs inside
the JVM and leaves a small part of them to the exact score.

Surviving pairs are scored by an Arrow-batched pandas UDF and reduced with a partial
``min_by`` aggregate to the best match per value. Everything is keyed by distinct value,
so the cost grows with the vocabulary, not with the number of rows.

An approximate mode raises the share of characters that must agree, which skips unlikely
pairs; every returned match is still scored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from scrubline.functions import similarity
from scrubline.functions.similarity import overlap_fraction_bound
from scrubline.functions.text import similarity_key
from scrubline.operators.joins import broadcast_if_small
from scrubline.session import checkpoint

DEFAULT_CUTOFF = 80.0
# Score of two texts of different length that share a word.
SHARED_WORD = 100 * similarity.UNBASE_SCALE * similarity.PARTIAL_SCALE
# Largest vocabulary side that is broadcast to the candidate joins (rows, checked by count).
BROADCAST_VALUES = 200_000


def scores_at_least(cutoff: float, scorer: str = similarity.WEIGHTED):
    """A pandas UDF giving exact scores at or above ``cutoff`` and 0 for pairs whose
    cheap upper bound already falls below it."""
    return F.pandas_udf(lambda a, b: similarity.score_pairs(a, b, cutoff, scorer), T.DoubleType())


def _spread(df: DataFrame) -> DataFrame:
    """Hash-spread a CPU-heavy but byte-small frame over all task slots.

    Adaptive execution sizes partitions by bytes and would fold a small pair table into
    one task; scoring is per-pair Python work, so it is spread by slot count instead
    (an explicit partition count is kept as given).
    """
    return df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism * 2))


def prepare_values(values: DataFrame, value_col: str, order_col: str | None = None) -> DataFrame:
    """Distinct values with their order, similarity key, distinct tokens and shortest
    token form. Columns: ``_v`` (value), ``_o`` (order, by default the value itself), ``_k``
    (prepared key), ``_len`` (its length), ``_tokens``, ``_s`` (the tokens in order), ``_lmin``."""
    tokens = F.array_distinct(F.filter(F.split("_k", " "), lambda t: t != F.lit("")))
    return checkpoint(
        values.select(F.col(value_col).alias("_v"), F.col(order_col or value_col).alias("_o"))
        .where(F.col("_v").isNotNull())
        .dropDuplicates(["_v"])
        .withColumn("_k", similarity_key("_v"))
        .withColumns({"_len": F.length("_k"), "_tokens": tokens})
        .withColumn("_s", F.array_join(F.array_sort("_tokens"), " "))
        .withColumn("_lmin", F.length("_s"))
    )


_PAIR_SIDE = ["_v", "_o", "_k", "_s", "_len", "_lmin"]


def _chars(values: DataFrame, fraction: float) -> DataFrame:
    """Characters of each value. ``_slack`` is the number that a qualifying partner may lack."""
    slack = F.col("_len") - F.ceil(F.col("_lmin") * fraction - 1e-6)
    return values.where("_k <> ''").select(*_PAIR_SIDE, F.explode(_numbered_chars("_k")).alias("_e"), F.lit(1).alias("_w"), slack.alias("_slack"))


def _words(values: DataFrame, fraction: float) -> DataFrame:
    """Words of each value by length. ``_slack`` is the length that may lie outside shared words."""
    words = values.select(*_PAIR_SIDE, F.explode("_tokens").alias("_e"))
    return words.withColumns({"_w": F.length("_e") + 1, "_slack": F.col("_lmin") * (1 - fraction) + 1e-6})


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.select("_e", *[F.col(c).alias(f"{c}_{side}") for c in _PAIR_SIDE])


def _meetings(left: DataFrame, right: DataFrame, condition: Column, shorter_asks: bool) -> DataFrame:
    """Pairs in which one side's rarest elements, up to its slack and one more, hit the other.

    With ``shorter_asks`` it must be the side with the shorter words.
    """
    rare = right.groupBy("_e").agg(F.count("*").alias("_df"))
    before = Window.partitionBy("_v").orderBy("_df", "_e").rowsBetween(Window.unboundedPreceding, -1)

    def asking(elements: DataFrame) -> DataFrame:
        ranked = elements.join(rare, "_e", "left").withColumn("_df", F.coalesce("_df", F.lit(0)))
        return ranked.where(F.col("_slack") >= 0).withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0))).where("_before <= _slack")

    found = []
    for a, b, order in ((asking(left), right, "_lmin_a <= _lmin_b"), (left, asking(right), "_lmin_b <= _lmin_a")):
        met = _named(a, "a").join(_named(b, "b"), "_e").where(condition)
        found.append((met.where(order) if shorter_asks else met).drop("_e"))
    return found[0].unionByName(found[1])


def _close_enough(cutoff: float) -> Column:
    """False for pairs whose edit distance rules out a score of ``cutoff``.

    Texts of similar length without a common word need a distance within their common length's
    share; else the shorter text must lie in the longer one but for a few characters. Either
    way the words may come in order. Texts with repeated words are left to the exact score.
    """
    total, longer, shorter = F.col("_len_a") + F.col("_len_b"), F.greatest("_len_a", "_len_b"), F.least("_len_a", "_len_b")
    similar = longer < similarity.SIMILAR_LENGTH_RATIO * shorter
    allowed = F.when(similar, total * (1 - cutoff / 100)).otherwise(total - 2 * overlap_fraction_bound(cutoff) * shorter)
    allowed = F.floor(allowed + 1e-6).cast("int")
    within = [F.call_function("levenshtein", F.col(f"{form}_a"), F.col(f"{form}_b"), allowed) >= 0 for form in ("_k", "_s")]
    repeated = (F.col("_len_a") != F.col("_lmin_a")) | (F.col("_len_b") != F.col("_lmin_b"))
    shared = F.arrays_overlap(F.split("_s_a", " "), F.split("_s_b", " "))
    return within[0] | within[1] | repeated | (similar & shared)


def candidate_pairs(left: DataFrame, right: DataFrame, cutoff: float, fraction: float | None = None, earlier: bool = False) -> DataFrame:
    """Pairs of a left and a right value among which is the best partner of every left value
    that has one with a score of at least ``cutoff``.

    ``left`` and ``right`` come from :func:`prepare_values`; of equally good partners the one with
    the smallest order is best. With ``earlier`` only partners with a smaller order than the value
    count. ``fraction`` overrides the lossless share of common characters (a larger one gives an
    approximate, smaller candidate set). Columns are those of the values with ``_a`` and ``_b``.
    """
    chars = overlap_fraction_bound(cutoff)
    needed = min(100.0, cutoff / similarity.UNBASE_SCALE)
    words = needed / (200 - needed)
    allowed = F.col("_o_b") < F.col("_o_a") if earlier else F.lit(True)
    longer, shorter = F.greatest("_len_a", "_len_b"), F.least("_len_a", "_len_b")
    similar = longer < similarity.SIMILAR_LENGTH_RATIO * shorter
    share = chars if fraction is None else fraction
    pairs = _meetings(_chars(left, share), _chars(right, share), allowed & _close_enough(cutoff), shorter_asks=True)
    if words < chars:
        pairs = pairs.unionByName(_meetings(_words(left, words), _words(right, words), allowed & similar, shorter_asks=False))
    if cutoff <= SHARED_WORD:
        first = _words(right, 1).groupBy("_e", "_len").agg(F.min_by(F.struct(*_PAIR_SIDE), "_o").alias("_first")).select("_e", "_first.*")
        met = _named(_words(left, 1), "a").join(_named(first, "b"), "_e").where(allowed & ~similar)
        met = met.groupBy(*[f"{c}_a" for c in _PAIR_SIDE]).agg(F.min_by(F.struct(*[f"{c}_b" for c in _PAIR_SIDE]), "_o_b").alias("_b"))
        pairs = pairs.unionByName(met.select(*[f"{c}_a" for c in _PAIR_SIDE], "_b.*"))
    # Orders and keys are functions of the values, so a plain distinct over all columns
    # (a hash aggregate) equals a distinct over the value pair.
    return pairs.distinct()


def _best_partners(left: DataFrame, right: DataFrame, cutoff: float, fraction: float | None = None, scorer: str = similarity.WEIGHTED,
                   earlier: bool = False) -> DataFrame:
    """``(_v, _match, _score)`` of the left values with a partner of at least ``cutoff``."""
    pairs = candidate_pairs(left, right, cutoff, fraction, earlier)
    scored = _spread(pairs).select("_v_a", "_v_b", "_o_b", scores_at_least(cutoff, scorer)("_k_a", "_k_b").alias("_s"))
    if not earlier:
        # A value that is itself a candidate fits it in full, even without letters or digits.
        same = left.select("_v").join(right.select("_v", "_o"), "_v")
        same = same.select(F.col("_v").alias("_v_a"), F.col("_v").alias("_v_b"), F.col("_o").alias("_o_b"), F.lit(100.0).alias("_s"))
        scored = scored.where("_v_a <> _v_b").unionByName(same)
    best = scored.where(F.col("_s") >= F.lit(float(cutoff))).groupBy(F.col("_v_a").alias("_v")).agg(
        F.min_by(F.struct(F.col("_v_b").alias("_match"), F.col("_s").alias("_score")), F.struct((-F.col("_s")).alias("_ns"), "_o_b")).alias("_b")
    )
    return best.select("_v", "_b.*")


def fuzzy_self_mapping(values: DataFrame, value_col: str, order_col: str, cutoff: float = DEFAULT_CUTOFF,
                       fraction: float | None = None, scorer: str = similarity.WEIGHTED) -> DataFrame:
    """Map each distinct value to its best-scoring *earlier* value, else to itself.

    ``values`` has one row per distinct ``value_col`` with a unique ``order_col`` (a
    first-seen position or any orderable struct). A value's candidates are all values
    with a smaller order, whatever they map to (one hop). The best candidate has the
    highest score at or above ``cutoff``; ties go to the smallest order.
    Returns ``(value_col, canonical, score)``; score is null where the value maps to itself.
    """
    prep = prepare_values(values, value_col, order_col)
    best = _best_partners(prep, prep, cutoff, fraction, scorer, earlier=True)
    return values.select(value_col).join(best, F.col(value_col) == F.col("_v"), "left").select(
        value_col, F.coalesce("_match", value_col).alias("canonical"), F.col("_score").alias("score")
    )


def fuzzy_best_match(values: DataFrame, value_col: str, candidates: DataFrame, candidate_col: str,
                     cutoff: float = DEFAULT_CUTOFF, fraction: float | None = None) -> DataFrame:
    """Best candidate for each distinct value, at or above ``cutoff``, else none.

    Ties go to the smallest candidate in code-point order; a value equal to a candidate
    scores 100. Returns ``(value_col, match, score)``.
    """
    best = _best_partners(prepare_values(values, value_col), prepare_values(candidates, candidate_col), cutoff, fraction)
    distinct_values = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return distinct_values.join(best, F.col(value_col) == F.col("_v"), "left").select(
        value_col, F.col("_match").alias("match"), F.col("_score").alias("score")
    )


def _numbered_chars(key: str) -> Column:
    """The characters of a text with their occurrence, in one pass per distinct character."""
    distinct = F.array_distinct(F.split(F.col(key), ""))
    return F.flatten(F.transform(distinct, lambda c: F.transform(
        F.sequence(F.lit(1), F.length(key) - F.length(F.replace(F.col(key), c, F.lit("")))), lambda i: F.concat(c, i.cast("string")))))


def similar_pairs(values: DataFrame, block_col: str, value_col: str, cutoff: float) -> DataFrame:
    """All pairs of values within a block whose weighted similarity is at least ``cutoff``.

    ``values`` has one row per block and value, neither null. Returns ``block_col``,
    ``<value_col>_a``, ``<value_col>_b`` and ``score`` with ``a <= b`` in code-point order; a value
    is paired with itself too. ``cutoff`` must lie above 85.5, the score that a single shared
    word can give. Then two texts that qualify share so many characters that one of the rarest
    characters of the one with the shorter words lies in the other. Joining on block and
    character spreads a large block over many tasks. Lengths and the edit distance rule out
    most of these pairs before they are scored.

    Where the same values occur in many blocks, all distinct values are compared once instead
    of again in every block, if that makes fewer pairs.
    """
    if cutoff <= SHARED_WORD:
        raise ValueError("a cutoff of 85.5 or less admits every pair with a common word")
    least = cutoff - 1e-9
    words = least / similarity.UNBASE_SCALE
    fraction = min(overlap_fraction_bound(least), words / (200 - words))
    a, b = f"{value_col}_a", f"{value_col}_b"

    named = values.select(F.col(block_col).alias("_block"), F.col(value_col).alias("_v"), similarity_key(value_col).alias("_k")).where("_k <> ''")
    in_blocks = named.groupBy("_block").agg(F.count_distinct("_k").cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    at_once = named.select("_k").distinct().count() ** 2 < (in_blocks or 0)
    named = named.withColumn("_group", F.lit("") if at_once else F.col("_block"))
    keys = named.select(F.col("_group").alias("_block"), "_k").distinct()
    tokens = F.array_distinct(F.filter(F.split("_k", " "), lambda t: t != F.lit("")))
    keys = keys.withColumns({"_id": F.monotonically_increasing_id(), "_len": F.length("_k"), "_s": F.array_join(F.array_sort(tokens), " ")})
    keys = checkpoint(keys.withColumn("_lmin", F.length("_s")))
    chars = keys.select("_block", "_id", "_len", "_lmin", F.explode(_numbered_chars("_k")).alias("_e"))
    rare = chars.groupBy("_e").agg(F.count("*").alias("_df"))
    first = Window.partitionBy("_id").orderBy("_df", "_e")
    needed = F.col("_len") - F.ceil(F.col("_lmin") * fraction - 1e-6) + 1
    probes = chars.join(rare, "_e").withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= needed)
    probes = probes.select("_block", "_e", F.col("_id").alias("_ia"), F.col("_len").alias("_la"), F.col("_lmin").alias("_ma"))
    held = chars.select("_block", "_e", F.col("_id").alias("_ib"), F.col("_len").alias("_lb"), F.col("_lmin").alias("_mb"))
    shorter = (F.col("_ma") < F.col("_mb")) | ((F.col("_ma") == F.col("_mb")) & (F.col("_ia") < F.col("_ib")))
    near = F.greatest("_la", "_lb") <= similarity.LONG_LENGTH_RATIO * F.least("_la", "_lb")
    pairs = probes.join(held, ["_block", "_e"]).where(shorter & near).select("_ia", "_ib").distinct()

    texts = [keys.select(F.col("_id").alias(f"_i{x}"), F.col("_block").alias(f"_block{x}"), F.col("_k").alias(f"_k{x}"),
                         *[F.col(c).alias(f"{c}_{x}") for c in ("_k", "_s", "_len", "_lmin")]) for x in "ab"]
    pairs = pairs.join(texts[0], "_ia").join(texts[1].drop("_blockb"), "_ib").where(_close_enough(least))
    # Texts of very different length only qualify when the longer one holds the shorter.
    long, short = F.greatest(F.length("_ka"), F.length("_kb")), F.least(F.length("_ka"), F.length("_kb"))
    if least >= 100 * similarity.PARTIAL_SCALE - 1e-6:
        pairs = pairs.where((long < similarity.SIMILAR_LENGTH_RATIO * short) | F.contains("_ka", "_kb") | F.contains("_kb", "_ka"))
    scored = _spread(pairs).withColumn("score", scores_at_least(least)("_ka", "_kb")).where(F.col("score") >= least)
    same = keys.select(F.col("_block").alias("_blocka"), F.col("_k").alias("_ka"), F.col("_k").alias("_kb"), F.lit(100.0).alias("score"))
    scored = scored.select("_blocka", "_ka", "_kb", "score").unionByName(same).withColumnRenamed("_blocka", "_group")

    sides = [named.withColumnsRenamed({"_v": f"_v{x}", "_k": f"_k{x}"}) for x in "ab"]
    found = scored.join(sides[0], ["_group", "_ka"]).join(sides[1].drop("_group"), ["_block", "_kb"])
    found = found.where((F.col("_ka") != F.col("_kb")) | (F.col("_va") <= F.col("_vb")))
    return found.select(F.col("_block").alias(block_col), F.least("_va", "_vb").alias(a), F.greatest("_va", "_vb").alias(b), "score")


def apply_mapping(df: DataFrame, col: str, mapping: DataFrame, from_col: str, to_col: str,
                  max_broadcast_rows: int = BROADCAST_VALUES) -> DataFrame:
    """Recode ``col`` through a two-column mapping; unmapped values and nulls pass unchanged.

    The mapping has one row per distinct label, so it is broadcast when its row count is
    under ``max_broadcast_rows``; otherwise the join shuffles on the label.
    """
    lookup = mapping.select(F.col(from_col).alias("_map_from"), F.col(to_col).alias("_map_to"))
    lookup = broadcast_if_small(lookup, max_broadcast_rows)
    joined = df.join(lookup, F.col(col) == F.col("_map_from"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_map_to"), F.col(col))).drop("_map_from", "_map_to")


def resolve_chains(mapping: DataFrame, value_col: str = "city", target_col: str = "canonical") -> DataFrame:
    """Follow one-hop links until a value maps to itself, by pointer doubling.

    Each round joins the link table with itself, halving the remaining chain length,
    so a chain of length n needs about log2(n) rounds. Returns ``(value, root, hops)``.
    """
    state = mapping.select(
        F.col(value_col).alias("_v"),
        F.col(target_col).alias("_next"),
        F.when(F.col(value_col) == F.col(target_col), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("_hops"),
    )
    state = checkpoint(state)
    for _ in range(64):
        step = state.alias("s").join(state.alias("t"), F.col("s._next") == F.col("t._v"), "left").select(
            F.col("s._v").alias("_v"),
            F.coalesce(F.col("t._next"), F.col("s._next")).alias("_next"),
            (F.col("s._hops") + F.coalesce(F.col("t._hops"), F.lit(0))).alias("_hops"),
            (F.col("t._next") != F.col("s._next")).alias("_moved"),
        )
        step = checkpoint(step)
        if step.where("_moved").limit(1).count() == 0:
            state = step
            break
        state = step.drop("_moved")
    return state.select(F.col("_v").alias(value_col), F.col("_next").alias("root"), F.col("_hops").alias("hops"))


def approx_overlap_fraction(cutoff: float, slack: float = 0.5) -> float:
    """Overlap fraction for the approximate mode: ``slack`` of the way from the lossless
    bound to 1, which keeps far fewer character-prefix candidates."""
    exact = overlap_fraction_bound(cutoff)
    return exact + (1.0 - exact) * slack


__all__ = [
    "apply_mapping",
    "approx_overlap_fraction",
    "candidate_pairs",
    "fuzzy_best_match",
    "fuzzy_self_mapping",
    "prepare_values",
    "resolve_chains",
    "similar_pairs",
]
