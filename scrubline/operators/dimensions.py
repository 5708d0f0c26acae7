"""Versioned (type 2) dimensions: typing, latest version, as-of views, joins, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import CAPPED_END_TEXT, OPEN_END_TEXT, parse_day, replace_sentinel
from scrubline.operators.joins import broadcast_if_small

# How an open validity end (9999-12-31) is written in typed output.
OPEN_END_CAP = "cap"  # becomes 2099-12-31
OPEN_END_NULL = "null"  # becomes null
OPEN_END_KEEP = "keep"  # stays 9999-12-31


def type_versions(df: DataFrame, from_col: str = "valid_from", to_col: str = "valid_to",
                  open_end: str = OPEN_END_CAP) -> DataFrame:
    """Parse the validity dates to midnight ``timestamp_ntz``; bad text fails the job.

    ``open_end`` decides the open end: capped to 2099-12-31, null, or kept as is.
    """
    to = F.col(to_col)
    if open_end == OPEN_END_CAP:
        to = replace_sentinel(to, OPEN_END_TEXT, CAPPED_END_TEXT)
    elif open_end == OPEN_END_NULL:
        to = F.when(to == F.lit(OPEN_END_TEXT), F.lit(None).cast("string")).otherwise(to)
    elif open_end != OPEN_END_KEEP:
        raise ValueError(f"unknown open_end {open_end!r}")
    return df.withColumns(
        {from_col: parse_day(F.col(from_col), what=from_col), to_col: parse_day(to, what=to_col)}
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str,
                   tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The whole row with the greatest ``version_col`` per key.

    Copies count once. Rows sharing the greatest version are broken by ``tiebreak``
    (default: every other column, so the choice is deterministic). Planned as a partial
    ``max_by`` aggregate, so a key with many versions is reduced map-side.
    """
    others = [c for c in df.columns if c not in keys]
    ties = [F.col(t) if isinstance(t, str) else t for t in tiebreak] or [
        F.col(c) for c in others if c != version_col
    ]
    order = F.struct(F.col(version_col), *[t for t in ties])
    packed = F.struct(*[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.max_by(packed, order).alias("_row")).select(*keys, "_row.*").select(*df.columns)


def valid_on(df: DataFrame, day: Column, from_col: str = "valid_from", to_col: str = "valid_to") -> Column:
    """Both ends inclusive; a null end is open."""
    return (F.col(from_col) <= day) & (F.col(to_col).isNull() | (day <= F.col(to_col)))


def merge_periods(df: DataFrame, keys: Sequence[str], from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """The days that the rows of each key cover, as the longest unbroken periods.

    Both ends are inclusive midnights; periods that overlap or follow each other without a
    missing day are joined, and a row that ends before it starts covers nothing. Null keys are
    equal. Equal periods count once before they are sorted.
    """
    periods = df.select(*keys, from_col, to_col).where(F.col(from_col) <= F.col(to_col)).distinct()
    order = Window.partitionBy(*keys).orderBy(from_col, to_col)
    covered = F.max(to_col).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = covered.isNull() | (F.col(from_col) > covered + F.expr("INTERVAL 1 DAY"))
    runs = periods.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min(from_col).alias(from_col), F.max(to_col).alias(to_col)).drop("_run")


def dimension_as_of(dim: DataFrame, day: str, from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """Versions valid on ``day`` (``yyyy-MM-dd``)."""
    d = F.to_timestamp_ntz(F.lit(day), F.lit("yyyy-MM-dd"))
    return dim.where(valid_on(dim, d, from_col, to_col))


def dimension_left_join(dim: DataFrame, facts: DataFrame, on: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every dimension row with its matching facts; facts with unknown keys are dropped.

    A left join with the dimension preserved cannot broadcast the dimension, which
    would shuffle all facts onto the few keys. Instead facts are inner-joined to the
    (size-checked) broadcast dimension without moving, and the dimension rows without
    facts are added from an anti-join against the distinct fact keys, which are
    reduced map-side before their small shuffle.
    """
    small = broadcast_if_small(dim, max_broadcast_rows)
    fact_cols = [c for c in facts.columns if c != on]
    matched = facts.where(F.col(on).isNotNull()).join(small, on, "inner")
    fact_keys = facts.select(on).where(F.col(on).isNotNull()).distinct()
    unmatched = dim.join(fact_keys, on, "left_anti")
    for c in fact_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    cols = dim.columns + fact_cols
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def point_in_time_join(facts: DataFrame, dim: DataFrame, on: str, fact_day: Column,
                       dim_cols: Sequence[str], from_col: str = "valid_from", to_col: str = "valid_to",
                       max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each fact with the dimension versions valid on its day; no match gives nulls.

    An equi-join on the key with the validity range as a join filter. The versioned
    dimension is broadcast when it is under the row bound, so the facts do not shuffle.
    """
    versions = dim.select(F.col(on).alias("_pit_key"), from_col, to_col, *[c for c in dim_cols if c not in (from_col, to_col)])
    versions = broadcast_if_small(versions, max_broadcast_rows)
    day = fact_day
    cond = (F.col(on) == F.col("_pit_key")) & (F.col(from_col) <= day) & (
        F.col(to_col).isNull() | (day <= F.col(to_col))
    )
    return facts.join(versions, cond, "left").drop("_pit_key")


def version_integrity(df: DataFrame, code_col: str = "code", from_text: str = "valid_from",
                      to_text: str = "valid_to") -> DataFrame:
    """Findings ``(code, issue, valid_from)`` about a version history.

    Issues: ``duplicate_row`` (a distinct row occurring more than once),
    ``same_start`` (a code and start held by several distinct rows), ``inverted``
    (end before start), ``overlap`` and ``gap`` (a start on or before the previous
    period's end, or more than one day after it; periods per distinct start take the
    greatest end). Dates are parsed with the open end kept as 9999-12-31.
    """
    typed = df.withColumns(
        {"_from": parse_day(F.col(from_text), what=from_text), "_to": parse_day(F.col(to_text), what=to_text)}
    )
    rows = typed.groupBy(*df.columns, "_from", "_to").agg(F.count(F.lit(1)).alias("_n"))
    dup = rows.where(F.col("_n") > 1).select(code_col, F.lit("duplicate_row").alias("issue"), F.col(from_text).alias("valid_from"))
    starts = rows.groupBy(code_col, from_text, "_from").agg(
        F.count(F.lit(1)).alias("_variants"), F.max("_to").alias("_end")
    )
    same = starts.where(F.col("_variants") > 1).select(
        code_col, F.lit("same_start").alias("issue"), F.col(from_text).alias("valid_from")
    )
    inverted = rows.where(F.col("_to") < F.col("_from")).select(
        code_col, F.lit("inverted").alias("issue"), F.col(from_text).alias("valid_from")
    )
    w = Window.partitionBy(code_col).orderBy("_from")
    seq = starts.withColumn("_prev_end", F.lag("_end").over(w))
    overlap = seq.where(F.col("_from") <= F.col("_prev_end")).select(
        code_col, F.lit("overlap").alias("issue"), F.col(from_text).alias("valid_from")
    )
    gap = seq.where(F.col("_from") > F.col("_prev_end") + F.expr("INTERVAL 1 DAY")).select(
        code_col, F.lit("gap").alias("issue"), F.col(from_text).alias("valid_from")
    )
    return dup.unionByName(same).unionByName(inverted).unionByName(overlap).unionByName(gap).distinct()
