"""Row-level operators: copy removal, first-per-key, ordering and simple projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.position import dense_position


def data_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns of ``df`` in order, leaving out ``exclude``."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def dedup_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Drop exact copies, comparing every column except ``order_col``.

    From each set of copies the row with the smallest ``order_col`` is kept. Nulls
    compare equal. This is one hash aggregate: copies are combined map-side before the
    shuffle, so a heavily repeated row never lands on one task in bulk.
    """
    keys = data_columns(df, [order_col])
    kept = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return kept.select(*df.columns)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``max_by``/``min_by`` over a struct keeps the whole row and aggregates partially,
    unlike a window that would gather a key's rows in one task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = data_columns(df, list(keys))
    packed = F.struct(*[F.col(c) for c in others]).alias("_row")
    ranked = df.groupBy(*keys).agg(F.min_by(packed, F.struct(*order_cols)).alias("_row"))
    return ranked.select(*keys, "_row.*").select(*df.columns)


def distinct_first_seen(df: DataFrame, value_col: str, order_col: str, rank_col: str | None = None) -> DataFrame:
    """Distinct non-null values of ``value_col`` with the smallest ``order_col`` of each.

    With ``rank_col`` a dense 1-based rank of first appearance is added, computed with
    :func:`dense_position` rather than a single-task global window.
    """
    first = f"first_{order_col}"
    firsts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.min(order_col).alias(first))
    if rank_col:
        pos = dense_position(firsts, value_col, [F.col(first).asc(), F.col(value_col).asc()], [first], out_col="_p")
        firsts = firsts.join(pos, value_col).withColumn(rank_col, (F.col("_p") + 1).cast("long")).drop("_p")
    return firsts


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort on several keys with a direction each; nulls go last either way."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    cols = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(by, ascending)]
    return df.orderBy(*cols)


def head_rows(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def sorted_distinct(df: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """Distinct values of ``col`` (null included) with their 1-based rank in ascending
    code-point order, null last."""
    distinct = (
        df.select(col)
        .distinct()
        .withColumn("_is_null", F.col(col).isNull())
        .withColumn("_key", F.when(F.col(col).isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), F.col(col))))
    )
    pos = dense_position(
        distinct, "_key", [F.col("_is_null").asc(), F.col(col).asc()], ["_is_null", col], out_col="_p"
    )
    return distinct.join(pos, "_key").select(col, (F.col("_p") + 1).cast("long").alias(rank_col))


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: dict[str, str] | None = None, derive: dict[str, Column] | None = None) -> DataFrame:
    """Select, drop, rename and derive columns in one projection."""
    out = df.select(*(keep or df.columns))
    if derive:
        out = out.withColumns(derive)
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def filter_not_null(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows where every column of ``subset`` is present."""
    return df.dropna(subset=list(subset))


def cast_schema(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns by a name-to-type mapping in one projection; nulls stay null."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
