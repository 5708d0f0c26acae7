"""Key repair: fill missing ids from matching rows, surrogate ids, key audits.

Matching is null-safe throughout: a null name matches a null name. Fills are planned
as "small side looks up a reduced side": donors are reduced to one row per match key
with a partial aggregate, only the rows that lack an id are joined to them, and rows
that already have an id never move through that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.position import dense_position
from scrubline.operators.rows import data_columns


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's keys are dropped.

    Spark plans ``<=>`` as an ordinary hash/sort-merge equi-join key.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def first_donor_per_key(df: DataFrame, id_col: str, keys: Sequence[str], order_col: str,
                        donor_col: str = "_donor_id") -> DataFrame:
    """One row per distinct ``keys`` among rows with an id: the id of the row with the
    smallest ``order_col``. Nulls in ``keys`` form their own group."""
    return (
        df.where(F.col(id_col).isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(id_col, order_col).alias(donor_col), F.min(order_col).alias(f"_donor_{order_col}"))
    )


def backfill_by_keys(df: DataFrame, id_col: str, keys: Sequence[str], order_col: str, match_nulls: bool = True) -> DataFrame:
    """Fill a missing ``id_col`` from the first row (by ``order_col``) with an id and
    equal ``keys``. The donor may come later than the row it fills. Row count and
    present ids are unchanged. Without ``match_nulls`` a row with a null key stays unfilled."""
    donors = first_donor_per_key(df, id_col, keys, order_col).drop(f"_donor_{order_col}")
    have = df.where(F.col(id_col).isNotNull())
    need = df.where(F.col(id_col).isNull())
    if match_nulls:
        filled = null_safe_join(need, donors, keys, "left")
    else:
        filled = need.join(donors, list(keys), "left")
    filled = filled.withColumn(id_col, F.col("_donor_id")).drop("_donor_id")
    return have.unionByName(filled.select(*df.columns))


def backfill_by_natural_key(df: DataFrame, id_col: str = "business_id",
                            keys: Sequence[str] = ("name", "city", "address"),
                            order_col: str = "line_no", match_nulls: bool = True) -> DataFrame:
    """Fill missing ids from the first row with the same name, city and address."""
    return backfill_by_keys(df, id_col, list(keys), order_col, match_nulls)


def backfill_by_record(df: DataFrame, id_col: str = "business_id", order_col: str = "line_no") -> DataFrame:
    """Fill missing ids from the first row that agrees on every other data column."""
    return backfill_by_keys(df, id_col, data_columns(df, [id_col, order_col]), order_col)


def surrogate_key(df: DataFrame, id_col: str, key_col: str, order: Sequence[Column],
                  order_cols: Sequence[str], prefix: str = "Unknown_") -> DataFrame:
    """Give rows without ``id_col`` the id ``prefix`` + their 0-based position among
    all rows of ``df`` under ``order``. ``key_col`` must be unique."""
    positions = dense_position(df, key_col, order, order_cols, wanted=F.col(id_col).isNull(), out_col="_sur_pos")
    have = df.where(F.col(id_col).isNotNull())
    need = df.where(F.col(id_col).isNull()).join(positions, key_col, "left")
    need = need.withColumn(id_col, F.concat(F.lit(prefix), F.col("_sur_pos").cast("string"))).drop("_sur_pos")
    return have.unionByName(need.select(*df.columns))


def duplicates_ignoring_key(df: DataFrame, ignore: Sequence[str], size_col: str = "group_size") -> DataFrame:
    """All rows of groups that agree on every column except ``ignore``, with the group size.

    Group sizes come from a partial aggregate joined back, so a very large group is
    counted map-side instead of being gathered into one window task.
    """
    others = data_columns(df, ignore)
    sizes = df.groupBy(*others).agg(F.count(F.lit(1)).alias(size_col)).where(F.col(size_col) >= 2)
    return null_safe_join(df, sizes, others, "inner")


def natural_key_conflicts(df: DataFrame, id_col: str = "business_id",
                          keys: Sequence[str] = ("name", "city", "address")) -> DataFrame:
    """Groups of ``keys`` (null as its own value) holding two or more distinct ids."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count_distinct(id_col).alias("n_ids"),
            F.array_sort(F.collect_set(id_col)).alias("business_ids"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("n_ids") >= 2)
        .select(*keys, "n_ids", "business_ids", "lines")
    )


def enforce_primary_key(df: DataFrame, id_col: str, order_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Make ``id_col`` a key.

    Returns ``(summary, kept, conflicts)``: one summary row per id with the kept
    ``order_col``, the number of rows and of distinct row variants (all columns but
    ``order_col``) and a conflict flag; the kept rows (smallest ``order_col`` per id);
    and every row of a conflicting id.
    """
    others = data_columns(df, [order_col])
    variants = df.groupBy(*others).agg(F.count(F.lit(1)).alias("_n"))
    summary = variants.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("rows")
    )
    firsts = df.groupBy(id_col).agg(F.min(order_col).alias(f"kept_{order_col}"))
    summary = (
        summary.join(firsts, id_col)
        .withColumn("conflict", F.col("variants") >= 2)
        .select(id_col, f"kept_{order_col}", "rows", "variants", "conflict")
    )
    kept = df.join(firsts.withColumnRenamed(f"kept_{order_col}", order_col), [id_col, order_col], "left_semi")
    conflicts = df.join(summary.where("conflict").select(id_col), id_col, "left_semi")
    return summary, kept, conflicts
