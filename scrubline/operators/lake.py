"""Physical layouts: date-partitioned and Z-order-clustered Parquet with Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import utc_day
from scrubline.operators.position import dense_position
from scrubline.session import checkpoint

# Masks for spreading the bits of a 31-bit value to the even bit positions of a long.
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]
# Ranks that a column is spread over before its bits are interleaved.
RANKS = 1 << 20


def _spread_bits(x: Column) -> Column:
    for shift, mask in _SPREAD_STEPS:
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def z_order_key(a: Column, b: Column) -> Column:
    """Interleave the bits of two non-negative 31-bit longs (Morton order)."""
    return _spread_bits(a).bitwiseOR(F.shiftleft(_spread_bits(b), 1))


def value_rank(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """Add the rank of each value of ``col`` among all distinct values, spread over 0 to 2**20 - 1.

    The distinct values are ranked by a distributed sort and joined back. Null ranks first.
    """
    values = checkpoint(df.select(F.coalesce(col, F.lit("")).alias("_value")).distinct())
    step = F.lit((RANKS - 1) / max(1, values.count() - 1))
    ranks = dense_position(values, "_value", [F.col("_value").asc()], ["_value"], out_col="_rank")
    ranks = ranks.select("_value", F.floor(F.col("_rank") * step).alias(out_col))
    return df.join(ranks, F.coalesce(col, F.lit("")) == F.col("_value"), "left").drop("_value")


def time_share(df: DataFrame, col: str) -> Column:
    """Where an instant lies between the earliest and latest of ``df``, as 0 to 2**20 - 1.

    The first and last thousandth of the instants don't count for the range, so a few wrong
    dates can't push all others together; they get its ends, as null gets 0.
    """
    at = F.unix_micros(col).cast("double")
    low, high = df.agg(F.percentile_approx(at, [0.001, 0.999], 10_000)).first()[0] or (0.0, 1.0)
    share = (at - low) / max(1.0, high - low)
    return F.coalesce(F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (RANKS - 1)), F.lit(0)).cast("long")


def clustered_write(df: DataFrame, path: str, text_col: str, time_col: str,
                    bloom_columns: Sequence[str] = (), files: int | None = None,
                    mode: str = "overwrite") -> None:
    """Write ``df`` ordered along a Z-order of a text and a time column.

    Both are first brought to ranks of equal width, so neither outweighs the other. Rows are
    range-partitioned on the Z-value, so each output file covers a compact box of (text, time),
    and sorted inside each file so row-group statistics are tight. Rows with equal keys may go
    to several files. Parquet Bloom filters are written for ``bloom_columns``.
    """
    z = z_order_key(F.col("_text_rank"), time_share(df, time_col))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = value_rank(df, text_col, "_text_rank").withColumns({"_z": z, "_any": F.xxhash64(*df.columns)})
    order = ["_z", text_col, time_col, "_any"]
    writer = ranked.repartitionByRange(n, *order).sortWithinPartitions(*order).select(*df.columns).write.mode(mode)
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def year_month(ts: Column) -> tuple[Column, Column]:
    """UTC calendar year and month of an instant, as ints (null for a null instant)."""
    day = utc_day(ts)
    return F.year(day).cast("int"), F.month(day).cast("int")


def partitioned_write(df: DataFrame, path: str, time_col: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by the UTC ``year`` and ``month`` of ``time_col``.

    Rows with a null time land in the null partition, written by as many tasks as any month of
    that size. Returns the written data set read
    back with its ``year`` and ``month`` columns.
    """
    year, month = year_month(F.col(time_col))
    # Range-partitioning on (year, month, time) first gives each task a contiguous slice of
    # a few months, so it writes a few large files instead of one small file per month it
    # happens to hold; a busy month is split across several tasks by the time column, and rows
    # without a time by a hash.
    laid_out = (
        df.withColumns({"year": year, "month": month, "_any": F.xxhash64(*df.columns)})
        .repartitionByRange("year", "month", time_col, "_any")
        .sortWithinPartitions("year", "month", time_col)
        .drop("_any")
    )
    laid_out.write.mode(mode).partitionBy("year", "month").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_month(spark, path: str, year: int, month: int) -> DataFrame:
    """Rows of one month from a year/month-partitioned data set; only that partition is read."""
    data = spark.read.parquet(path)
    return data.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
