"""Join helpers: null-safe equi-joins, size-checked broadcasts and joins of wide rows with few keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Default bounds under which a lookup side is broadcast: rows, and estimated bytes.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024
# Bits that a key filter has for each key; one in 16 rows without a match passes it.
FILTER_BITS = 16


def _size_estimate(df: DataFrame) -> Column:
    """Bytes of one row: text and binary by their length, nested values by the length of
    their JSON text, other values as 8 bytes."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.length(c), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.length(F.to_json(c)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows and about
    ``max_bytes`` bytes.

    Both bounds are measured on the data (one aggregate over at most ``max_rows + 1``
    rows), so a side that grows with the data is never shipped whole to every executor;
    above either bound the join stays a shuffle join. Pass frames that are cheap to
    evaluate (read back, checkpointed or small by construction).
    """
    if not df.columns:
        return df
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_size_estimate(df)).alias("b")).first()
    if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def left_join_null_safe(left: DataFrame, right: DataFrame, on: list[str], suffix: str = "_right") -> DataFrame:
    """Multi-key left join where null keys match; clashing non-key names get ``suffix``."""
    clash = set(left.columns) & (set(right.columns) - set(on))
    r = right.select(
        *[F.col(c).alias(f"_rk_{c}") if c in on else F.col(c).alias(c + suffix if c in clash else c) for c in right.columns]
    )
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in on]
    return left.join(r, cond, "left").drop(*[f"_rk_{k}" for k in on])


def mark_possible_matches(rows: DataFrame, few: DataFrame, key: str, few_key: str, mark: str) -> DataFrame:
    """Add the column ``mark``, which is false only where no row of ``few`` has the ``key``.

    Some rows without a match are marked true as well, so a join must follow. The keys are sent
    to the rows as bitmaps of two bytes a key, and ``rows`` are not shuffled, however large both
    sides are. ``few`` is read twice; pass a frame that is cheap to evaluate.
    """
    bits = FILTER_BITS * max(few.count(), 1)
    place = F.pmod(F.xxhash64(few_key), F.lit(bits))
    maps = few.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    place = F.pmod(F.xxhash64(F.col(key).cast(few.schema[few_key].dataType)), F.lit(bits))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_bucket", "left")
    return held.withColumn(mark, F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("_bucket", "_bits")


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of wide ``rows`` with a table that matches few of them.

    Rows that surely have no match go before the join, so a shuffle moves little more than the
    matching ones. ``few`` should be cheap to evaluate.
    """
    return mark_possible_matches(rows, few, key, key, "_possible").where("_possible").drop("_possible").join(few, key)
