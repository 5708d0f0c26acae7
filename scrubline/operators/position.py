"""Dense 0-based positions in a global order without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned and sorted by the order (Spark samples the range bounds), each
row is tagged with its partition and its index inside the partition, and that tagging is
checkpointed once so every later branch sees the same numbering even after executor
loss. A per-partition count (one row per partition) turns into running offsets, which
are broadcast back: their size is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import checkpoint

_PART = "_pos_part"
_MONO = "_pos_mono"


def dense_position(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    order_cols: Sequence[str],
    wanted: Column | None = None,
    out_col: str = "pos",
) -> DataFrame:
    """Return ``(key, out_col)``: the 0-based position of each row of ``df`` under ``order``.

    ``order`` holds sort expressions over the columns ``order_cols`` and must be a total
    order (end it with a unique column). Only ``key``, the order columns and the
    ``wanted`` flag are shuffled. With ``wanted``, positions are still counted over all
    rows but only flagged rows are returned.
    """
    flag = wanted if wanted is not None else F.lit(True)
    carried = [c for c in dict.fromkeys([key, *order_cols])]
    narrow = df.select(*carried, flag.alias("_pos_wanted"))
    tagged = (
        narrow.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .select(key, "_pos_wanted", _PART, _MONO)
    )
    tagged = checkpoint(tagged)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_pos_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_pos_off"),
    )
    inner_index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.where("_pos_wanted")
        .join(F.broadcast(offsets), _PART)
        .select(key, (F.col("_pos_off") + inner_index).cast("long").alias(out_col))
    )
