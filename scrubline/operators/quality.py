"""Rule-based quality checks that separate passing from failing rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(col: str) -> Column:
    return F.col(col).isNotNull()


def quality_checks(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Evaluate named boolean rules on every row.

    A rule that evaluates to null counts as failed. Returns ``(passed, failed, report)``:
    rows keeping every rule (unchanged); rows breaking at least one, with the array
    ``failed_rules`` of rule names; and ``(rule, failed, passed)`` counts from a single
    aggregate.
    """
    names = list(rules)
    flags = {f"_ok_{i}": F.coalesce(rules[n], F.lit(False)) for i, n in enumerate(names)}
    checked = df.withColumns(flags)
    all_ok = F.lit(True)
    for k in flags:
        all_ok = all_ok & F.col(k)
    broken = F.filter(
        F.array(*[F.when(~F.col(f"_ok_{i}"), F.lit(n)) for i, n in enumerate(names)]),
        lambda x: x.isNotNull(),
    )
    passed = checked.where(all_ok).select(*df.columns)
    failed = checked.where(~all_ok).select(*df.columns, broken.alias("failed_rules"))
    counts = checked.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~F.col(f"_ok_{i}")).alias(f"_f{i}") for i in range(len(names))],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_f{i}").alias("failed")) for i, n in enumerate(names)])
    )
    report = counts.select("_rows", stacked.alias("_r")).select(
        "_r.rule",
        F.col("_r.failed").cast("long").alias("failed"),
        (F.col("_rows") - F.col("_r.failed")).cast("long").alias("passed"),
    )
    return passed, failed, report
