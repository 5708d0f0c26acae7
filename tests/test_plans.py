"""Physical plans: pushdown, pruning, broadcasts, partial aggregates, no Python in hot paths."""

from pyspark.sql import functions as F

from scrubline.operators.dimensions import dimension_left_join
from scrubline.operators.joins import broadcast_if_small
from scrubline.plans import business as B
from scrubline.plans import codes as C
from scrubline.plans import hospital as H


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark, small_dir):
    df = H.hospital_records(spark, small_dir).where(F.col("quantity") > 1).select("record_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,1.0)]" in text
    assert "ReadSchema: struct<record_id:bigint,quantity:double>" in text


def test_dimension_join_does_not_shuffle_facts(spark, small_dir):
    dim = C.current_dimension(C.code_versions(spark, small_dir))
    joined = dimension_left_join(dim, H.hospital_records(spark, small_dir), "code")
    text = plan(joined)
    assert "BroadcastHashJoin" in text
    assert "BroadcastExchange" in text


def test_copy_removal_is_a_partial_aggregate(spark, small_dir):
    text = plan(B.exact_duplicate_removal(spark, small_dir))
    assert text.count("HashAggregate") >= 2


def test_key_repair_runs_without_python(spark, small_dir):
    text = plan(B.key_repair(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_only_scoring_uses_python(spark, small_dir):
    text = plan(B.cleaned_rows(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_broadcast_bound_checks_bytes(spark):
    wide = spark.range(50).select(F.repeat(F.lit("x"), 10_000).alias("s"))
    assert "ResolvedHint" not in broadcast_if_small(wide, max_rows=100, max_bytes=1_000)._jdf.queryExecution().analyzed().toString()
    small = spark.range(50).select(F.lit("x").alias("s"))
    hinted = broadcast_if_small(small, max_rows=100, max_bytes=1_000_000)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_scale_settings_size_partitions():
    from scrubline.session import scale_settings

    big = scale_settings(100 * 2**40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    small = scale_settings(10 * 2**20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cascade_does_not_repeat_its_early_steps(spark, small_dir):
    # The rows are read from what the copy removals wrote, not computed from the export again.
    assert not any("business_records" in path for path in B.business_cleaning_cascade(spark, small_dir).inputFiles())
