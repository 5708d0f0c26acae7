"""Keyed tokens, encryption, partition pruning and clustered layout."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from scrubline.functions.crypto import decrypt_text, encrypt_text, hmac_sha256_hex
from scrubline.operators.lake import clustered_write, partitioned_write, read_month, z_order_key
from scrubline.plans import hospital as H


def test_hmac_matches_python(spark):
    # Made-up patient references for the test.
    refs = ["P0000000001", "P9999999999", "", None, "é" * 40]
    for key in [b"check-key-0", b"k" * 100]:
        df = spark.createDataFrame([(r,) for r in refs], "r string")
        got = [row[0] for row in df.select(hmac_sha256_hex("r", key)).collect()]
        want = [None if r is None else hmac.new(key, r.encode(), hashlib.sha256).hexdigest() for r in refs]
        assert got == want


def test_encryption_round_trip(spark):
    key = H.encryption_key(b"caller key material")
    df = spark.createDataFrame([("P0000000001",), (None,), ("P0000000001",)], "r string")
    enc = df.select(encrypt_text("r", key).alias("e"))
    rows = enc.select("e", decrypt_text("e", key).alias("d")).collect()
    assert [r.d for r in rows] == ["P0000000001", None, "P0000000001"]
    assert rows[0].e != "P0000000001"


def test_tokenization_query(spark, small_dir):
    out = H.patient_ref_tokenization(spark, small_dir, key=b"made-up key")
    raw = {r.patient_ref for r in H.hospital_records(spark, small_dir).collect()} - {None}
    tokens = {r.patient_ref for r in out.collect()} - {None}
    assert all(len(t) == 64 for t in tokens)
    assert not raw & tokens


def test_month_read_prunes_partitions(spark, small_dir, tmp_dir):
    facts = H.hospital_records(spark, small_dir)
    written = partitioned_write(facts, f"{tmp_dir}/by_month", "event_ts")
    assert written.count() == facts.count()
    month = read_month(spark, f"{tmp_dir}/by_month", 2023, 3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert month.count() == facts.where(F.year("event_ts") == 2023).where(F.month("event_ts") == 3).count()


def test_z_order_interleaves(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3), (2**31 - 1, 0)], "a long, b long")
    got = [r[0] for r in df.select(z_order_key(F.col("a"), F.col("b"))).collect()]
    assert got[:4] == [0, 1, 2, 15]
    assert got[4] > 0


def test_plans_do_not_show_the_key(spark, small_dir):
    key = b"made-up key of these tests"
    shown = [key.decode(), key.hex().upper(), H.encryption_key(key).hex().upper(), bytes(b ^ 0x36 for b in key).hex().upper()]
    for query in (H.patient_ref_tokenization, H.patient_ref_encryption):
        plan = query(spark, small_dir, key=key)._jdf.queryExecution().toString().upper().replace(" ", "")
        assert not [x for x in shown if x.upper().replace(" ", "") in plan]
        with pytest.raises(ValueError):
            query(spark, small_dir)


def test_a_code_with_a_line_feed_is_malformed(spark):
    df = spark.createDataFrame([("A01AA",), ("A01AA\n",), ("A01AA07",)], "code string")
    assert [r[0] for r in df.select(F.col("code").rlike(H.CODE_PATTERN)).collect()] == [True, False, True]


def test_clustered_files_cover_compact_boxes(spark, tmp_dir):
    # Codes with a common beginning: only the whole code tells them apart. One time is wrong.
    codes = [f"Q01AB{i:02}" for i in range(64)]
    rows = [(i, codes[i * 37 % 64], dt.datetime(2020, 1, 1) + dt.timedelta(hours=i * 101 % 8192)) for i in range(8192)]
    rows += [(-1, codes[0], dt.datetime(1900, 1, 1)), (-2, None, None)]
    df = spark.createDataFrame(rows, "n long, code string, at timestamp")
    clustered_write(df, f"{tmp_dir}/z", "code", "at", files=16)
    back = spark.read.parquet(f"{tmp_dir}/z")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    boxes = back.where("n >= 0").groupBy(F.input_file_name()).agg(
        F.min("code"), F.max("code"), F.min(F.unix_timestamp("at")), F.max(F.unix_timestamp("at"))).collect()
    assert len(boxes) >= 15
    # Of the whole plane of codes and times, all boxes together cover little more than once.
    area = sum((codes.index(b[2]) - codes.index(b[1]) + 1) / 64 * (b[4] - b[3]) / (8192 * 3600) for b in boxes)
    assert area < 2.5


def test_rows_without_a_time_are_written_by_several_tasks(spark, tmp_dir):
    df = spark.range(40_000).selectExpr("id", "cast(null as timestamp) at").repartition(8)
    # So few rows would otherwise be put together for one task.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        back = partitioned_write(df, f"{tmp_dir}/m", "at")
    finally:
        spark.conf.set(merging, before)
    assert back.count() == 40_000 and len(back.inputFiles()) == 8
