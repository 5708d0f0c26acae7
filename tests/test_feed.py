"""Feed parsing, rejection reasons, upserts and the streaming jobs."""

import datetime as dt
import json

import time
from scrubline.sources.tables import BUSINESS_FEED
from scrubline.streaming import feed as S

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def body(**fields):
    return json.dumps(fields)


# Made-up feed messages for the test, one per rule.
GOOD = body(business_id="x1", name="Cafe", city=" tucson ", stars=4, review_count=12, is_open=1,
            updated_at="2024-02-01T10:00:00Z", attributes={"b": 1, "a": None}, hours={"Monday": "9:0-17:0"})
CASES = [
    (1, GOOD, None),
    (2, None, "empty"),
    (3, "  \n", "empty"),
    (4, '{"business_id": "x2", "na', "not_json"),
    (5, '<html><body>502</body></html>', "not_json"),
    (6, GOOD + " trailing", "not_json"),
    (7, "null", "not_object"),
    (8, json.dumps([json.loads(GOOD)]), "not_object"),
    (9, body(business_id="", updated_at="2024-02-01T10:00:00Z"), "no_business_id"),
    (10, body(business_id=7, updated_at="2024-02-01T10:00:00Z"), "no_business_id"),
    (11, body(business_id="x3", updated_at="2024-02-30T10:00:00Z"), "bad_updated_at"),
    (12, body(business_id="x3", updated_at="2024-02-01 10:00:00"), "bad_updated_at"),
    (13, body(business_id="x4", updated_at="2024-02-01T10:00:00Z", stars="4", review_count=True,
              attributes="text", name=5), None),
]


def _feed(spark, cases):
    rows = [(i, T0 + dt.timedelta(minutes=i), "crawler", b) for i, b, _ in cases]
    return spark.createDataFrame(rows, BUSINESS_FEED)


def _write_parts(folder, spark_df, parts):
    """Append the feed in delivery_id order as ``parts`` successive files."""
    ids = sorted(r.delivery_id for r in spark_df.select("delivery_id").collect())
    step = -(-len(ids) // parts)
    for k in range(parts):
        chunk = ids[k * step:(k + 1) * step]
        if not chunk:
            continue
        part = spark_df.where((spark_df.delivery_id >= chunk[0]) & (spark_df.delivery_id <= chunk[-1]))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _redelivery_feed(spark):
    rows = []
    n = 0
    for copy in range(4):
        for b in range(6):
            n += 1
            when = T0 + dt.timedelta(hours=copy * (10 if b % 2 else 30), minutes=b)
            payload = body(business_id=f"b{b}", city="tampa ", updated_at="2024-02-01T10:00:00Z")
            rows.append((n, when, "partner_feed", payload))
    rows.append((n + 1, T0, "crawler", "not json"))
    rows.sort(key=lambda r: (r[1], r[0]))
    rows = [(i + 1, r[1], r[2], r[3]) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, BUSINESS_FEED)


def test_ingest_stream_equals_batch_across_restarts(spark, tmp_dir):
    feed = _redelivery_feed(spark)
    src = f"{tmp_dir}/feed"
    _write_parts(src, feed, 4)
    mapping = spark.createDataFrame([("Tampa", "Tampa")], "city string, canonical string")
    want = sorted(S.ingest_batch(feed, mapping).collect())
    target, quarantine, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/bad", f"{tmp_dir}/ckpt"
    S.start_ingest(spark, src, mapping, target, quarantine, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart over the same checkpoint must not repeat rows.
    S.start_ingest(spark, src, mapping, target, quarantine, ckpt, max_files_per_trigger=2).awaitTermination()
    got = sorted(S.read_ingested(spark, target).collect())
    assert got == want
    assert spark.read.parquet(quarantine).count() == 1


def test_ingest_stream_resumes_after_new_files(spark, tmp_dir):
    feed = _redelivery_feed(spark)
    src = f"{tmp_dir}/feed"
    n = feed.count()
    first, second = feed.where(feed.delivery_id <= n // 2), feed.where(feed.delivery_id > n // 2)
    _write_parts(src, first, 2)
    mapping = spark.createDataFrame([("Tampa", "Tampa")], "city string, canonical string")
    target, quarantine, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/bad", f"{tmp_dir}/ckpt"
    S.start_ingest(spark, src, mapping, target, quarantine, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_parts(src, second, 2)
    S.start_ingest(spark, src, mapping, target, quarantine, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(S.read_ingested(spark, target).collect()) == sorted(S.ingest_batch(feed, mapping).collect())


def test_latest_state_stream_equals_batch(spark, tmp_dir):
    feed = _redelivery_feed(spark)
    src = f"{tmp_dir}/feed"
    _write_parts(src, feed, 3)
    got = S.feed_latest_state_stream(spark, "unused", state_path=f"{tmp_dir}/state", checkpoint_dir=f"{tmp_dir}/ck",
                                     source=src, max_files_per_trigger=1)
    want = S.latest_state_batch(feed)
    assert sorted(got.collect()) == sorted(want.collect())
