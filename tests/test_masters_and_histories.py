"""Master records, duplicate candidates, change histories and the refined load against plain
statements of their rules."""

import datetime as dt
import hashlib
import hmac
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from scrubline.operators.dimensions import merge_periods
from scrubline.operators import fuzzy
from scrubline.operators.fuzzy import similar_pairs
from scrubline.plans import hospital
from scrubline.sources.tables import table_path

both = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else tuple(value) if isinstance(value, list) else value


def test_similar_pairs_scores_repeated_values_once(spark, monkeypatch):
    # Names made up for this test.
    names, scored, spread = [f"Blue Moon Cafe {c}" for c in "abcdefgh"], [], fuzzy._spread
    monkeypatch.setattr(fuzzy, "_spread", lambda pairs: scored.append(pairs.count()) or spread(pairs))

    def found(rows):
        return sorted(tuple(r)[:3] for r in similar_pairs(spark.createDataFrame(rows, "block string, name string"), "block", "name", 90.0).collect())

    one = found([("b0", n) for n in names])
    assert len(one) == 36
    assert found([(f"b{i}", n) for i in range(5) for n in names]) == sorted((f"b{i}", *pair) for i in range(5) for _, *pair in one)
    assert scored[0] == scored[1]
    # Values that hardly repeat are compared within their blocks only.
    assert found([(f"b{n[-1] < 'e'}", n) for n in names]) == [(f"b{a[-1] < 'e'}", a, b) for a in names[4:] + names[:4] for b in names if b >= a and (a[-1] < "e") == (b[-1] < "e")]
    assert scored[2] < scored[0]


def test_similar_pairs_needs_a_cutoff_that_words_alone_cannot_reach(spark):
    with pytest.raises(ValueError):
        similar_pairs(spark.createDataFrame([], "block string, name string"), "block", "name", 80.0)


@both
def test_hospital_refined_load(spark, data_root, tmp_dir, folder):
    data_dir, key = f"{data_root}/{folder}", b"made-up key"
    versions = defaultdict(set)
    for v in table(data_dir, "code_versions"):
        end = "2099-12-31" if v["valid_to"] == "9999-12-31" else v["valid_to"]
        versions[v["code"]].add((v["valid_from"], end, v["description"], v["description_en"]))
    want, held = {}, Counter()
    for r in {r["record_id"]: r for r in table(data_dir, "hospital_records")}.values():
        code = None if r["code"] is None else r["code"].strip().upper()
        reason = "no_code" if not code else "unknown_code" if code not in versions else "no_event_time" if r["event_ts"] is None else None
        if reason:
            held[reason] += 1
            continue
        day = r["event_ts"].strftime("%Y-%m-%d")
        valid = [v for v in versions[code] if v[0] <= day <= v[1]]
        latest = max((v[0] for v in valid), default=None)
        token = None if r["patient_ref"] is None else hmac.new(key, r["patient_ref"].encode(), hashlib.sha256).hexdigest()
        options = {(v[0], v[2], v[3]) for v in valid if v[0] == latest} or {(None, None, None)}
        want[r["record_id"]] = (code, r["hospital_info"], token, plain(r["quantity"]), int(day[:4]), int(day[5:7])), options
    rows = hospital.hospital_refined_load(spark, data_dir, key, f"{tmp_dir}/refined").collect()
    assert len(rows) == len(want)
    for r in rows:
        expected, options = want[r.record_id]
        assert (r.code, r.hospital_info, r.patient_ref, plain(r.quantity), r.year, r.month) == expected
        assert (r.valid_from and r.valid_from.strftime("%Y-%m-%d"), r.description, r.description_en) in options
    quarantine = spark.read.parquet(f"{tmp_dir}/refined/part=quarantine").collect()
    assert Counter(r.reason for r in quarantine) == held
    assert all(r.patient_ref is None or len(r.patient_ref) == 64 for r in quarantine)


def test_periods_join_only_without_a_missing_day(spark):
    days = [("a", 1, 3), ("a", 4, 6), ("a", 2, 2), ("a", 8, 9), ("a", 20, 10), ("b", 1, 9), ("b", 2, 3), ("b", 5, 12), (None, 1, 1), (None, 2, 2), ("a", 1, 3)]
    rows = [(k, dt.datetime(2024, 1, a), dt.datetime(2024, 1, b)) for k, a, b in days]
    got = merge_periods(spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz"), ["k"]).collect()
    assert {(r.k, r.valid_from.day, r.valid_to.day) for r in got} == {("a", 1, 6), ("a", 8, 9), ("b", 1, 12), (None, 1, 2)}
    assert len(got) == 4


def common_length(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]
