"""Exports that arrive as JSON Lines. All lines are made up for these tests."""

import json

import pytest
from scrubline.sources.files import scan_numbered_jsonl

SCHEMA = "n long, code string, extra string"


def write(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    return str(path)


@pytest.mark.parametrize("split", [500, 7_000, 10**8])
def test_numbers_follow_the_file_however_it_is_split(spark, tmp_dir, split):
    lines = [json.dumps({"n": i, "code": f"{i:07}", "extra": {"b": None, "a": ["é" * (i % 40)]}}, ensure_ascii=i % 2 == 0) for i in range(900)]
    path = write(f"{tmp_dir}/a.jsonl", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        rows = scan_numbered_jsonl(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.n, r.code) for r in rows) == [(i, i, f"{i:07}") for i in range(900)]
    assert all(r.extra == json.dumps({"b": None, "a": ["é" * (r.n % 40)]}, separators=(",", ":"), ensure_ascii=False) for r in rows)


@pytest.mark.parametrize("bad", ["", "[]", "null", '{"n":1} {"n":2}', '{"n":1', "<html>"])
def test_a_line_that_is_no_object_fails(spark, tmp_dir, bad):
    path = write(f"{tmp_dir}/b.jsonl", ['{"n":1}', bad, '{"n":3}'])
    with pytest.raises(Exception, match="not one JSON object"):
        scan_numbered_jsonl(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
