"""Sources, sinks and the small row operators."""

import json

import pytest
from pyspark.sql import functions as F

from scrubline.operators.joins import left_join_null_safe
from scrubline.operators.quality import not_null
from scrubline.operators.rows import cast_schema, dedup_keep_first, filter_not_null, head_rows, project_columns, sort_rows
from scrubline.sources.files import scan_jsonl, scan_parquet, sink_parquet, stage_to_parquet

SCHEMA = "id string, name string, n long"


def test_jsonl_round_trip_and_strict_mode(spark, tmp_dir):
    path = f"{tmp_dir}/in.jsonl"
    with open(path, "w") as fh:
        fh.write(json.dumps({"id": "a", "name": "x", "n": 1}) + "\n")
        fh.write(json.dumps({"id": "007", "name": None, "n": 2}) + "\n")
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SCHEMA)
    rows = scan_jsonl(spark, path, schema).orderBy("n").collect()
    assert [r.id for r in rows] == ["a", "007"]
    with open(path, "a") as fh:
        fh.write("{not json\n")
    with pytest.raises(Exception):
        scan_jsonl(spark, path, schema).collect()
    assert scan_jsonl(spark, path, schema, strict=False).count() == 3


def test_parquet_sink_replaces_target(spark, tmp_dir):
    df = spark.createDataFrame([("a", "x", 1)], SCHEMA)
    sink_parquet(df, f"{tmp_dir}/t")
    sink_parquet(df.union(df), f"{tmp_dir}/t")
    assert scan_parquet(spark, f"{tmp_dir}/t").count() == 2


def test_stage_to_parquet_quarantines(spark, tmp_dir):
    path = f"{tmp_dir}/in.csv"
    with open(path, "w") as fh:
        fh.write("id,name,n\na,x,1\nb,,2\nc,z,notanumber\n")
    from pyspark.sql.types import _parse_datatype_string

    staged = stage_to_parquet(spark, path, "csv", _parse_datatype_string(SCHEMA), f"{tmp_dir}/out",
                              {"name_present": not_null("name")}, f"{tmp_dir}/bad")
    assert [r.id for r in staged.collect()] == ["a"]
    bad = {tuple(r.failed_rules) for r in spark.read.parquet(f"{tmp_dir}/bad").collect()}
    assert bad == {("malformed",), ("name_present",)}


def test_row_operators(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 1), ("b", None, 2), (None, "z", 5)], SCHEMA)
    first = {r.id: r.name for r in dedup_keep_first(df, ["id"], ["n"]).collect()}
    assert first == {"a": "y", "b": None, None: "z"}
    assert [r.n for r in sort_rows(df, ["id", "n"], [True, False]).collect()] == [3, 1, 2, 5]
    assert [r.n for r in head_rows(df, [F.col("n").desc()], 2).collect()] == [5, 3]
    assert filter_not_null(df, ["id", "name"]).count() == 2
    out = project_columns(df, drop=["name"], rename={"n": "count"}, derive={"m": F.col("n") * 2})
    assert out.columns == ["id", "count", "m"]
    assert cast_schema(df, {"n": "string"}).schema["n"].dataType.simpleString() == "string"


def test_null_safe_left_join(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, v long")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, v long")
    got = sorted(left_join_null_safe(left, right, ["k"]).collect(), key=lambda r: r.v)
    assert [(r.k, r.v, r.v_right) for r in got] == [("a", 1, 10), (None, 2, 20)]
