"""JSON text: exactly one value, and compact text that changes nothing but white space."""

from scrubline.functions.json import compact_json_object, is_json_object


def test_one_object_with_nothing_after_it(spark):
    # Deliberately broken texts, made up for the test.
    texts = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a":1},0] junk': False, '{"a":1}] junk': False, '{"a":1} x': False, '{"a":1}{"b":2}': False, "[1]": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", is_json_object("t").alias("ok")).collect()} == texts


def test_numbers_and_strings_stay_as_written(spark):
    cases = {
        '{ "a" : 1.10, "b":\t1e2, "c": 12345678901234567890.123456789 }': '{"a":1.10,"b":1e2,"c":12345678901234567890.123456789}',
        '{"a b": " x  \\" y ", "n": null}': '{"a b":" x  \\" y ","n":null}',
        "not json": "not json",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.out for r in df.select("t", compact_json_object("t").alias("out")).collect()} == cases
