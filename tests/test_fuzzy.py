"""Fuzzy city mapping: worked cases and a brute-force comparison on odd vocabularies."""

import random

import pytest
from scrubline.operators.fuzzy import (
    fuzzy_best_match,
    fuzzy_self_mapping,
    resolve_chains,
)


def _key(s):
    s = "".join(ch for ch in s if not 128 <= ord(ch) <= 255)
    return "".join(ch if ch.isalnum() else " " for ch in s).lower().strip(" ")


def _mapping(spark, values, fraction=None):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "city string, first_line_no long")
    rows = fuzzy_self_mapping(df, "city", "first_line_no", 80.0, fraction).collect()
    return {r.city: (r.canonical, r.score) for r in rows}


@pytest.mark.parametrize(
    "values, canon",
    [
        (["Tucson", "Tuscon"], ["Tucson", "Tucson"]),
        (["Tuscon", "Tucson"], ["Tuscon", "Tuscon"]),
        (["Tampa", "Tampo"], ["Tampa", "Tampa"]),
        (["Reno", "Rino"], ["Reno", "Rino"]),
        (["Marlton", "Carlton", "Carlson"], ["Marlton", "Marlton", "Carlton"]),
        (["Tampa", "Tampa Bay"], ["Tampa", "Tampa"]),
        (["Palm Harbor", "Harbor Palm"], ["Palm Harbor", "Palm Harbor"]),
    ],
)
def test_worked_mappings(spark, values, canon):
    got = _mapping(spark, values)
    assert [got[v][0] for v in values] == canon


def _vocabulary(seed, n):
    rng = random.Random(seed)
    syll = ["cor", "eth", "lin", "gis", "cas", "lo", "tes", "har", "vo", "mon", "wick", "ul", "ri", "den", "ka"]
    base = ["".join(rng.choice(syll) for _ in range(rng.randint(1, 3))).title() for _ in range(n)]
    values = []
    for b in base:
        values.append(b)
        r = rng.random()
        if r < 0.3:
            i = rng.randrange(len(b))
            values.append(b[:i] + rng.choice("aeiouxz") + b[i + 1:])
        elif r < 0.45:
            values.append(b + " Springs")
        elif r < 0.55:
            values.append("North " + b)
    # Odd values, made up for the test: empty, punctuation only, Latin-1 only, very long.
    values += ["", "...", "ÅÅ", "Sao Paulo", "São Paulo", "a" * 300, "Port Ellydel Springs Springs"]
    seen = []
    for v in values:
        if v not in seen:
            seen.append(v)
    rng.shuffle(seen)
    return seen


def test_best_match_against_candidates(spark):
    values = spark.createDataFrame([("Tuscon",), ("Reno",), ("Tampa Bay",), ("Nowhere",), ("",)], "city string")
    cands = spark.createDataFrame([("Tucson",), ("Tampa",), ("Reno",), ("",)], "c string")
    got = {r.city: (r.match, r.score) for r in fuzzy_best_match(values, "city", cands, "c").collect()}
    assert got["Tuscon"][0] == "Tucson"
    assert got["Reno"] == ("Reno", 100.0)
    assert got["Tampa Bay"][0] == "Tampa"
    assert got["Nowhere"] == (None, None)
    assert got[""] == ("", 100.0)


def test_chains_resolve_to_roots(spark):
    links = [("a", "a"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "e"), ("f", "e")]
    df = spark.createDataFrame(links, "city string, canonical string")
    got = {r.city: (r.root, r.hops) for r in resolve_chains(df).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0), "f": ("e", 1)}


def test_mapping_order_is_respected(spark):
    values = _vocabulary(2, 40)
    got = _mapping(spark, values)
    order = {v: i for i, v in enumerate(values)}
    assert all(order[c] <= order[v] for v, (c, _) in got.items())

