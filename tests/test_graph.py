"""Connected components against a union-find reference."""

import random

from pyspark.sql import functions as F

from scrubline.operators.graph import components_by_key, connected_components


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key_index in (1, 2):
        first = {}
        for r in rows:
            k = r[key_index]
            if k is None:
                continue
            if k in first:
                a, b = find(first[k]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r[0]
    comp = {r[0]: find(r[0]) for r in rows}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (comp[n], size[comp[n]]) for n in comp}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    rows = []
    for n in range(400):
        a = rng.choice([None] + [f"id{i}" for i in range(120)])
        b = rng.choice([None, None] + [f"place{i}" for i in range(150)])
        rows.append((n * 3 + 1, a, b))
    df = spark.createDataFrame(rows, "line_no long, a string, b string")
    links = [
        ("a", F.struct(F.col("a")), F.col("a").isNotNull()),
        ("b", F.struct(F.col("b")), F.col("b").isNotNull()),
    ]
    got = {r.line_no: (r.component, r.component_size) for r in components_by_key(df, "line_no", links).collect()}
    assert got == union_find(rows)


def test_a_long_chain_ends_in_one_component(spark):
    order = list(range(700))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 900), (901, None)], "left long, right long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in order} | {900: 900}
