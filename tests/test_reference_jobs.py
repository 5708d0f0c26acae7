"""Jobs without reference SQL compared with plain-Python statements of their rules."""

import math

import pyarrow.parquet as pq
import pytest
from scrubline.plans import business as B


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _key(row, columns):
    out = []
    for c in columns:
        v = row[c]
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_mapping_error_bounds(spark, data_root, folder):
    """The approximate mapping stays within the allowed error of the exact one: at least
    95% of remapped cities keep their canonical, at most 1% of fixed points move."""
    data_dir = f"{data_root}/{folder}"
    exact = {r.city: r.canonical for r in B.city_fuzzy_mapping(spark, data_dir).collect()}
    approx = {r.city: (r.canonical, r.score) for r in B.approx_city_mapping(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    moved = [c for c in exact if exact[c] != c]
    fixed = [c for c in exact if exact[c] == c]
    same = sum(1 for c in moved if approx[c][0] == exact[c])
    assert not moved or same / len(moved) >= 0.95
    assert sum(1 for c in fixed if approx[c][0] != c) <= 0.01 * len(fixed)
    for c, (canon, score) in approx.items():
        if canon != c:
            assert score >= 80


STAGED = ["delivery_id", "received_at", "source", "business_id", "name", "address", "city", "state", "postal_code",
          "stars", "review_count", "is_open", "categories", "attributes", "hours", "updated_at"]


def _naive(rows):
    for r in rows:
        for c in ("received_at", "updated_at"):
            if r.get(c) is not None:
                r[c] = r[c].replace(tzinfo=None)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mapping_chains_follow_links(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    links = {r.city: r.canonical for r in B.city_fuzzy_mapping(spark, data_dir).collect()}

    def follow(c):
        hops = 0
        while links[c] != c:
            c, hops = links[c], hops + 1
        return c, hops

    got = {r.city: (r.root, r.hops) for r in B.city_mapping_chains(spark, data_dir).collect()}
    assert got == {c: follow(c) for c in links}
