"""Versioned dimension: latest version, as-of views, joins, integrity and change requests."""

import datetime as dt

import pytest


from scrubline.operators.dimensions import dimension_as_of, dimension_left_join, version_integrity
from scrubline.plans.codes import current_dimension, merge_changes, typed_versions
from scrubline.sources.tables import CODE_UPDATES, CODE_VERSIONS

OPEN = "9999-12-31"
# A made-up version history: first and last day, code, label and English label.
HISTORY = [
    ("1900-01-01", OPEN, "Q01", "pompen", "pumps"),
    ("1900-01-01", "2011-05-31", "Q02", "slangen", "hoses"),
    ("2011-06-01", "2018-09-14", "Q02", "slangen", "tubes"),
    ("2018-09-15", OPEN, "Q02", "slangen en buizen", "tubes and pipes"),
    ("1900-01-01", "2016-02-29", "Q03", "filters", "filters"),
    ("2016-03-01", OPEN, "Q03", "filters", None),
    ("1900-01-01", "2020-12-31", "Q04", "kleppen", "valves"),
    ("2014-04-01", OPEN, "Q05", "meters", "gauges"),
]


def history(spark):
    return spark.createDataFrame(HISTORY, CODE_VERSIONS)


def valid_on(day):
    return {row[2] for row in HISTORY if row[0] <= day <= row[1]}


def test_latest_version_per_code(spark):
    dim = {r.code: r for r in current_dimension(history(spark)).collect()}
    latest = {row[2]: row for row in sorted(HISTORY)}
    assert {code: r.description_en for code, r in dim.items()} == {code: row[4] for code, row in latest.items()}
    assert dim["Q02"].valid_to == dt.datetime(2099, 12, 31) and dim["Q04"].valid_to == dt.datetime(2020, 12, 31)


def test_dimension_left_join_keeps_all_codes(spark):
    dim = current_dimension(history(spark))
    facts = spark.createDataFrame([("Q01", "ward 1"), ("Q01", "ward 2"), ("Q03", "ward 3"), ("Z99", "unknown code")], "code string, hospital_info string")
    out = [(r.code, r.hospital_info) for r in dimension_left_join(dim, facts, "code").collect()]
    assert sorted(out, key=str) == [("Q01", "ward 1"), ("Q01", "ward 2"), ("Q02", None), ("Q03", "ward 3"), ("Q04", None), ("Q05", None)]


def test_as_of_and_bad_dates(spark):
    typed = typed_versions(history(spark), open_end="keep")
    for day in ("2013-01-01", "2016-02-29", "2021-01-01"):
        assert sorted(r.code for r in dimension_as_of(typed, day).collect()) == sorted(valid_on(day))
    bad = spark.createDataFrame([("2024-02-30", OPEN, "Q", "x", "y")], CODE_VERSIONS)
    with pytest.raises(Exception):
        current_dimension(bad).collect()


def test_integrity_findings(spark):
    rows = [
        ("1900-01-01", "2020-12-31", "K", "a", "a"),
        ("1900-01-01", "2020-12-31", "K", "a", "a"),
        ("2021-01-05", OPEN, "K", "b", "b"),
        ("1900-01-01", "2010-01-01", "L", "a", "a"),
        ("2009-06-01", OPEN, "L", "b", "b"),
        ("2009-06-01", OPEN, "L", "b", "c"),
        ("2020-01-01", "2019-01-01", "M", "a", "a"),
    ]
    got = {tuple(r) for r in version_integrity(spark.createDataFrame(rows, CODE_VERSIONS)).collect()}
    assert got == {
        ("K", "duplicate_row", "1900-01-01"),
        ("K", "gap", "2021-01-05"),
        ("L", "same_start", "2009-06-01"),
        ("L", "overlap", "2009-06-01"),
        ("M", "inverted", "2020-01-01"),
    }


def test_change_requests(spark):
    base = spark.createDataFrame(
        [("1900-01-01", OPEN, "A", "a", "A"), ("1900-01-01", "2024-12-31", "B", "b", "B"), ("1900-01-01", OPEN, "C", "c", "C")],
        CODE_VERSIONS,
    )
    ts = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame(
        [
            (1, "A", "a2", "A2", "2025-03-01", "upsert", ts),
            (2, "A", "a2", "A2", "2025-03-01", "upsert", ts),  # the same change sent twice
            (3, "A", "a3", None, "2025-06-01", "upsert", ts),
            (4, "B", None, None, "2025-02-01", "upsert", ts),  # B closed before: new open version
            (5, "C", None, None, "2025-04-01", "retire", ts),
            (6, "C", "c", "C", "1900-01-01", "upsert", ts),  # equal labels: nothing
            (7, "D", "d", "D", "2025-05-05", "upsert", ts),  # a new code
        ],
        CODE_UPDATES,
    )
    got = sorted(
        (r.code, r.valid_from.date().isoformat(), r.valid_to.date().isoformat(), r.description, r.description_en)
        for r in merge_changes(base, changes).collect()
    )
    assert got == [
        ("A", "1900-01-01", "2025-02-28", "a", "A"),
        ("A", "2025-03-01", "2025-05-31", "a2", "A2"),
        ("A", "2025-06-01", "2099-12-31", "a3", None),
        ("B", "1900-01-01", "2024-12-31", "b", "B"),
        ("B", "2025-02-01", "2099-12-31", None, None),
        ("C", "1900-01-01", "2025-03-31", "c", "C"),
        ("D", "2025-05-05", "2099-12-31", "d", "D"),
    ]


@pytest.mark.parametrize(
    "base, changes, merged",
    [
        # Two versions with one start both stay.
        ([("2000-01-01", OPEN, "a"), ("2000-01-01", OPEN, "b")], [("2001-01-01", "x", "retire")],
         [("2000-01-01", "2000-12-31", "a"), ("2000-01-01", "2000-12-31", "b")]),
        # Only if all valid versions have the labels is there nothing to do.
        ([("2000-01-01", OPEN, "a"), ("2005-01-01", OPEN, "b")], [("2010-01-01", "b", "upsert")],
         [("2000-01-01", "2009-12-31", "a"), ("2005-01-01", "2009-12-31", "b"), ("2010-01-01", "2099-12-31", "b")]),
        ([("2000-01-01", OPEN, "a"), ("2005-01-01", OPEN, "a")], [("2010-01-01", "a", "upsert")],
         [("2000-01-01", "2099-12-31", "a"), ("2005-01-01", "2099-12-31", "a")]),
        # A new version ends before the next one starts.
        ([("2000-01-01", "2004-12-31", "a"), ("2010-01-01", OPEN, "b")], [("2006-01-01", "c", "upsert")],
         [("2000-01-01", "2004-12-31", "a"), ("2006-01-01", "2009-12-31", "c"), ("2010-01-01", "2099-12-31", "b")]),
        # A version that starts on the day goes; one that ends before it starts isn't valid.
        ([("2000-01-01", OPEN, "a"), ("2000-01-01", "1999-01-01", "z")], [("2000-01-01", "c", "upsert")],
         [("2000-01-01", "1999-01-01", "z"), ("2000-01-01", "2099-12-31", "c")]),
        ([("2000-01-01", OPEN, "a")], [], [("2000-01-01", "2099-12-31", "a")]),
    ],
)
def test_changes_over_overlapping_versions(spark, base, changes, merged):
    versions = spark.createDataFrame([(*v[:2], "A", v[2], None) for v in base], CODE_VERSIONS)
    updates = [(i, "A", label, None, day, kind, dt.datetime(2025, 1, 1)) for i, (day, label, kind) in enumerate(changes)]
    got = merge_changes(versions, spark.createDataFrame(updates, CODE_UPDATES)).collect()
    assert sorted((str(r.valid_from.date()), str(r.valid_to.date()), r.description) for r in got) == sorted(merged)
