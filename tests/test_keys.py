"""Copy removal, id fills and surrogate ids on a hand-built table."""

from pyspark.sql import functions as F

from helpers import business_rows
from scrubline.operators import keys as K
from scrubline.plans import business as B

# seq, business_id, name, city, address, stars; expected id after key repair
CASES = [
    (0, "b9", "Cafe", "Reno", "1 Main", 4.0, "b9"),
    (1, "b9", "Cafe", "Reno", "1 Main", 4.0, None),
    (2, None, "Cafe", "Reno", "1 Main", 4.0, "b9"),
    (3, "b1", "Cafe", "Reno", "1 Main", 3.0, "b1"),
    (4, None, "Cafe", "reno", "1 Main", 4.0, "Unknown_3"),
    (5, None, "Deli", "Reno", None, 2.0, "b2"),
    (6, "b2", "Deli", "Reno", None, 5.0, "b2"),
    (7, None, "Gym", "Tampa", "9 Oak", 1.0, "Unknown_6"),
]


def _table(spark):
    return business_rows(
        spark,
        [dict(line_no=s, business_id=i, name=n, city=c, address=a, stars=st) for s, i, n, c, a, st, _ in CASES],
    )


def test_key_repair_cases(spark):
    got = {r.line_no: r.business_id for r in B.repair_keys(_table(spark)).collect()}
    want = {s: e for s, *_, e in CASES if e is not None}
    assert got == want


def test_backfill_keeps_rows_and_present_ids(spark):
    df = _table(spark)
    filled = B.fill_natural_key(df)
    assert filled.count() == df.count()
    before = {r.line_no: r.business_id for r in df.collect()}
    after = {r.line_no: r.business_id for r in filled.collect()}
    assert all(after[k] == v for k, v in before.items() if v is not None)
    assert after[5] == "b2"


def test_cascade_drops_filled_copy(spark):
    df = _table(spark)
    first = B.remove_copies(df)
    second = B.remove_copies(K.backfill_by_record(first, "business_id", "line_no"))
    assert sorted(r.line_no for r in second.collect()) == [0, 3, 4, 5, 6, 7]


def test_duplicates_ignoring_id(spark):
    kept = B.remove_copies(_table(spark))
    flagged = K.duplicates_ignoring_key(kept, ["business_id", "line_no"])
    assert sorted((r.line_no, r.group_size) for r in flagged.collect()) == [(0, 2), (2, 2)]


def test_surrogates_are_dense_positions(spark):
    rows = [dict(line_no=n * 7 + 3, business_id=None if n % 3 else f"id{n}", name=f"n{n % 5}") for n in range(500)]
    df = business_rows(spark, rows).repartition(13)
    out = K.surrogate_key(df, "business_id", "line_no", [F.col("line_no").asc()], ["line_no"])
    got = {r.line_no: r.business_id for r in out.collect()}
    for pos, r in enumerate(sorted(rows, key=lambda r: r["line_no"])):
        assert got[r["line_no"]] == (r["business_id"] or f"Unknown_{pos}")


def test_surrogates_in_name_order(spark):
    rows = [dict(line_no=i, name=n) for i, n in enumerate(["b", None, "a", "b", None, "a"])]
    df = business_rows(spark, rows)
    out = B.add_surrogates(df, by_name=True)
    got = {r.line_no: r.business_id for r in out.collect()}
    assert got == {2: "Unknown_0", 5: "Unknown_1", 0: "Unknown_2", 3: "Unknown_3", 1: "Unknown_4", 4: "Unknown_5"}


def test_result_independent_of_partitioning(spark):
    df = _table(spark)
    a = sorted(B.repair_keys(df).collect())
    b = sorted(B.repair_keys(df.repartition(5, "name")).collect())
    assert a == b


def test_primary_key_enforcement(spark):
    summary, kept, conflicts = K.enforce_primary_key(B.repair_keys(_table(spark)), "business_id", "line_no")
    rows = {r.business_id: (r.kept_line_no, r.rows, r.variants, r.conflict) for r in summary.collect()}
    assert rows["b9"] == (0, 2, 1, False)
    assert rows["b2"] == (5, 2, 2, True)
    assert kept.count() == len(rows)
    assert sorted(r.line_no for r in conflicts.collect()) == [5, 6]
