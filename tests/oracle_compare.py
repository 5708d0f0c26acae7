"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "business_records", "business_feed", "code_versions", "code_updates", "hospital_records",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    """Rows as UTC-normalised tuples (Spark timestamps are collected through Arrow-free
    conversion in the session time zone, which tests pin to UTC)."""
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    want = Counter(tuple(_norm(x) for x in r) for r in rows)
    got = Counter(spark_rows(df))
    if want == got:
        return True, f"{sum(got.values())} rows equal"
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; missing {missing}; extra {extra}"
