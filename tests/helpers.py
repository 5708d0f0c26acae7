"""Builders for small business tables used across tests."""

from scrubline.sources.tables import BUSINESS_RECORDS

COLUMNS = [f.name for f in BUSINESS_RECORDS.fields]


def business_rows(spark, rows):
    """Rows given as dicts; missing columns are null."""
    full = [tuple(r.get(c) for c in COLUMNS) for r in rows]
    return spark.createDataFrame(full, BUSINESS_RECORDS)
