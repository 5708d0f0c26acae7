"""Versioned drug-code dimension jobs.

``data_dir`` holds ``code_versions.parquet``, ``code_updates.parquet`` and
``hospital_records.parquet``. Validity dates become midnight ``timestamp_ntz`` values;
the delivered open end 9999-12-31 is capped to 2099-12-31 unless a job says otherwise.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import CAPPED_END_TEXT, parse_day
from scrubline.functions.text import collapse_whitespace, strip_whitespace
from scrubline.operators.dimensions import (
    OPEN_END_CAP,
    OPEN_END_NULL,
    dimension_as_of,
    dimension_left_join,
    latest_per_key,
    merge_periods,
    type_versions,
    version_integrity,
)
from scrubline.plans import sqlbits as _sql
from scrubline.session import fresh_path
from scrubline.sources.files import write_and_read_back
from scrubline.sources.tables import code_updates, code_versions, hospital_records

DIMENSION_COLUMNS = ["valid_from", "valid_to", "code", "description", "description_en"]
LABELS = ["description", "description_en"]
DEFAULT_AS_OF_DAY = "2024-06-30"


def typed_versions(versions: DataFrame, open_end: str = OPEN_END_CAP) -> DataFrame:
    return type_versions(versions, "valid_from", "valid_to", open_end).select(*DIMENSION_COLUMNS)


def current_dimension(versions: DataFrame, open_end: str = OPEN_END_CAP) -> DataFrame:
    """Latest version per code (greatest valid_from, whatever its end or labels)."""
    typed = typed_versions(versions, open_end)
    return latest_per_key(typed, ["code"], "valid_from", tiebreak=[F.col(c) for c in ["valid_to", *LABELS]])


def code_versions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version row with parsed dates and the open end capped."""
    return typed_versions(code_versions(spark, data_dir))


def current_code_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The latest version per code, written as Parquet (replacing ``target``) and read back."""
    dim = current_dimension(code_versions(spark, data_dir))
    return write_and_read_back(dim, target or fresh_path(spark, "current_code_dimension"))


def current_code_dimension_null_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version per code with an open end given as null."""
    return current_dimension(code_versions(spark, data_dir), OPEN_END_NULL)


def code_dimension_as_of(spark: SparkSession, data_dir: str, day: str = DEFAULT_AS_OF_DAY) -> DataFrame:
    """Distinct versions valid on ``day``, both ends inclusive."""
    return dimension_as_of(code_versions_typed(spark, data_dir).distinct(), day)


def code_version_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, tied starts, inverted periods, overlaps and gaps per code."""
    return version_integrity(code_versions(spark, data_dir), "code", "valid_from", "valid_to")


def code_fact_enrichment(spark: SparkSession, data_dir: str, target: str | None = None,
                         dimension_target: str | None = None) -> DataFrame:
    """Every current code with its hospital records (one null row for unused codes),
    written as Parquet; returns the written rows."""
    dim = current_code_dimension(spark, data_dir, dimension_target)
    joined = dimension_left_join(dim, hospital_records(spark, data_dir), "code")
    return write_and_read_back(joined, target or fresh_path(spark, "code_fact_enrichment"))


def code_history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real label changes of each code: one row per unbroken period with the same labels.

    Labels that differ only in white space are equal. Versions with equal labels that overlap
    or follow each other without a missing day become one period; a label that returns after a
    break starts a new one. Versions that end before they start cover no day.
    """
    typed = code_versions_typed(spark, data_dir)
    tidy = typed.withColumns({c: collapse_whitespace(strip_whitespace(c)) for c in LABELS})
    return merge_periods(tidy, ["code", *LABELS], "valid_from", "valid_to").select(*DIMENSION_COLUMNS)


# --------------------------------------------------------------------------- change requests

_MERGE_SCHEMA = (
    "code string, valid_from timestamp_ntz, valid_to timestamp_ntz, description string, description_en string"
)
_OPEN_END = pd.Timestamp(CAPPED_END_TEXT)
_DAY = pd.Timedelta(days=1)


def _same(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b


def _apply_changes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one code's changes over its versions in (effective_from, change_id) order."""
    columns = ["valid_from", "valid_to", *LABELS]
    versions = pdf.loc[pdf["_src"] == "base", columns].to_dict("records")
    changes = pdf[pdf["_src"] == "change"].sort_values(["effective_from", "change_id"])
    for change in changes.to_dict("records"):
        day = change["effective_from"]
        valid = [v for v in versions if v["valid_from"] <= day <= v["valid_to"]]
        upsert = change["change_kind"] == "upsert"
        if upsert and valid and all(_same(v[c], change[c]) for v in valid for c in LABELS):
            continue
        later = min((v["valid_from"] for v in versions if v["valid_from"] > day), default=None)
        end = max((v["valid_to"] for v in valid), default=_OPEN_END)
        versions = [v for v in versions if v["valid_from"] != day or v["valid_to"] < day]
        for v in valid:
            v["valid_to"] = day - _DAY
        if upsert:
            end = end if later is None else min(end, later - _DAY)
            versions.append({"valid_from": day, "valid_to": end, **{c: change[c] for c in LABELS}})
    out = pd.DataFrame(versions, columns=columns)
    out.insert(0, "code", pdf["code"].iloc[0])
    return out


def merge_changes(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply change requests to a versioned table as dated versions.

    Per code, changes run in (effective_from, change_id) order. An upsert does nothing if all
    versions valid on its day have its labels. Otherwise they end the day before, and a new
    version runs from its day to their latest end, or to the open end if there was none, but
    never into the code's next version. A retire only ends versions. A version that would end
    before it starts goes. A change repeated with a later change_id is applied once. Only codes
    with changes are replayed, each in a group of its own versions and changes; the others pass
    through as they are. Returns each resulting version once.
    """
    typed = typed_versions(versions).distinct()
    firsts = updates.groupBy("code", *LABELS, "effective_from", "change_kind").agg(F.min("change_id").alias("change_id"))
    changed = firsts.select("code").distinct()
    base = typed.join(changed, "code", "left_semi").select(
        "code", F.lit("base").alias("_src"), "valid_from", "valid_to", *LABELS,
        F.lit(None).cast("timestamp_ntz").alias("effective_from"),
        F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("string").alias("change_kind"),
    )
    changes = firsts.select(
        "code", F.lit("change").alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        *LABELS, parse_day(F.col("effective_from"), what="effective_from").alias("effective_from"),
        "change_id", "change_kind",
    )
    replayed = base.unionByName(changes).groupBy("code").applyInPandas(_apply_changes, _MERGE_SCHEMA).distinct()
    return typed.join(changed, "code", "left_anti").unionByName(replayed).select("code", "valid_from", "valid_to", *LABELS)


def code_dimension_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Change requests applied to the code table; the merged versions are written as
    Parquet (replacing ``target``) and returned as read back."""
    merged = merge_changes(code_versions(spark, data_dir), code_updates(spark, data_dir))
    return write_and_read_back(merged, target or fresh_path(spark, "code_dimension_merge"))



# --------------------------------------------------------------------------- reference SQL (DuckDB)

CODE_VERSIONS_TYPED_SQL = _sql.typed_versions()

CURRENT_CODE_DIMENSION_SQL = _sql.latest_versions(_sql.typed_versions())

CURRENT_CODE_DIMENSION_NULL_OPEN_SQL = _sql.latest_versions(_sql.typed_versions(open_end="null"))

CODE_DIMENSION_AS_OF_SQL = f"""
SELECT DISTINCT * FROM ({_sql.typed_versions()})
WHERE valid_from <= TIMESTAMP '{DEFAULT_AS_OF_DAY}' AND TIMESTAMP '{DEFAULT_AS_OF_DAY}' <= valid_to
"""

CODE_VERSION_INTEGRITY_SQL = """
WITH t AS (SELECT *, CAST(valid_from AS DATE) AS f, CAST(valid_to AS DATE) AS e FROM code_versions),
r AS (SELECT valid_from, valid_to, code, description, description_en, f, e, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT code, valid_from, f, count(*) AS variants, max(e) AS e FROM r GROUP BY code, valid_from, f),
q AS (SELECT *, lag(e) OVER (PARTITION BY code ORDER BY f) AS prev_e FROM s)
SELECT code, 'duplicate_row' AS issue, valid_from FROM r WHERE n > 1
UNION SELECT code, 'same_start', valid_from FROM s WHERE variants > 1
UNION SELECT code, 'inverted', valid_from FROM r WHERE e < f
UNION SELECT code, 'overlap', valid_from FROM q WHERE f <= prev_e
UNION SELECT code, 'gap', valid_from FROM q WHERE f > prev_e + 1
"""

CODE_FACT_ENRICHMENT_SQL = f"""
WITH d AS ({CURRENT_CODE_DIMENSION_SQL})
SELECT d.valid_from, d.valid_to, d.code, d.description, d.description_en,
       h.record_id, h.hospital_info, h.patient_ref, h.event_ts, h.quantity
FROM d LEFT JOIN hospital_records h ON h.code = d.code
"""

_TIDY = r"trim(regexp_replace({0}, '[\s\x1c-\x1f\x85\xa0\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+', ' ', 'g'), ' ')"

CODE_HISTORY_CONSOLIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT code, {_TIDY.format('description')} AS description, {_TIDY.format('description_en')} AS description_en,
           unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS day FROM ({_sql.typed_versions()})),
r AS (SELECT *, day - INTERVAL 1 DAY * row_number() OVER (PARTITION BY code, description, description_en ORDER BY day) AS run FROM d)
SELECT min(day) AS valid_from, max(day) AS valid_to, code, description, description_en
FROM r GROUP BY code, description, description_en, run
"""
