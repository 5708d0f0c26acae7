"""Pieces of DuckDB SQL used by the jobs' reference queries.

The jobs themselves run on Spark; these builders only assemble the independent SQL
statements that state what some jobs return, so tests can compare the two engines over
the same Parquet tables (registered as views under their table names).
"""

from __future__ import annotations

# Business columns in table order, and the groups used by the key-repair rules.
BUSINESS_COLUMNS = [
    "line_no", "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open", "attributes", "categories", "hours",
]
DATA_COLUMNS = [c for c in BUSINESS_COLUMNS if c != "line_no"]
OTHER_COLUMNS = [c for c in DATA_COLUMNS if c != "business_id"]
NATURAL_KEY = ["name", "city", "address"]

# Unicode white space in RE2 terms: ASCII space class, separators, VT, U+001C..U+001F, NEL.
WS = r"[\s\pZ\x0b\x1c-\x1f\x85]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+', ' ', 'g')"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
    )


def clean_label(x: str) -> str:
    return f"translate({title(collapse(strip(x)))}, '.,', '')"


def compact_object(x: str) -> str:
    return (
        f"CASE WHEN json_valid({x}) THEN CASE WHEN json_type({x}) = 'OBJECT' "
        f"THEN CAST(json({x}) AS VARCHAR) ELSE {x} END ELSE {x} END"
    )


def null_safe_on(left: str, right: str, cols: list[str]) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


def kept_rows(source: str) -> str:
    """Copies removed: rows equal in all columns but line_no keep the smallest line_no."""
    return f"SELECT min(line_no) AS line_no, {', '.join(DATA_COLUMNS)} FROM {source} GROUP BY ALL"


def natural_key_fill(source: str) -> str:
    """Missing ids filled from the first row (by line_no) with equal name, city, address."""
    keys = ", ".join(NATURAL_KEY)
    return (
        f"WITH src AS ({source}), donors AS (SELECT {keys}, arg_min(business_id, line_no) AS donor "
        f"FROM src WHERE business_id IS NOT NULL GROUP BY {keys}) "
        f"SELECT src.* REPLACE (coalesce(src.business_id, donors.donor) AS business_id) "
        f"FROM src LEFT JOIN donors ON {null_safe_on('src', 'donors', NATURAL_KEY)}"
    )


def record_fill(source: str) -> str:
    """Missing ids filled from the first row equal in every other column."""
    cols = ", ".join(OTHER_COLUMNS)
    return (
        f"WITH src AS ({source}), donors AS (SELECT {cols}, arg_min(business_id, line_no) AS donor "
        f"FROM src WHERE business_id IS NOT NULL GROUP BY {cols}) "
        f"SELECT src.* REPLACE (coalesce(src.business_id, donors.donor) AS business_id) "
        f"FROM src LEFT JOIN donors ON {null_safe_on('src', 'donors', OTHER_COLUMNS)}"
    )


def surrogates(source: str) -> str:
    return (
        f"SELECT * REPLACE (coalesce(business_id, 'Unknown_' || "
        f"CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR)) AS business_id) FROM ({source})"
    )


def normalized_business(source: str = "business_records") -> str:
    return (
        f"SELECT * REPLACE ({compact_object('attributes')} AS attributes, "
        f"CAST(to_json(hours) AS VARCHAR) AS hours) FROM {source}"
    )


def typed_versions(source: str = "code_versions", open_end: str = "cap") -> str:
    if open_end == "cap":
        to = "CASE WHEN valid_to = '9999-12-31' THEN '2099-12-31' ELSE valid_to END"
    elif open_end == "null":
        to = "CASE WHEN valid_to = '9999-12-31' THEN NULL ELSE valid_to END"
    else:
        to = "valid_to"
    return (
        f"SELECT CAST(valid_from AS TIMESTAMP) AS valid_from, CAST({to} AS TIMESTAMP) AS valid_to, "
        f"code, description, description_en FROM {source}"
    )


def latest_versions(typed: str) -> str:
    return (
        f"SELECT valid_from, valid_to, code, description, description_en FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY code ORDER BY valid_from DESC, valid_to DESC NULLS LAST, "
        f"description DESC NULLS LAST, description_en DESC NULLS LAST) AS rn FROM ({typed})) WHERE rn = 1"
    )


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"
