"""Profiles of the input tables: missing values and schema per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scrubline.operators.profile import null_profile, schema_profile
from scrubline.sources.tables import SCHEMAS, read_table

# The tables this project reads, in report order.
PROJECT_TABLES = ["business_records", "business_feed", "code_versions", "code_updates", "hospital_records"]


def _per_table(spark: SparkSession, data_dir: str, profile) -> DataFrame:
    parts = [
        profile(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in PROJECT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing values (NaN counts in double columns) per table and column."""
    return _per_table(spark, data_dir, null_profile).select("table_name", "column_name", "rows", "nulls")


def schema_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, 1-based position and present-value count per table and column."""
    return _per_table(spark, data_dir, schema_profile).select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type", "present"
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _null_profile_sql() -> str:
    parts = []
    for table in PROJECT_TABLES:
        for field in SCHEMAS[table].fields:
            missing = f"{field.name} IS NULL"
            if isinstance(field.dataType, DoubleType):
                missing += f" OR isnan({field.name})"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {missing}) AS nulls FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _schema_profile_sql() -> str:
    parts = []
    for table in PROJECT_TABLES:
        for i, field in enumerate(SCHEMAS[table].fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {i} AS position, "
                f"'{field.dataType.simpleString()}' AS data_type, count({field.name}) AS present FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_NULL_PROFILE_SQL = _null_profile_sql()

SCHEMA_PROFILE_SQL = _schema_profile_sql()
