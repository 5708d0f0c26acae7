"""Declared schemas and readers for the input tables.

Every job reads its inputs through :func:`read_table`, so the column types are fixed
up front instead of being inferred from whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Days of the week, in the order the opening-hours struct holds them.
WEEK_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

HOURS_TYPE = StructType([StructField(day, StringType()) for day in WEEK_DAYS])


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in pairs])


BUSINESS_RECORDS = _fields(
    ("line_no", LongType()),
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("attributes", StringType()),
    ("categories", StringType()),
    ("hours", HOURS_TYPE),
)

BUSINESS_FEED = _fields(
    ("delivery_id", LongType()),
    ("received_at", TimestampType()),
    ("source", StringType()),
    ("body", StringType()),
)

CODE_VERSIONS = _fields(
    ("valid_from", StringType()),
    ("valid_to", StringType()),
    ("code", StringType()),
    ("description", StringType()),
    ("description_en", StringType()),
)

CODE_UPDATES = _fields(
    ("change_id", LongType()),
    ("code", StringType()),
    ("description", StringType()),
    ("description_en", StringType()),
    ("effective_from", StringType()),
    ("change_kind", StringType()),
    ("received_at", TimestampType()),
)

HOSPITAL_RECORDS = _fields(
    ("record_id", LongType()),
    ("code", StringType()),
    ("hospital_info", StringType()),
    ("patient_ref", StringType()),
    ("event_ts", TimestampType()),
    ("quantity", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "business_records": BUSINESS_RECORDS,
    "business_feed": BUSINESS_FEED,
    "code_versions": CODE_VERSIONS,
    "code_updates": CODE_UPDATES,
    "hospital_records": HOSPITAL_RECORDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_records")


def business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_feed")


def code_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_versions")


def code_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_updates")


def hospital_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hospital_records")
