"""Ad-hoc SQL over the prepared tables.

The cleaned business rows, the current code dimension and the enriched hospital rows
are registered as temporary views (optionally cached), and any SQL can then run
against them with the full optimizer: filters and projections reach the Parquet scans
the views are built on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.operators.dimensions import dimension_left_join
from scrubline.plans.business import clean_business
from scrubline.plans.codes import current_dimension
from scrubline.session import fresh_path
from scrubline.sources.files import write_and_read_back
from scrubline.sources.tables import business_records, code_versions, hospital_records

# Example question answered by default: hospital use and quantity per current code.
DEFAULT_SQL = """
SELECT d.code,
       d.description_en,
       count(e.record_id) AS records,
       sum(e.quantity)    AS total_quantity
FROM code_dimension d
LEFT JOIN enriched_records e ON e.code = d.code AND e.record_id IS NOT NULL
GROUP BY d.code, d.description_en
"""


def register_tables(spark: SparkSession, data_dir: str, cache: bool = False, work: str | None = None) -> dict[str, DataFrame]:
    """Build, persist as Parquet and register ``business_clean``, ``code_dimension`` and
    ``enriched_records`` as views; with ``cache`` they are also kept in memory."""
    work = work or fresh_path(spark, "serving")
    business = write_and_read_back(clean_business(business_records(spark, data_dir))[0], f"{work}/business_clean")
    dimension = write_and_read_back(current_dimension(code_versions(spark, data_dir)), f"{work}/code_dimension")
    enriched = write_and_read_back(
        dimension_left_join(dimension, hospital_records(spark, data_dir), "code"), f"{work}/enriched_records"
    )
    tables = {"business_clean": business, "code_dimension": dimension, "enriched_records": enriched}
    for name, df in tables.items():
        if cache:
            df = df.cache()
            tables[name] = df
        df.createOrReplaceTempView(name)
    return tables


def serve_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run ad-hoc SQL against the registered views."""
    return spark.sql(sql)


def sql_serving(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, cache: bool = True) -> DataFrame:
    """Register the prepared tables and answer ``sql`` over them."""
    register_tables(spark, data_dir, cache=cache)
    return serve_sql(spark, sql)
