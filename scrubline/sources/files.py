"""File sources and sinks: JSON Lines, CSV and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scrubline.functions.json import is_json_object
from scrubline.operators.quality import quality_checks
from scrubline.session import fresh_path


def scan_jsonl(spark: SparkSession, path: str, schema: StructType | None = None, strict: bool = True) -> DataFrame:
    """Read one JSON object per line.

    With ``strict`` a malformed line fails the job instead of silently becoming a row
    of nulls. A declared ``schema`` avoids a full inference pass over the input and
    keeps numeric-looking strings as strings.
    """
    reader = spark.read.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_numbered_jsonl(spark: SparkSession, path: str, schema: StructType, number_col: str = "line_no") -> DataFrame:
    """Read one JSON object per line and number the lines in file order, from 0.

    The numbers don't depend on how the file is split for reading: each row keeps the block it
    was read from and its place there, and the blocks' line counts give the first number of
    each. Several files count in the order of their names. A line that isn't exactly one JSON
    object fails the job, and so does a value that doesn't fit ``schema``. Members that the
    schema declares as text keep the text of objects and numbers. The parsed rows are written to
    the working folder once.
    """
    line = F.when(is_json_object("value"), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not one JSON object: "), F.substring("value", 1, 200)))
    )
    # Only line feeds end a line: other breaks are white space between JSON tokens.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.from_json(line, schema, {"mode": "FAILFAST"}).alias("_row"),
    )
    lines = write_and_read_back(lines, fresh_path(spark, "lines"))
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_from"), F.count("*").alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).drop("_from", "_n")
    return lines.join(F.broadcast(blocks), ["_file", "_block"]).select((F.col("_at") + F.col("_first")).alias(number_col), "_row.*")


def scan_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV with a declared schema; malformed lines fail the job."""
    return spark.read.schema(schema).option("header", header).option("mode", "FAILFAST").csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet, optionally checking it against a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing the target by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written rows as a new scan.

    Reading back cuts the lineage and gives later steps exact file statistics.
    """
    sink_parquet(df, path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_to_parquet(spark: SparkSession, path: str, fmt: str, schema: StructType, target: str,
                     rules=None, quarantine: str | None = None) -> DataFrame:
    """Land CSV or JSON Lines input as Parquet after validating it.

    The input is read with its declared schema; malformed lines go to the quarantine
    folder (with the raw line) instead of failing the load, and rows breaking any of the
    named ``rules`` go there too with the rule names. Returns the staged rows as written.
    """
    corrupt = "_corrupt_record"
    reader = spark.read.schema(StructType(schema.fields + [StructField(corrupt, StringType())]))
    reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt)
    raw = reader.option("header", True).csv(path) if fmt == "csv" else reader.json(path)
    raw = raw.persist()
    malformed = raw.where(F.col(corrupt).isNotNull())
    clean = raw.where(F.col(corrupt).isNull()).drop(corrupt)
    passed, failed, _ = quality_checks(clean, dict(rules or {}))
    if quarantine:
        bad = malformed.select(F.col(corrupt).alias("raw"), F.array(F.lit("malformed")).alias("failed_rules"))
        bad = bad.unionByName(failed.select(F.to_json(F.struct(*clean.columns)).alias("raw"), "failed_rules"))
        bad.write.mode("overwrite").parquet(quarantine)
    passed.write.mode("overwrite").parquet(target)
    raw.unpersist()
    return spark.read.schema(schema).parquet(target)
