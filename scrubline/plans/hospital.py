"""Hospital-record jobs: copy removal, code joins, usage summaries, layouts, protection.

``data_dir`` holds ``hospital_records.parquet`` (the large fact table) and
``code_versions.parquet``. Facts are never shuffled onto the few code values: code
lookups are broadcast behind a row-count check, and aggregates are reduced map-side
before they shuffle, which also absorbs a code that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.crypto import encrypt_text, hmac_sha256_hex, with_secret
from scrubline.functions.dates import utc_day, utc_month_start
from scrubline.functions.text import strip_whitespace
from scrubline.operators.dimensions import point_in_time_join
from scrubline.operators.joins import broadcast_if_small
from scrubline.operators.lake import clustered_write, partitioned_write, read_month, year_month
from scrubline.operators.quality import not_null, quality_checks
from scrubline.plans import sqlbits as _sql
from scrubline.plans.codes import current_dimension, typed_versions
from scrubline.session import fresh_path
from scrubline.sources.files import sink_parquet
from scrubline.sources.tables import HOSPITAL_RECORDS, code_versions, hospital_records

FACT_COLUMNS = [f.name for f in HOSPITAL_RECORDS.fields]
# Drug codes: one upper-case letter, two digits, two upper-case letters, optionally two digits.
CODE_PATTERN = r"^[A-Z][0-9]{2}[A-Z]{2}([0-9]{2})?\z"
# Characters of a code that name its group at each level of the drug-class hierarchy.
LEVEL_LENGTHS = [1, 3, 4, 5, 7]
DEFAULT_YEAR, DEFAULT_MONTH = 2023, 3
# Session option that holds the key when the caller passes none.
KEY_OPTION = "scrubline.hospital.key"


def distinct_records(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Re-sent copies removed.

    Rows sharing a record_id are copies, so keeping record_id in the projection makes
    the distinct over only the needed ``columns`` equal to the projected distinct rows;
    the shuffle then carries just those columns.
    """
    cols = columns or FACT_COLUMNS
    if "record_id" not in cols:
        cols = ["record_id", *cols]
    return facts.select(*cols).distinct()


def known_codes(versions: DataFrame) -> DataFrame:
    """Distinct codes of the code table, broadcast when small enough."""
    return broadcast_if_small(versions.select("code").distinct())


def hospital_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hospital rows."""
    return hospital_records(spark, data_dir).distinct()


def point_in_time_code_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record row with the version of its code valid on the record's UTC day."""
    facts = hospital_records(spark, data_dir).select("record_id", "code", "event_ts", "quantity")
    versions = typed_versions(code_versions(spark, data_dir)).distinct()
    day = utc_day(F.col("event_ts")).cast("timestamp_ntz")
    joined = point_in_time_join(facts, versions, "code", day, ["description_en"])
    return joined.select("record_id", "code", "event_ts", "quantity", "valid_from", "valid_to", "description_en")


def code_usage_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital use per code version: distinct records whose UTC day falls in the version's
    validity period, their distinct patients and total quantity. Versions without records
    are listed with zero counts. Facts are matched to the (size-checked, broadcast)
    versions and aggregated per version before anything is shuffled."""
    versions = typed_versions(code_versions(spark, data_dir)).select("code", "valid_from", "valid_to").distinct()
    facts = distinct_records(hospital_records(spark, data_dir), ["code", "patient_ref", "event_ts", "quantity"])
    day = utc_day(F.col("event_ts")).cast("timestamp_ntz")
    matched = facts.where(F.col("code").isNotNull() & F.col("event_ts").isNotNull()).join(
        broadcast_if_small(versions.withColumnRenamed("code", "_vcode")),
        (F.col("code") == F.col("_vcode")) & (F.col("valid_from") <= day) & (day <= F.col("valid_to")),
    )
    usage = matched.groupBy("code", "valid_from", "valid_to").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("patient_ref").alias("patients"),
        F.sum("quantity").alias("total_quantity"),
    )
    return versions.join(usage, ["code", "valid_from", "valid_to"], "left").select(
        "code",
        "valid_from",
        "valid_to",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
        F.col("total_quantity").cast("double"),
    )


def unknown_code_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows whose code is null or not in the code table, with the reason."""
    facts = hospital_records(spark, data_dir).select("record_id", "code", "event_ts")
    nulls = facts.where(F.col("code").isNull()).withColumn("reason", F.lit("null_code"))
    unknown = (
        facts.where(F.col("code").isNotNull())
        .join(known_codes(code_versions(spark, data_dir)), "code", "left_anti")
        .withColumn("reason", F.lit("unknown_code"))
    )
    return nulls.unionByName(unknown.select(*nulls.columns))


def code_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current code: records, distinct patients and total quantity (codes never used
    included with zero counts). Facts are aggregated per code before the join."""
    dim = current_dimension(code_versions(spark, data_dir)).select("code", "description_en")
    facts = distinct_records(hospital_records(spark, data_dir), ["code", "patient_ref", "quantity"])
    usage = facts.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("patient_ref").alias("patients"),
        F.sum("quantity").alias("total_quantity"),
    )
    return dim.join(usage, "code", "left").select(
        "code",
        "description_en",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
        F.col("total_quantity").cast("double"),
    )


def code_group_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital use at every level of the drug-class hierarchy, groups never used included.

    A level is a length of the code's beginning. Per group: its codes, the distinct records
    with one of them, their distinct patients and total quantity. Records are first reduced to
    one row per code and patient; only those rows are repeated for the levels, and a patient's
    rows are added up again before patients are counted.
    """
    codes = code_versions(spark, data_dir).select("code").distinct()
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(n).alias("length")) for i, n in enumerate(LEVEL_LENGTHS, 1)]))
    groups = codes.select("code", levels.alias("l")).where(F.length("code") >= F.col("l.length"))
    groups = groups.select("code", "l.level", F.expr("left(code, l.length)").alias("code_group"))
    facts = distinct_records(hospital_records(spark, data_dir), ["code", "patient_ref", "quantity"])
    sums = [F.sum("records").alias("records"), F.sum("quantity").alias("quantity")]
    used = facts.where("code is not null").groupBy("code", "patient_ref").agg(F.count("*").alias("records"), F.sum("quantity").alias("quantity"))
    used = used.join(groups, "code").groupBy("level", "code_group", "patient_ref").agg(*sums)
    used = used.groupBy("level", "code_group").agg(*sums, F.count("patient_ref").alias("patients"))
    sizes = groups.groupBy("level", "code_group").agg(F.count("*").alias("codes"))
    return sizes.join(used, ["level", "code_group"], "left").select(
        "level", "code_group", "codes", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("patients", F.lit(0)).alias("patients"),
        F.col("quantity").alias("total_quantity"),
    )


def hospital_refined_load(spark: SparkSession, data_dir: str, key: bytes | None = None, target: str | None = None) -> DataFrame:
    """Load records for analysis: repaired codes, the code version of the day, tokenised patients.

    Copies count once. Codes lose outer white space and become upper-case. Each record gets the
    version of its code that is valid on its UTC day, the one that starts last if there are
    several. Records without a code, with an unknown one or without a time go to quarantine with
    the first ``reason`` that applies. One write below ``target``, which it replaces, makes both
    folders: ``part=loaded`` by year and month, and ``part=quarantine``; neither holds a raw
    patient reference. Returns the loaded records as written.
    """
    target = target or fresh_path(spark, "hospital_refined")
    facts = with_secret(hospital_records(spark, data_dir).dropDuplicates(["record_id"]), secret_key(spark, key))
    facts = facts.withColumns({
        "patient_ref": hmac_sha256_hex("patient_ref", (F.col("_inner"), F.col("_outer"))),
        "code": F.upper(strip_whitespace("code")), "_day": utc_day("event_ts").cast("timestamp_ntz"),
    }).select(*FACT_COLUMNS, "_day")
    # All versions of a code travel as one row, so the join can't repeat a record.
    version = F.struct("valid_from", "valid_to", "description", "description_en")
    versions = typed_versions(code_versions(spark, data_dir)).groupBy("code").agg(F.reverse(F.array_sort(F.collect_set(version))).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col("_day")) & (F.col("_day") <= v["valid_to"]))
    reason = (
        F.when(F.coalesce(F.col("code"), F.lit("")) == "", F.lit("no_code")).when(F.col("_versions").isNull(), F.lit("unknown_code"))
        .when(F.col("event_ts").isNull(), F.lit("no_event_time"))
    )
    year, month = year_month(F.col("event_ts"))
    routed = facts.join(versions, "code", "left").withColumns({"_valid": F.get(valid, F.lit(0)), "reason": reason, "year": year, "month": month})
    routed = routed.select(*FACT_COLUMNS, "_valid.valid_from", "_valid.description", "_valid.description_en", "reason",
                           F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantine")).alias("part"), "year", "month")
    layout = ["part", "year", "month", "event_ts", "record_id"]
    routed.repartitionByRange(*layout).sortWithinPartitions(*layout).write.mode("overwrite").partitionBy("part", "year", "month").parquet(target)
    loaded = spark.read.schema(routed.drop("part").schema).parquet(f"{target.rstrip('/')}/part=loaded")
    return loaded.drop("reason")


def monthly_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and quantity per UTC calendar month and known code."""
    facts = distinct_records(hospital_records(spark, data_dir), ["code", "event_ts", "quantity"])
    known = facts.where(F.col("event_ts").isNotNull()).join(known_codes(code_versions(spark, data_dir)), "code", "left_semi")
    return known.groupBy(utc_month_start(F.col("event_ts")).alias("month"), "code").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.sum("quantity").cast("double").alias("quantity")
    )


def hospital_records_staging(spark: SparkSession, data_dir: str, passed_target: str | None = None,
                             quarantine_target: str | None = None, report_target: str | None = None) -> DataFrame:
    """Validate records before the code join.

    Passing rows are written as Parquet, failing rows go to a quarantine folder with the
    names of the rules they break, and the failures per rule are written as a report.
    Returns the passing rows.
    """
    facts = hospital_records(spark, data_dir)
    rules = {
        "code_present": not_null("code"),
        "code_form": F.col("code").rlike(CODE_PATTERN),
        "event_present": not_null("event_ts"),
        "quantity_present": not_null("quantity"),
    }
    passed, failed, report = quality_checks(facts, rules)
    sink_parquet(failed, quarantine_target or fresh_path(spark, "hospital_quarantine"))
    sink_parquet(report, report_target or fresh_path(spark, "hospital_staging_report"))
    target = passed_target or fresh_path(spark, "hospital_staged")
    sink_parquet(passed, target)
    return spark.read.schema(HOSPITAL_RECORDS).parquet(target)


def partitioned_fact_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records written partitioned by UTC year and month of event_ts; returns the row
    count written into each partition (counted from the written files' metadata)."""
    written = partitioned_write(hospital_records(spark, data_dir), target or fresh_path(spark, "hospital_by_month"), "event_ts")
    return written.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def partition_pruned_read(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                          layout: str | None = None) -> DataFrame:
    """Records of one UTC month read from the year/month layout; only that partition's
    files are listed and read. Without ``layout`` the layout is written first."""
    if layout is None:
        layout = fresh_path(spark, "hospital_by_month")
        partitioned_write(hospital_records(spark, data_dir), layout, "event_ts")
    return read_month(spark, layout, year, month).select(*FACT_COLUMNS)


def clustered_fact_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records laid out along a Z-order of code and event time with Bloom filters on
    record_id and patient_ref; returns the written rows read back."""
    path = target or fresh_path(spark, "hospital_clustered")
    clustered_write(hospital_records(spark, data_dir), path, "code", "event_ts", ["record_id", "patient_ref"])
    return spark.read.schema(HOSPITAL_RECORDS).parquet(path)


def secret_key(spark: SparkSession, key: bytes | None) -> bytes:
    if key is not None:
        return key
    configured = spark.conf.get(KEY_OPTION, None)
    if not configured:
        raise ValueError(f"a key is needed, as an argument or in {KEY_OPTION}")
    return configured.encode("utf-8")


def patient_ref_tokenization(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """patient_ref replaced by its hexadecimal HMAC-SHA-256 under ``key``."""
    facts = with_secret(hospital_records(spark, data_dir), secret_key(spark, key))
    return facts.withColumn("patient_ref", hmac_sha256_hex("patient_ref", (F.col("_inner"), F.col("_outer")))).select(*FACT_COLUMNS)


def encryption_key(key: bytes) -> bytes:
    """A 32-byte AES key derived from caller key material (SHA-256 of it)."""
    import hashlib

    return key if len(key) == 32 else hashlib.sha256(key).digest()


def patient_ref_encryption(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """patient_ref encrypted with AES-GCM under a key derived from ``key`` (base64 text);
    :func:`scrubline.functions.crypto.decrypt_text` with the same key reverses it."""
    facts = with_secret(hospital_records(spark, data_dir), encryption_key(secret_key(spark, key)))
    return facts.withColumn("patient_ref", encrypt_text("patient_ref", F.col("_key"))).select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

HOSPITAL_RECORDS_DEDUP_SQL = "SELECT DISTINCT * FROM hospital_records"

POINT_IN_TIME_CODE_JOIN_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({_sql.typed_versions()})),
h AS (SELECT *, CAST({_sql.utc_day('event_ts')} AS TIMESTAMP) AS day FROM hospital_records)
SELECT h.record_id, h.code, h.event_ts, h.quantity, v.valid_from, v.valid_to, v.description_en
FROM h LEFT JOIN v ON v.code = h.code AND v.valid_from <= h.day AND h.day <= v.valid_to
"""

UNKNOWN_CODE_RECORDS_SQL = """
SELECT record_id, code, event_ts, 'null_code' AS reason FROM hospital_records WHERE code IS NULL
UNION ALL
SELECT record_id, code, event_ts, 'unknown_code' AS reason FROM hospital_records h
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_versions v WHERE v.code = h.code)
"""

CODE_USAGE_SUMMARY_SQL = f"""
WITH d AS ({_sql.latest_versions(_sql.typed_versions())}),
f AS (SELECT DISTINCT * FROM hospital_records),
u AS (SELECT code, count(*) AS records, count(DISTINCT patient_ref) AS patients, sum(quantity) AS total_quantity
      FROM f WHERE code IS NOT NULL GROUP BY code)
SELECT d.code, d.description_en, coalesce(u.records, 0) AS records, coalesce(u.patients, 0) AS patients,
       u.total_quantity
FROM d LEFT JOIN u ON u.code = d.code
"""

CODE_GROUP_USAGE_SQL = """
WITH l(level, length) AS (VALUES (1, 1), (2, 3), (3, 4), (4, 5), (5, 7)),
g AS (SELECT DISTINCT code, level, left(code, length) AS code_group FROM code_versions JOIN l ON length(code) >= length),
f AS (SELECT DISTINCT * FROM hospital_records)
SELECT level, code_group, count(DISTINCT g.code) AS codes, count(record_id) AS records,
       count(DISTINCT patient_ref) AS patients, sum(quantity) AS total_quantity
FROM g LEFT JOIN f ON f.code = g.code GROUP BY level, code_group
"""

MONTHLY_CODE_USAGE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM hospital_records)
SELECT CAST(date_trunc('month', {_sql.utc_day('event_ts')}) AS DATE) AS month, code,
       count(*) AS records, sum(quantity) AS quantity
FROM f WHERE event_ts IS NOT NULL AND code IN (SELECT code FROM code_versions)
GROUP BY 1, 2
"""

HOSPITAL_RECORDS_STAGING_SQL = """
SELECT * FROM hospital_records
WHERE code IS NOT NULL AND regexp_full_match(code, '[A-Z][0-9]{2}[A-Z]{2}([0-9]{2})?')
  AND event_ts IS NOT NULL AND quantity IS NOT NULL
"""

PARTITIONED_FACT_WRITE_SQL = f"""
SELECT CAST(year({_sql.utc_day('event_ts')}) AS INTEGER) AS year,
       CAST(month({_sql.utc_day('event_ts')}) AS INTEGER) AS month, count(*) AS rows
FROM hospital_records GROUP BY 1, 2
"""

PARTITION_PRUNED_READ_SQL = f"""
SELECT * FROM hospital_records
WHERE year({_sql.utc_day('event_ts')}) = {DEFAULT_YEAR} AND month({_sql.utc_day('event_ts')}) = {DEFAULT_MONTH}
"""

CLUSTERED_FACT_WRITE_SQL = "SELECT * FROM hospital_records"

CODE_USAGE_BY_VERSION_SQL = f"""
WITH v AS (SELECT DISTINCT code, valid_from, valid_to FROM ({_sql.typed_versions()})),
f AS (SELECT DISTINCT * FROM hospital_records WHERE code IS NOT NULL AND event_ts IS NOT NULL),
m AS (SELECT v.code, v.valid_from, v.valid_to, f.record_id, f.patient_ref, f.quantity
      FROM f JOIN v ON v.code = f.code
       AND v.valid_from <= CAST({_sql.utc_day('f.event_ts')} AS TIMESTAMP)
       AND CAST({_sql.utc_day('f.event_ts')} AS TIMESTAMP) <= v.valid_to),
u AS (SELECT code, valid_from, valid_to, count(*) AS records, count(DISTINCT patient_ref) AS patients,
             sum(quantity) AS total_quantity FROM m GROUP BY ALL)
SELECT v.code, v.valid_from, v.valid_to, coalesce(u.records, 0) AS records, coalesce(u.patients, 0) AS patients,
       u.total_quantity
FROM v LEFT JOIN u USING (code, valid_from, valid_to)
"""
