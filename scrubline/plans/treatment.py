"""Treatment episodes of patients, and what code changes would do to hospital records.

``data_dir`` holds ``hospital_records.parquet``, ``code_versions.parquet`` and
``code_updates.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.crypto import hmac_sha256_hex, with_secret
from scrubline.functions.dates import utc_day
from scrubline.operators.dimensions import valid_on
from scrubline.plans import sqlbits as _sql
from scrubline.plans.codes import merge_changes, typed_versions
from scrubline.plans.hospital import secret_key
from scrubline.session import fresh_path
from scrubline.sources.files import write_and_read_back
from scrubline.sources.tables import code_updates, code_versions, hospital_records

LONGEST_GAP_DAYS = 30


def treatment_episodes(spark: SparkSession, data_dir: str, key: bytes | None = None, longest_gap: int = LONGEST_GAP_DAYS, target: str | None = None) -> DataFrame:
    """Episodes in which a patient got drugs of one main group without a long break.

    An episode ends where the next day with a record is more than ``longest_gap`` days away.
    Copies, records without patient or time, and records with unknown codes are left out.
    Patients are tokenised under ``key`` before anything is written as Parquet (to ``target``).
    """
    known = code_versions(spark, data_dir).select("code").distinct()
    facts = hospital_records(spark, data_dir).distinct().where("patient_ref is not null and event_ts is not null").join(known, "code", "left_semi")
    group = ["patient_ref", "main_group"]
    # One row per patient, code and day: what is ordered below is bounded by days and codes.
    days = facts.groupBy("patient_ref", F.substring("code", 1, 1).alias("main_group"), "code", utc_day("event_ts").alias("day")).agg(
        F.count("*").alias("records"), F.sum("quantity").alias("quantity")
    )
    in_order = Window.partitionBy(*group).orderBy("day", "code")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > longest_gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    episodes = numbered.groupBy(*group, "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("records").alias("records"),
        F.count_distinct("code").alias("codes"), F.sum("quantity").alias("total_quantity"),
    )
    token = hmac_sha256_hex("patient_ref", (F.col("_inner"), F.col("_outer")))
    result = with_secret(episodes, secret_key(spark, key)).withColumn("patient_ref", token)
    return write_and_read_back(result.drop("episode", "_inner", "_outer", "_key"), target or fresh_path(spark, "treatment_episodes"))


def _labels(days: DataFrame, versions: DataFrame, name: str) -> DataFrame:
    """The set of labels that each code has on each of its days."""
    one = versions.withColumnRenamed("code", "_code")
    met = days.join(one, (F.col("code") == F.col("_code")) & valid_on(one, F.col("day").cast("timestamp_ntz")), "left")
    labels = F.collect_set(F.when(F.col("_code").isNotNull(), F.struct("description", "description_en")))
    return met.groupBy("code", "day").agg(F.array_sort(labels).alias(name))


def code_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital records whose code labels would differ once the change requests are applied.

    Per code: records with other labels than before (``relabelled``), with labels for the first
    time (``gained``) and without labels from then on (``lost``), and their patients and days.
    Nothing is written. Labels are compared once per code and day, not for each record.
    """
    versions, updates = code_versions(spark, data_dir), code_updates(spark, data_dir)
    changed = updates.select("code").distinct()
    facts = hospital_records(spark, data_dir).join(changed, "code", "left_semi").distinct().where("event_ts is not null")
    facts = facts.select("code", utc_day("event_ts").alias("day"), "patient_ref")
    days = facts.select("code", "day").distinct()
    before = _labels(days, typed_versions(versions).join(changed, "code", "left_semi"), "before")
    after = _labels(days, merge_changes(versions, updates).join(changed, "code", "left_semi"), "after")
    affected = before.join(after, ["code", "day"]).where(~F.col("before").eqNullSafe(F.col("after")))
    return facts.join(affected, ["code", "day"]).groupBy("code").agg(
        F.count_if((F.size("before") > 0) & (F.size("after") > 0)).alias("relabelled"),
        F.count_if(F.size("before") == 0).alias("gained"), F.count_if(F.size("after") == 0).alias("lost"),
        F.count_distinct("patient_ref").alias("patients"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# Episodes with the raw reference; tests tokenise it.
TREATMENT_EPISODES_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM hospital_records),
r AS (SELECT patient_ref, code[1] AS main_group, code, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, quantity FROM h
      WHERE patient_ref IS NOT NULL AND event_ts IS NOT NULL AND code IN (SELECT code FROM code_versions)),
g AS (SELECT *, lag(day) OVER w AS before FROM r WINDOW w AS (PARTITION BY patient_ref, main_group ORDER BY day)),
e AS (SELECT *, sum(CASE WHEN day - before <= {LONGEST_GAP_DAYS} THEN 0 ELSE 1 END)
      OVER (PARTITION BY patient_ref, main_group ORDER BY day) AS episode FROM g)
SELECT patient_ref, main_group, min(day) AS first_day, max(day) AS last_day, count(*) AS records,
       count(DISTINCT code) AS codes, sum(quantity) AS total_quantity
FROM e GROUP BY patient_ref, main_group, episode
"""

# ``merged`` is the code table with the changes applied.
CODE_CHANGE_IMPACT_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM hospital_records WHERE code IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT record_id, code, patient_ref, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM f),
b AS (SELECT record_id, list_sort(list(DISTINCT (description, description_en))) AS labels
      FROM d JOIN ({_sql.typed_versions()}) v ON v.code = d.code AND d.day BETWEEN v.valid_from AND v.valid_to GROUP BY record_id),
a AS (SELECT record_id, list_sort(list(DISTINCT (description, description_en))) AS labels
      FROM d JOIN merged v ON v.code = d.code AND d.day BETWEEN v.valid_from AND v.valid_to GROUP BY record_id)
SELECT code, count(b.labels) FILTER (a.labels IS NOT NULL) AS relabelled, count(*) FILTER (b.labels IS NULL) AS gained,
       count(*) FILTER (a.labels IS NULL) AS lost, count(DISTINCT patient_ref) AS patients, min(day) AS first_day, max(day) AS last_day
FROM d LEFT JOIN b USING (record_id) LEFT JOIN a USING (record_id)
WHERE a.labels IS DISTINCT FROM b.labels GROUP BY code
"""
