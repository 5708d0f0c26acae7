"""Treatment episodes and the effect of code changes against DuckDB."""

import hashlib
import hmac
from collections import Counter

import duckdb
import pytest

from oracle_compare import _norm, spark_rows
from scrubline.plans import codes, treatment
from scrubline.sources.tables import table_path

both = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def expected(data_dir, sql, merged=None):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in ("hospital_records", "code_versions"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'")
    if merged:
        connection.execute(f"CREATE VIEW merged AS SELECT * FROM '{merged}/*.parquet'")
    return connection.execute(sql).fetchall()


@both
def test_treatment_episodes(spark, data_root, folder):
    data_dir, key = f"{data_root}/{folder}", b"made up for this test"
    token = lambda ref: hmac.new(key, ref.encode(), hashlib.sha256).hexdigest()
    want = [(token(ref), *rest) for ref, *rest in expected(data_dir, treatment.TREATMENT_EPISODES_SQL)]
    assert want and Counter(spark_rows(treatment.treatment_episodes(spark, data_dir, key))) == Counter(tuple(map(_norm, row)) for row in want)


@both
def test_code_change_impact(spark, data_root, tmp_dir, folder):
    data_dir = f"{data_root}/{folder}"
    codes.code_dimension_merge(spark, data_dir, target=f"{tmp_dir}/merged")
    want = expected(data_dir, treatment.CODE_CHANGE_IMPACT_SQL, f"{tmp_dir}/merged")
    assert Counter(spark_rows(treatment.code_change_impact(spark, data_dir))) == Counter(tuple(map(_norm, row)) for row in want)


def test_a_changed_label_and_a_retired_code_are_counted(spark, tmp_dir):
    spark.sql("SELECT '1900-01-01' valid_from, '9999-12-31' valid_to, explode(array('A01AA01', 'B01AA01', 'C01AA01')) code, 'old' description, 'old' description_en").write.parquet(
        f"{tmp_dir}/code_versions.parquet")
    spark.sql("""SELECT * FROM VALUES (1L, 'A01AA01', 'new', 'new', '2025-03-01', 'upsert'), (2L, 'B01AA01', null, null, '2025-03-01', 'retire'),
        (3L, 'D01AA01', 'first', null, '2025-03-01', 'upsert') AS (change_id, code, description, description_en, effective_from, change_kind)""").selectExpr(
        "*", "timestamp'2025-01-01 00:00:00' AS received_at").write.parquet(f"{tmp_dir}/code_updates.parquet")
    spark.sql("""SELECT id record_id, concat(substr('ABCD', 1 + cast(id % 4 AS int), 1), '01AA01') code, 'x' hospital_info, concat('P', id % 8) patient_ref,
        timestamp'2025-02-28 12:00:00' + make_interval(0, 0, 0, cast(id / 8 AS int)) event_ts, 1.0D quantity FROM range(16)""").write.parquet(f"{tmp_dir}/hospital_records.parquet")
    got = {r.code[0]: (r.relabelled, r.gained, r.lost, r.patients) for r in treatment.code_change_impact(spark, tmp_dir).collect()}
    assert got == {"A": (2, 0, 0, 2), "B": (0, 0, 2, 2), "D": (0, 2, 0, 2)}
