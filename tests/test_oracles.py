"""Each job compared with its DuckDB reference SQL over the same Parquet tables."""

import pytest

from oracle_compare import compare
from scrubline.plans import business as B
from scrubline.plans import codes as C
from scrubline.plans import hospital as H
from scrubline.plans import profiles as P

PAIRS = [
    (B.exact_duplicate_removal, B.EXACT_DUPLICATE_REMOVAL_SQL),
    (B.id_backfill_natural_key, B.ID_BACKFILL_NATURAL_KEY_SQL),
    (B.id_backfill_whole_record, B.ID_BACKFILL_WHOLE_RECORD_SQL),
    (B.id_backfill_cascade, B.ID_BACKFILL_CASCADE_SQL),
    (B.surrogate_business_ids, B.SURROGATE_BUSINESS_IDS_SQL),
    (B.key_repair, B.KEY_REPAIR_SQL),
    (B.primary_key_enforcement, B.PRIMARY_KEY_ENFORCEMENT_SQL),
    (B.duplicates_ignoring_id, B.DUPLICATES_IGNORING_ID_SQL),
    (B.natural_key_conflicts, B.NATURAL_KEY_CONFLICTS_SQL),
    (B.first_record_per_natural_key, B.FIRST_RECORD_PER_NATURAL_KEY_SQL),
    (B.city_label_cleaning, B.CITY_LABEL_CLEANING_SQL),
    (B.city_first_seen, B.CITY_FIRST_SEEN_SQL),
    (B.category_explode, B.CATEGORY_EXPLODE_SQL),
    (B.category_explode_keep_null, B.CATEGORY_EXPLODE_KEEP_NULL_SQL),
    (B.attribute_json_normalization, B.ATTRIBUTE_JSON_NORMALIZATION_SQL),
    (C.code_versions_typed, C.CODE_VERSIONS_TYPED_SQL),
    (C.current_code_dimension, C.CURRENT_CODE_DIMENSION_SQL),
    (C.current_code_dimension_null_open, C.CURRENT_CODE_DIMENSION_NULL_OPEN_SQL),
    (C.code_dimension_as_of, C.CODE_DIMENSION_AS_OF_SQL),
    (C.code_version_integrity, C.CODE_VERSION_INTEGRITY_SQL),
    (C.code_fact_enrichment, C.CODE_FACT_ENRICHMENT_SQL),
    (C.code_history_consolidation, C.CODE_HISTORY_CONSOLIDATION_SQL),
    (H.hospital_records_dedup, H.HOSPITAL_RECORDS_DEDUP_SQL),
    (H.point_in_time_code_join, H.POINT_IN_TIME_CODE_JOIN_SQL),
    (H.unknown_code_records, H.UNKNOWN_CODE_RECORDS_SQL),
    (H.code_usage_summary, H.CODE_USAGE_SUMMARY_SQL),
    (H.code_group_usage, H.CODE_GROUP_USAGE_SQL),
    (H.code_usage_by_version, H.CODE_USAGE_BY_VERSION_SQL),
    (H.monthly_code_usage, H.MONTHLY_CODE_USAGE_SQL),
    (H.hospital_records_staging, H.HOSPITAL_RECORDS_STAGING_SQL),
    (H.partitioned_fact_write, H.PARTITIONED_FACT_WRITE_SQL),
    (H.partition_pruned_read, H.PARTITION_PRUNED_READ_SQL),
    (H.clustered_fact_write, H.CLUSTERED_FACT_WRITE_SQL),
    (P.table_null_profile, P.TABLE_NULL_PROFILE_SQL),
    (P.schema_profile_report, P.SCHEMA_PROFILE_SQL),
]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    ok, message = compare(job(spark, data_dir), data_dir, sql)
    assert ok, message
