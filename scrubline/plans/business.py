"""Business-record cleaning jobs.

Every public function named after a job takes ``(spark, data_dir)`` (plus optional
parameters) and returns a DataFrame. ``data_dir`` holds ``business_records.parquet``.
Building blocks that take and return DataFrames are exposed too, so the steps can be
recombined with ``DataFrame.transform``.

"First" always means the smallest ``line_no`` (file order), except in the cascade job,
which orders by name first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.functions.json import compact_json_object, struct_to_json
from scrubline.functions.similarity import RATIO, WEIGHTED
from scrubline.functions.text import clean_label, similarity_key
from scrubline.operators import keys as K
from scrubline.operators.explode import BARE_COMMA, COMMA_SPACE, explode_list
from scrubline.operators.fuzzy import (
    approx_overlap_fraction,
    fuzzy_self_mapping,
    resolve_chains,
    scores_at_least,
)
from scrubline.operators.graph import components_by_key
from scrubline.operators.joins import broadcast_if_small
from scrubline.operators.profile import stage_counts as _stage_counts
from scrubline.operators.profile import validation_report
from scrubline.operators.quality import not_null, quality_checks
from scrubline.operators.rows import dedup_rows, distinct_first_seen, sorted_distinct
from scrubline.plans import sqlbits as _sql
from scrubline.session import checkpoint, fresh_path
from scrubline.sources.files import scan_numbered_jsonl, sink_parquet, write_and_read_back
from scrubline.sources.tables import BUSINESS_RECORDS, business_records

ID = "business_id"
LINE = "line_no"
NATURAL_KEY = ["name", "city", "address"]
UNKNOWN_PREFIX = "Unknown_"
CITY_CUTOFF = 80.0
# Distinct city labels above this count are joined by shuffle instead of broadcast.
CITY_BROADCAST_ROWS = 500_000

# Column order of the cleaned business table.
CLEANED_COLUMNS = [
    "line_no", "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open", "attributes", "categories", "hours",
]


# --------------------------------------------------------------------------- building blocks

def normalize_nested(records: DataFrame) -> DataFrame:
    """attributes and hours as compact JSON text (attributes that are not one JSON
    object pass unchanged). Absent columns are skipped."""
    out = records
    if "attributes" in out.columns:
        out = out.withColumn("attributes", compact_json_object("attributes"))
    if "hours" in out.columns:
        out = out.withColumn("hours", struct_to_json("hours"))
    return out


def remove_copies(records: DataFrame) -> DataFrame:
    """Drop rows equal in every column but line_no, keeping the smallest line_no."""
    return dedup_rows(records, LINE)


def file_order() -> list[Column]:
    return [F.col(LINE).asc()]


def name_order() -> list[Column]:
    """Name ascending by code point, nulls last, then line_no."""
    return [F.col("name").asc_nulls_last(), F.col(LINE).asc()]


def name_order_key() -> Column:
    """A single comparable value that sorts like :func:`name_order`."""
    return F.struct(F.col("name").isNull().alias("n0"), F.col("name").alias("n1"), F.col(LINE).alias("n2"))


def fill_natural_key(rows: DataFrame, match_nulls: bool = True) -> DataFrame:
    return K.backfill_by_natural_key(rows, ID, NATURAL_KEY, LINE, match_nulls)


def add_surrogates(rows: DataFrame, by_name: bool = False) -> DataFrame:
    order = name_order() if by_name else file_order()
    cols = ["name", LINE] if by_name else [LINE]
    return K.surrogate_key(rows, ID, LINE, order, cols, UNKNOWN_PREFIX)


def repair_keys(records: DataFrame) -> DataFrame:
    """Nested columns to JSON, copies dropped, ids filled by natural key, the rest
    given positional ``Unknown_n`` ids."""
    kept = remove_copies(normalize_nested(records))
    return add_surrogates(fill_natural_key(kept)).select(*records.columns)


def cleaned_city_first_seen(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """``(city, first_line_no, first_seen_rank)`` of cleaned, non-null cities.

    The first occurrence of a cleaned city is never a dropped copy (a copy has a larger
    line_no than the row it repeats), so the raw rows give the same answer as the
    de-duplicated ones without the copy-removal shuffle.
    """
    cleaned = rows.select(clean_label("city").alias("city"), (order if order is not None else F.col(LINE)).alias("_ord"))
    firsts = distinct_first_seen(cleaned, "city", "_ord", rank_col="first_seen_rank")
    return firsts.withColumnRenamed("first__ord", "first_line_no")


def city_mapping(rows: DataFrame, order: Column | None = None, cutoff: float = CITY_CUTOFF,
                 fraction: float | None = None, scorer: str = WEIGHTED) -> DataFrame:
    """``(city, canonical, score)`` for every cleaned city of ``rows``; checkpointed,
    because both the row recoding and any report reuse it."""
    firsts = cleaned_city_first_seen(rows, order)
    mapping = fuzzy_self_mapping(firsts, "city", "first_line_no", cutoff, fraction, scorer)
    return checkpoint(mapping)


def recode_cities(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """city cleaned, then replaced by its canonical spelling; null stays null."""
    cleaned = rows.withColumn("city", clean_label("city"))
    lookup = broadcast_if_small(
        mapping.select(F.col("city").alias("_from"), F.col("canonical").alias("_to")), CITY_BROADCAST_ROWS
    )
    joined = cleaned.join(lookup, F.col("city") == F.col("_from"), "left")
    return joined.withColumn("city", F.coalesce(F.col("_to"), F.col("city"))).select(*rows.columns)


def explode_categories(rows: DataFrame, keep_null: bool = False) -> DataFrame:
    sep = BARE_COMMA if keep_null else COMMA_SPACE
    return explode_list(rows, "categories", sep, keep_null=keep_null)


def clean_business(records: DataFrame, cutoff: float = CITY_CUTOFF, scorer: str = WEIGHTED,
                   match_nulls: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The cleaning pipeline without I/O. Returns the cleaned rows and its stages.

    ``cutoff`` and ``scorer`` decide which city spellings are one city; without ``match_nulls``
    a missing id is only filled between rows whose name, city and address are all present.
    """
    loaded = records
    normalized = normalize_nested(records)
    # Kept rows feed both the surrogate positions and the final rows; write them once to
    # the shared checkpoint folder so both read the same rows, even after executor loss.
    deduplicated = checkpoint(remove_copies(normalized))
    backfilled = fill_natural_key(deduplicated, match_nulls)
    surrogated = add_surrogates(backfilled)
    mapping = city_mapping(records, cutoff=cutoff, scorer=scorer)
    recoded = recode_cities(surrogated, mapping)
    exploded = explode_categories(recoded).select(*CLEANED_COLUMNS)
    stages = {
        "loaded": loaded,
        "deduplicated": deduplicated,
        "backfilled": backfilled,
        "surrogated": surrogated,
        "exploded": exploded,
    }
    return exploded, stages


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_business(business_records(spark, data_dir))[0]


# --------------------------------------------------------------------------- jobs

def business_cleaning(spark: SparkSession, data_dir: str, target: str | None = None,
                      report_target: str | None = None) -> DataFrame:
    """Clean the export end to end and write it as Parquet, replacing ``target``.

    Drops copies, repairs ids, unifies city spellings, writes one row per category,
    reads the written rows back and writes their validation report next to them.
    Returns the rows read back.
    """
    target = target or fresh_path(spark, "business_cleaning")
    cleaned, _ = clean_business(business_records(spark, data_dir))
    written = write_and_read_back(cleaned, target)
    sink_parquet(validation_report(written, "city"), report_target or target.rstrip("/") + "_validation")
    return written


def clean_export(spark: SparkSession, source: str, target: str | None = None, report_target: str | None = None,
                 cutoff: float = CITY_CUTOFF, scorer: str = WEIGHTED, match_nulls: bool = True) -> DataFrame:
    """Clean an export that arrives as JSON Lines and write it as Parquet, replacing ``target``.

    ``source`` holds one object per line with the columns of the business table but ``line_no``;
    the order of the lines decides which of several rows is the first. Otherwise the rules are
    those of :func:`business_cleaning`. ``cutoff`` is the least score at which two city
    spellings are one city, ``scorer`` the score (``weighted`` or plain ``ratio``), and
    ``match_nulls`` tells whether null matches null when ids are filled. Returns the written
    rows; their validation report is written next to them.
    """
    target = target or fresh_path(spark, "business_export")
    schema = StructType([field for field in BUSINESS_RECORDS.fields if field.name != LINE])
    cleaned, _ = clean_business(scan_numbered_jsonl(spark, source, schema, LINE), cutoff, scorer, match_nulls)
    written = write_and_read_back(cleaned.drop(LINE), target)
    sink_parquet(validation_report(written, "city"), report_target or target.rstrip("/") + "_validation")
    return written


def business_cleaning_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory variant: name order, whole-record fill, second copy removal,
    natural-key fill, surrogates by name order, bare-comma category split.

    Several later steps read the rows after each copy removal, so these are written once."""
    records = normalize_nested(business_records(spark, data_dir))
    first = write_and_read_back(remove_copies(records), fresh_path(spark, "without_copies"))
    strict = K.backfill_by_record(first, ID, LINE)
    second = write_and_read_back(remove_copies(strict), fresh_path(spark, "with_record_ids"))
    loose = fill_natural_key(second)
    surrogated = add_surrogates(loose, by_name=True)
    mapping = city_mapping(second, order=name_order_key())
    recoded = recode_cities(surrogated, mapping)
    return explode_categories(recoded, keep_null=True).select(*CLEANED_COLUMNS)


def key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies dropped, ids filled from the first matching record, the rest surrogate."""
    return repair_keys(business_records(spark, data_dir))


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies removed (raw text compared), first occurrence kept."""
    return remove_copies(business_records(spark, data_dir))


def id_backfill_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows; missing ids filled from the first row with equal name, city, address."""
    return fill_natural_key(business_records(spark, data_dir)).select(LINE, ID)


def id_backfill_whole_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows; missing ids filled from the first row equal in every other column."""
    return K.backfill_by_record(business_records(spark, data_dir), ID, LINE).select(LINE, ID)


def id_backfill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy removal, whole-record fill, copy removal again, natural-key fill."""
    first = remove_copies(business_records(spark, data_dir))
    second = remove_copies(K.backfill_by_record(first, ID, LINE))
    return fill_natural_key(second).select(LINE, ID)


def surrogate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies dropped; a missing id becomes Unknown_ plus the row's position."""
    return add_surrogates(remove_copies(business_records(spark, data_dir))).select(LINE, ID)


def duplicates_ignoring_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines that agree with another kept line on everything but the id."""
    kept = remove_copies(business_records(spark, data_dir))
    groups = K.duplicates_ignoring_key(kept, [ID, LINE], "group_size")
    return groups.select(LINE, ID, "name", "city", "address", F.col("group_size").cast("long"))


def primary_key_enforcement(spark: SparkSession, data_dir: str, kept_target: str | None = None,
                            conflicts_target: str | None = None) -> DataFrame:
    """One row per business_id of the repaired table, flagging ids held by differing
    lines. Writes the kept rows and the conflicting rows as tables."""
    repaired = checkpoint(repair_keys(business_records(spark, data_dir)))
    summary, kept, conflicts = K.enforce_primary_key(repaired, ID, LINE)
    sink_parquet(kept, kept_target or fresh_path(spark, "business_kept"))
    sink_parquet(conflicts, conflicts_target or fresh_path(spark, "business_conflicts"))
    return summary


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places (name, city, address) carrying more than one distinct business_id."""
    return K.natural_key_conflicts(business_records(spark, data_dir), ID, NATURAL_KEY)


def first_record_per_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor table: first line with an id for each name, city and address."""
    donors = K.first_donor_per_key(business_records(spark, data_dir), ID, NATURAL_KEY, LINE)
    return donors.select(*NATURAL_KEY, F.col("_donor_id").alias(ID), F.col(f"_donor_{LINE}").alias(LINE))


def city_label_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw city with its cleaned form."""
    raw = business_records(spark, data_dir).select(F.col("city").alias("raw_city")).where("raw_city IS NOT NULL").distinct()
    return raw.withColumn("clean_city", clean_label("raw_city"))


def city_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned cities in order of first appearance."""
    return cleaned_city_first_seen(business_records(spark, data_dir)).select("city", "first_line_no", "first_seen_rank")


def city_fuzzy_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned city mapped to its best earlier city at similarity 80 or more."""
    return city_mapping(business_records(spark, data_dir))


def approx_city_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city mapping from likely candidate pairs only (for large vocabularies)."""
    return city_mapping(business_records(spark, data_dir), fraction=approx_overlap_fraction(CITY_CUTOFF))


def city_merge_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city spelling that is merged into another, with what speaks for the merge.

    ``ratio`` is the plain similarity of both names, ``lines`` and ``canonical_lines`` count the
    lines without copies that carry them, and ``shared_state`` tells whether one state occurs
    with both. Merges with a low ratio and no shared state are likely to be wrong.
    """
    records = business_records(spark, data_dir)
    merged = city_mapping(records).where("city <> canonical")
    kept = remove_copies(records).select(clean_label("city").alias("city"), "state").where("city is not null")
    cities = kept.groupBy("city", "state").agg(F.count("*").alias("n")).groupBy("city").agg(F.sum("n").alias("lines"), F.collect_set("state").alias("states"))
    targets = cities.select(F.col("city").alias("canonical"), F.col("lines").alias("canonical_lines"), F.col("states").alias("canonical_states"))
    plain = scores_at_least(0.0, RATIO)(similarity_key("city"), similarity_key("canonical"))
    return merged.join(cities, "city").join(targets, "canonical").select(
        "city", "canonical", "score", plain.alias("ratio"), "lines", "canonical_lines", F.arrays_overlap("states", "canonical_states").alias("shared_state")
    )


def city_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept line's city recoded to its canonical cleaned spelling."""
    records = business_records(spark, data_dir)
    return recode_cities(remove_copies(records), city_mapping(records)).select(LINE, "city")


def city_mapping_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final target of each city's chain of one-hop mappings, with the hop count."""
    return resolve_chains(city_mapping(business_records(spark, data_dir)), "city", "canonical")


def category_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per category (split on comma-space; null as '')."""
    rows = business_records(spark, data_dir).select(LINE, "categories")
    return explode_list(rows, "categories", COMMA_SPACE, pos_col="pos").select(
        LINE, F.col("pos").cast("int"), F.col("categories").alias("category")
    )


def category_explode_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per category (split on bare commas; null kept as one null row)."""
    rows = business_records(spark, data_dir).select(LINE, "categories")
    return explode_list(rows, "categories", BARE_COMMA, pos_col="pos", keep_null=True).select(
        LINE, F.col("pos").cast("int"), F.col("categories").alias("category")
    )


def category_fuzzy_mapping(spark: SparkSession, data_dir: str, cutoff: float = CITY_CUTOFF) -> DataFrame:
    """Each cleaned category label mapped to its best-scoring earlier label (first seen by
    line_no, then list position) at similarity ``cutoff`` or more, else to itself, exactly
    as cities are unified. Labels are split on every comma, so a list written without
    spaces yields its labels rather than one long pseudo-label. Returns
    ``(category, canonical, score)``."""
    rows = business_records(spark, data_dir).select(LINE, "categories")
    pieces = explode_list(rows, "categories", BARE_COMMA, pos_col="pos")
    # First seen by line, then by position in the line's list: a total order.
    ordered = pieces.where(F.col("categories") != "").withColumn("_seen", F.struct(LINE, "pos"))
    firsts = distinct_first_seen(ordered, "categories", "_seen")
    mapping = fuzzy_self_mapping(firsts, "categories", "first__seen", cutoff)
    return mapping.withColumnRenamed("categories", "category")


def attribute_json_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """attributes and hours as compact JSON text."""
    return normalize_nested(business_records(spark, data_dir)).select(LINE, "attributes", "hours")


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities of the cleaned output, ranked in code-point order, null last."""
    return sorted_distinct(cleaned_rows(spark, data_dir), "city", "rank")


def cleaned_business_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and the distinct city count of the cleaned rows."""
    return validation_report(cleaned_rows(spark, data_dir), "city")


def distinct_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city spellings: raw, cleaned and after fuzzy unification."""
    records = business_records(spark, data_dir)
    mapping = city_mapping(records)
    lookup = broadcast_if_small(mapping.select(F.col("city").alias("clean"), "canonical"), CITY_BROADCAST_ROWS)
    cleaned = records.select(F.col("city").alias("raw"), clean_label("city").alias("clean"))
    return cleaned.join(lookup, "clean", "left").agg(
        F.count_distinct("raw").cast("long").alias("raw_cities"),
        F.count_distinct("clean").cast("long").alias("clean_cities"),
        F.count_distinct("canonical").cast("long").alias("canonical_cities"),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing ids after each stage of the cleaning pipeline."""
    _, stages = clean_business(business_records(spark, data_dir))
    return _stage_counts(list(stages.items()), ID)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned categories with their row and business counts."""
    return (
        cleaned_rows(spark, data_dir)
        .groupBy(F.col("categories").alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("businesses"))
        .select("category", F.col("rows").cast("long"), F.col("businesses").cast("long"))
    )


def businesses_per_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses per cleaned city and category."""
    return (
        cleaned_rows(spark, data_dir)
        .groupBy("city", F.col("categories").alias("category"))
        .agg(F.count_distinct(ID).cast("long").alias("businesses"))
    )


def approx_distinct_businesses_per_city(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct businesses per cleaned city."""
    return (
        cleaned_rows(spark, data_dir)
        .groupBy("city")
        .agg(F.approx_count_distinct(ID, rsd).cast("double").alias("businesses"))
    )


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical city: raw and cleaned spellings folded into it, and lines."""
    records = business_records(spark, data_dir)
    kept = remove_copies(records).select(LINE, F.col("city").alias("raw_city"), clean_label("city").alias("clean_city"))
    mapping = city_mapping(records)
    lookup = broadcast_if_small(mapping.select(F.col("city").alias("clean_city"), "canonical"), CITY_BROADCAST_ROWS)
    joined = kept.where(F.col("raw_city").isNotNull()).join(lookup, "clean_city", "left")
    return (
        joined.groupBy(F.coalesce("canonical", "clean_city").alias("city"))
        .agg(
            F.count_distinct("raw_city").cast("long").alias("raw_spellings"),
            F.count_distinct("clean_city").cast("long").alias("clean_spellings"),
            F.count(F.lit(1)).cast("long").alias("lines"),
        )
    )


def business_quality_checks(spark: SparkSession, data_dir: str, passed_target: str | None = None,
                            failed_target: str | None = None) -> DataFrame:
    """Check the cleaned table's promises, write passing and failing rows, report per rule."""
    cleaned = checkpoint(cleaned_rows(spark, data_dir))
    rules = {
        "business_id_present": not_null(ID),
        "name_present": not_null("name"),
        "city_present": not_null("city"),
        "address_present": not_null("address"),
        "single_category": ~F.col("categories").contains(","),
    }
    passed, failed, report = quality_checks(cleaned, rules)
    sink_parquet(passed, passed_target or fresh_path(spark, "business_passed"))
    sink_parquet(failed, failed_target or fresh_path(spark, "business_failed"))
    return report


def entity_of_lines(kept: DataFrame) -> DataFrame:
    """``(line_no, component, component_size)``: lines linked by a shared id or a shared full
    name, city and address, directly or through others; the component is its smallest line."""
    place = F.col("name").isNotNull() & F.col("city").isNotNull() & F.col("address").isNotNull()
    links = [
        ("id", F.struct(F.col(ID)), F.col(ID).isNotNull()),
        ("place", F.struct(*[F.col(c) for c in NATURAL_KEY]), place),
    ]
    return components_by_key(kept, LINE, links)


def business_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines grouped into entities linked by a shared id or a shared full
    name, city and address (connected components)."""
    kept = checkpoint(remove_copies(business_records(spark, data_dir)).select(LINE, ID, *NATURAL_KEY))
    return entity_of_lines(kept).select(LINE, F.col("component").alias("entity_id"), F.col("component_size").cast("long").alias("entity_size"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_ALL = ", ".join(_sql.BUSINESS_COLUMNS)

EXACT_DUPLICATE_REMOVAL_SQL = f"SELECT {_ALL} FROM ({_sql.kept_rows('business_records')})"

ID_BACKFILL_NATURAL_KEY_SQL = f"SELECT line_no, business_id FROM ({_sql.natural_key_fill('SELECT * FROM business_records')})"

ID_BACKFILL_WHOLE_RECORD_SQL = f"SELECT line_no, business_id FROM ({_sql.record_fill('SELECT * FROM business_records')})"

SURROGATE_BUSINESS_IDS_SQL = f"SELECT line_no, business_id FROM ({_sql.surrogates(_sql.kept_rows('business_records'))})"

ID_BACKFILL_CASCADE_SQL = (
    "SELECT line_no, business_id FROM ("
    + _sql.natural_key_fill(_sql.kept_rows("(" + _sql.record_fill(_sql.kept_rows("business_records")) + ")"))
    + ")"
)

KEY_REPAIR_SQL = (
    f"SELECT {_ALL} FROM ("
    + _sql.surrogates(_sql.natural_key_fill(_sql.kept_rows("(" + _sql.normalized_business() + ")")))
    + ")"
)

PRIMARY_KEY_ENFORCEMENT_SQL = f"""
WITH kr AS ({KEY_REPAIR_SQL}),
variants AS (SELECT business_id, count(*) AS variants FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM kr) GROUP BY business_id),
agg AS (SELECT business_id, min(line_no) AS kept_line_no, count(*) AS rows FROM kr GROUP BY business_id)
SELECT a.business_id, a.kept_line_no, a.rows, v.variants, v.variants >= 2 AS conflict
FROM agg a JOIN variants v USING (business_id)
"""

DUPLICATES_IGNORING_ID_SQL = f"""
WITH kept AS ({_sql.kept_rows('business_records')}),
g AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(_sql.OTHER_COLUMNS)}) AS group_size FROM kept)
SELECT line_no, business_id, name, city, address, group_size FROM g WHERE group_size >= 2
"""

NATURAL_KEY_CONFLICTS_SQL = """
SELECT name, city, address, count(DISTINCT business_id) AS n_ids,
       list_sort(list_distinct(list(business_id))) AS business_ids, count(*) AS lines
FROM business_records GROUP BY name, city, address HAVING count(DISTINCT business_id) >= 2
"""

FIRST_RECORD_PER_NATURAL_KEY_SQL = """
SELECT name, city, address, arg_min(business_id, line_no) AS business_id, min(line_no) AS line_no
FROM business_records WHERE business_id IS NOT NULL GROUP BY name, city, address
"""

CITY_LABEL_CLEANING_SQL = f"""
SELECT raw_city, {_sql.clean_label('raw_city')} AS clean_city
FROM (SELECT DISTINCT city AS raw_city FROM business_records WHERE city IS NOT NULL)
"""

CITY_FIRST_SEEN_SQL = f"""
WITH c AS (SELECT {_sql.clean_label('city')} AS city, min(line_no) AS first_line_no
           FROM business_records WHERE city IS NOT NULL GROUP BY 1)
SELECT city, first_line_no, row_number() OVER (ORDER BY first_line_no, city) AS first_seen_rank FROM c
"""

CATEGORY_EXPLODE_SQL = f"""
WITH s AS (SELECT line_no, string_split(coalesce(categories, ''), ', ') AS parts FROM business_records),
p AS (SELECT line_no, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS piece FROM s)
SELECT line_no, CAST(pos AS INTEGER) AS pos, {_sql.title(_sql.strip('piece'))} AS category FROM p
"""

CATEGORY_EXPLODE_KEEP_NULL_SQL = f"""
WITH s AS (SELECT line_no, string_split(categories, ',') AS parts FROM business_records WHERE categories IS NOT NULL),
p AS (SELECT line_no, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS piece FROM s)
SELECT line_no, CAST(pos AS INTEGER) AS pos, {_sql.title(_sql.strip('piece'))} AS category FROM p
UNION ALL
SELECT line_no, 0 AS pos, NULL AS category FROM business_records WHERE categories IS NULL
"""

ATTRIBUTE_JSON_NORMALIZATION_SQL = f"SELECT line_no, attributes, hours FROM ({_sql.normalized_business()})"
