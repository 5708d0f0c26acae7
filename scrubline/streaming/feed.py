"""Structured Streaming ingestion of the business feed.

Both jobs read the feed folder as a file stream, parse and validate bodies exactly like
the batch staging job, and keep their progress in a checkpoint folder, so a restart
after a stop neither loses nor repeats rows. ``trigger(availableNow=True)`` processes
everything present and stops; a long-running deployment uses a processing-time trigger
with the same code.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.text import clean_label
from scrubline.operators.joins import broadcast_if_small
from scrubline.plans.business import city_mapping
from scrubline.plans.feed import STAGED_COLUMNS, accepted, latest_per_business, parse_feed, rejected
from scrubline.session import fresh_path
from scrubline.sources.tables import BUSINESS_FEED, business_records, table_path



def as_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source needs a folder or a glob
    and rejects a single file given by name."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of deliveries; ``source`` is a Parquet file or folder."""
    reader = spark.readStream.schema(BUSINESS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(source))


# --------------------------------------------------------------------------- redelivery rule

def drop_redeliveries(staged: DataFrame) -> DataFrame:
    """Batch form of the redelivery rule: a delivery is dropped when an earlier accepted
    delivery with an identical body was received at most 24 hours before it."""
    w = Window.partitionBy("body").orderBy("received_at", "delivery_id")
    prev = F.lag("received_at").over(w)
    gap_ok = prev.isNull() | (F.col("received_at") > prev + F.expr("INTERVAL 24 HOURS"))
    return staged.withColumn("_keep", gap_ok).where("_keep").drop("_keep")


def clean_and_map_cities(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Clean city text, then take the canonical spelling where the cleaned value is known."""
    lookup = broadcast_if_small(mapping.select(F.col("city").alias("_from"), F.col("canonical").alias("_to")))
    cleaned = rows.withColumn("city", clean_label("city"))
    return cleaned.join(lookup, F.col("city") == F.col("_from"), "left").withColumn(
        "city", F.coalesce(F.col("_to"), F.col("city"))
    ).drop("_from", "_to")


def _staged_with_body(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*STAGED_COLUMNS, "body")


def ingest_batch(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """The ingest rules applied to a whole table at once (the reference result the
    stream must reproduce)."""
    deduped = drop_redeliveries(_staged_with_body(parse_feed(feed)))
    return clean_and_map_cities(deduped, mapping).select(*STAGED_COLUMNS)


class IngestSink:
    """Micro-batch writer of the ingest stream.

    For each batch: rejected deliveries go to ``quarantine/batch=<id>``; accepted ones are
    compared with the previous delivery of the same body (earlier in the batch, or the
    last receipt kept in the recent-bodies table), redeliveries within 24 hours are
    dropped, cities are mapped, and the rest is written to ``target/batch=<id>``. The
    recent-bodies table is rewritten as version ``v<id>`` holding only bodies received in
    the last 24 hours, since deliveries arrive in receipt order and older entries can no
    longer cause a drop. Every write replaces its batch's folder, so a replayed batch
    after a restart gives the same files: no loss, no repeats.
    """

    def __init__(self, mapping: DataFrame, target: str, quarantine: str, state: str):
        self.mapping = mapping
        self.target = target.rstrip("/")
        self.quarantine = quarantine.rstrip("/")
        self.state = state.rstrip("/")

    def _recent(self, spark: SparkSession, batch_id: int) -> DataFrame:
        # Every batch leaves a version, so a missing one is lost state and must stop the stream.
        if batch_id > 0:
            return spark.read.schema("body string, last_received timestamp").parquet(f"{self.state}/v{batch_id - 1}")
        return spark.createDataFrame([], "body string, last_received timestamp")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds several writes; parse it once.
        parsed = parse_feed(batch).persist()
        rejected(parsed).write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        staged = _staged_with_body(parsed)
        recent = self._recent(spark, batch_id)
        w = Window.partitionBy("body").orderBy("received_at", "delivery_id")
        prev = F.coalesce(F.lag("received_at").over(w), F.col("last_received"))
        flagged = staged.join(recent, "body", "left").withColumn(
            "_keep", prev.isNull() | (F.col("received_at") > prev + F.expr("INTERVAL 24 HOURS"))
        )
        kept = clean_and_map_cities(flagged.where("_keep"), self.mapping).select(*STAGED_COLUMNS)
        kept.write.mode("overwrite").parquet(f"{self.target}/batch={batch_id}")
        newest = staged.agg(F.max("received_at")).first()[0]
        receipts = staged.groupBy("body").agg(F.max("received_at").alias("last_received"))
        merged = recent.unionByName(receipts).groupBy("body").agg(F.max("last_received").alias("last_received"))
        if newest is not None:
            merged = merged.where(F.col("last_received") >= F.lit(newest) - F.expr("INTERVAL 24 HOURS"))
        merged.write.mode("overwrite").parquet(f"{self.state}/v{batch_id}")
        parsed.unpersist()


def start_ingest(spark: SparkSession, source: str, mapping: DataFrame, target: str, quarantine: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the running query."""
    sink = IngestSink(mapping, target, quarantine, f"{checkpoint_dir}/recent_bodies")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        read_feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows written by the ingest stream so far."""
    from scrubline.plans.feed import STAGED_SCHEMA

    return spark.read.schema(STAGED_SCHEMA).option("basePath", target).parquet(target).select(*STAGED_COLUMNS)


def business_feed_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                         quarantine: str | None = None, checkpoint_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a cleaned Parquet folder and return the folder's rows.

    The city mapping is built in batch from the business records and joined to each
    micro-batch as a static, size-checked broadcast side.
    """
    target = target or fresh_path(spark, "feed_ingested")
    quarantine = quarantine or fresh_path(spark, "feed_ingest_quarantine")
    checkpoint_dir = checkpoint_dir or fresh_path(spark, "feed_ingest_checkpoint")
    mapping = city_mapping(business_records(spark, data_dir))
    start_ingest(spark, source or table_path(data_dir, "business_feed"), mapping, target, quarantine,
                 checkpoint_dir, max_files_per_trigger).awaitTermination()
    return read_ingested(spark, target)


# --------------------------------------------------------------------------- latest state

class LatestStateTable:
    """A table keyed by business_id holding the latest accepted delivery per business.

    Each micro-batch writes a complete new version ``v<batch_id>`` from the previous
    version and the batch, then records it in ``current``. Replaying a batch after a
    failure rewrites the same version from the same inputs, so the result is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = None

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/v{batch_id}"

    def _read_if_present(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        pointer = self._read_if_present(f"{self.path}/current")
        row = None if pointer is None else pointer.first()
        return None if row is None else int(row["batch_id"])

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self._version(version))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_per_business(batch.select(*STAGED_COLUMNS)).select(*_STATE_COLUMNS)
        # Always build on the version of the previous batch, so a replayed batch never
        # reads the folder it is about to replace. If that version is lost, the stream stops.
        previous = self.spark.read.parquet(self._version(batch_id - 1)) if batch_id > 0 else None
        merged = latest if previous is None else latest_per_business(
            previous.select(*STAGED_COLUMNS).unionByName(latest.select(*STAGED_COLUMNS))
        ).select(*_STATE_COLUMNS)
        merged.write.mode("overwrite").parquet(self._version(batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{self.path}/current")


_STATE_COLUMNS = ["business_id"] + [c for c in STAGED_COLUMNS if c != "business_id"]


def feed_latest_state_stream(spark: SparkSession, data_dir: str, state_path: str | None = None,
                             checkpoint_dir: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and upsert each micro-batch into the latest-state table; returns
    the table after all available deliveries."""
    state_path = state_path or fresh_path(spark, "feed_latest_state")
    checkpoint_dir = checkpoint_dir or fresh_path(spark, "feed_latest_state_checkpoint")
    table = LatestStateTable(spark, state_path)
    parsed = parse_feed(read_feed_stream(spark, source or table_path(data_dir, "business_feed"), max_files_per_trigger))
    query = (
        accepted(parsed).writeStream.foreachBatch(table.upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = table.read()
    if state is None:
        empty = accepted(parse_feed(spark.createDataFrame([], BUSINESS_FEED)))
        return latest_per_business(empty).select(*_STATE_COLUMNS)
    return state.select(*_STATE_COLUMNS)


def latest_state_batch(feed: DataFrame) -> DataFrame:
    """The latest-state rule applied to a whole table at once."""
    return latest_per_business(accepted(parse_feed(feed))).select(*_STATE_COLUMNS)
