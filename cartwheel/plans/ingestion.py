"""Batch ingestion jobs over transport records: checks, quarantine, publish, archive, backfill.

The streaming job (:mod:`cartwheel.streaming.ingestion`) runs the same
operators per micro-batch; these jobs serve reruns, reports and recovery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import instant, utc_hour
from cartwheel.operators import ingest
from cartwheel.runtime import checkpoint_root, work_path
from cartwheel.sources.tables import read_named

ARCHIVE_SCHEMA = "value string, year string, month string, day string, hour string"
BACKFILL_START = "2026-01-01T00:00:00Z"
BACKFILL_END = "2026-01-08T00:00:00Z"


def _raw(spark, tables_dir):
    return read_named(spark, tables_dir, "raw_records")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded text of every record and whether it holds one JSON object."""
    return (ingest.decode_records(_raw(spark, tables_dir))
            .select("sequence_number", "arrival_timestamp", "payload", "is_json_object"))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity verdict and reject reason for every record."""
    return (ingest.check_records(_raw(spark, tables_dir))
            .select("sequence_number", "arrival_timestamp", "is_valid", "reject_reason"))


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with a processing id and server timestamp."""
    processed, _ = ingest.ingest(_raw(spark, tables_dir))
    return processed


def ingestion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of records, valid, undecodable and invalid."""
    return ingest.ingestion_summary(ingest.check_records(_raw(spark, tables_dir)))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per reject class and exact reason, to see which client bug dominates."""
    checked = ingest.check_records(_raw(spark, tables_dir)).filter(~F.col("is_valid"))
    return (checked.groupBy(ingest.reject_class(F.col("reject_reason")).alias("reject_class"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("records")))


def load_id(records: DataFrame) -> str:
    """A name for a load that follows from its records, payloads aside: the same load has the same name when it runs again."""
    columns = [c for c in records.columns if c != "data"]
    rows, digest = records.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{rows}-{digest or 0}"


def _write_load(records: DataFrame, load: str, path: str, folders: list[str], fmt: str, **options) -> None:
    """Write one load into a ``load=`` folder below each of its ``folders``; running it again replaces them."""
    (records.withColumn("load", F.lit(load)).write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options)
     .partitionBy(*folders, "load").format(fmt).save(path))


def quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected records partitioned by arrival hour and reject class.  The same rejects written again replace themselves."""
    hour_key = F.date_format(utc_hour("arrival_timestamp"), "yyyy-MM-dd'T'HH")
    _write_load(rejects.withColumn("arrival_hour", hour_key).hint("rebalance", "arrival_hour", "reject_class"), load_id(rejects), path,
                ["arrival_hour", "reject_class"], "parquet")


def reject_report_by_hour(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the rejects and count them per arrival hour and reject class."""
    quarantine_path = quarantine_path or work_path(spark, "quarantine")
    _, rejects = ingest.ingest(_raw(spark, tables_dir))
    # One reliable copy of the rejects feeds both the quarantine and the counts.
    checkpoint_root(spark)
    rejects = rejects.checkpoint(eager=True)
    quarantine(rejects, quarantine_path)
    return (rejects.groupBy(utc_hour("arrival_timestamp").alias("arrival_hour"), "reject_class")
            .agg(F.count(F.lit(1)).alias("records")))


def publish(processed: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Write messages as the ``batch_id`` partition of the topic folder, replacing a retried batch."""
    (ingest.to_messages(processed).withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(topic_path))


def publish_processed_events(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Ingest the records and publish processed events as JSON messages keyed by session id."""
    topic_path = topic_path or work_path(spark, "processed_topic")
    processed, _ = ingest.ingest(_raw(spark, tables_dir))
    publish(processed, topic_path)
    return read_topic(spark, topic_path).select("key", "value")


def read_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    """Published messages; none if no event was valid so far."""
    return spark.read.schema("key string, value string, batch_id int").parquet(topic_path)


def archive(raw: DataFrame, path: str) -> None:
    """Store raw ``data`` unchanged as GZIP text under year=/month=/day=/hour= of arrival.

    A record that cannot be stored as one text line (it holds a line break) is
    written instead to the ``_errors`` tree under the same hourly layout, as a
    JSON line, so nothing is lost.  Each load has a folder of its own in every hour, and
    archiving the same records again replaces those folders.
    """
    hours, load, broken = ["year", "month", "day", "hour"], load_id(raw), Observation()
    parts = ingest.archive_columns(F.col("arrival_timestamp"))
    one_line = ~F.col("data").rlike("[\\r\\n]")
    # Rebalance on the hour folders: AQE packs small hours together and splits a
    # heavy hour over several tasks, so no single task writes a hot hour alone.
    laid_out = (raw.select(F.col("data"), one_line.alias("_ok"), *[c.alias(k) for k, c in parts.items()])
                .observe(broken, F.count_if(~F.col("_ok")).alias("records")).hint("rebalance", *hours))
    _write_load(laid_out.filter("_ok").select(F.col("data").alias("value"), *hours), load, path, hours, "text", compression="gzip")
    if broken.get["records"]:
        errors = laid_out.filter(~F.col("_ok")).select(F.to_json(F.struct("data")).alias("value"), *hours)
        _write_load(errors, load, f"{path}/_errors", hours, "text", compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines with their folder values as zero-padded strings."""
    return spark.read.schema(ARCHIVE_SCHEMA).text(path)


def archive_raw_records(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive every raw record and return the archive read back."""
    archive_path = archive_path or work_path(spark, "raw_archive")
    archive(_raw(spark, tables_dir), archive_path)
    return read_archive(spark, archive_path).select("year", "month", "day", "hour", F.col("value").alias("data"))


def _hour_key(value) -> str:
    return instant(value).strftime("%Y%m%d%H")


def backfill(spark: SparkSession, archive_path: str, start, end, quarantine_path: str | None = None,
             clock: datetime | None = None) -> DataFrame:
    """Re-ingest archived lines of hour folders in ``[start, end)``.

    The hour filter uses only the folder columns, so Spark prunes the other
    folders and never opens them.  Rejected lines are written to ``quarantine_path``.
    """
    key = F.concat("year", "month", "day", "hour")
    lines = read_archive(spark, archive_path).filter(
        (key >= F.lit(_hour_key(start))) & (key < F.lit(_hour_key(end))))
    checked = ingest.check_records(lines, "value")
    if quarantine_path:
        rejects = checked.filter(~F.col("is_valid")).select(F.col("value").alias("data"), "reject_reason", "year", "month", "day", "hour")
        _write_load(rejects, f"backfill-{_hour_key(start)}-{_hour_key(end)}", quarantine_path, ["year", "month", "day", "hour"], "parquet")
    return ingest.processed_events(checked, clock)


def backfill_from_archive(spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                          archive_path: str | None = None) -> DataFrame:
    """Archive the raw records, then rebuild processed events from the archived hours in range."""
    archive_path = archive_path or work_path(spark, "raw_archive")
    archive(_raw(spark, tables_dir), archive_path)
    return backfill(spark, archive_path, start, end, quarantine_path=work_path(spark, "backfill_rejects"))


def parse_event_stream(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish processed events, then parse the messages into session-job input."""
    topic_path = topic_path or work_path(spark, "processed_topic")
    processed, _ = ingest.ingest(_raw(spark, tables_dir))
    publish(processed, topic_path)
    return ingest.parse_messages(read_topic(spark, topic_path))


def append_silver_events(raw: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Add the valid events of ``raw`` that the silver table at ``path`` lacks, and return the table.

    Of records with one ``event_id`` the first to arrive counts (then the
    smallest sequence number), so redelivered records change nothing and loads
    cut by arrival time give the table of one load.  Purchases carry the list
    price of their product.
    """
    spark = raw.sparkSession
    fields = ["event_type", "user_id", "session_id", "product_id", "client_timestamp", "arrival_timestamp"]
    first = (ingest.check_records(raw).where("is_valid").groupBy("event_id")
             .agg(F.min_by(F.struct(*fields), F.struct("arrival_timestamp", "sequence_number")).alias("e"))
             .select("event_id", "e.*"))
    prices = products.groupBy("product_id").agg(F.max("list_price").alias("list_price"))
    events = first.join(prices, "product_id", "left").select(
        "event_id", "event_type", "user_id", "session_id", "product_id",
        F.when(F.col("event_type") == "purchase", F.col("list_price")).alias("price"),
        F.col("client_timestamp").alias("event_timestamp"), F.col("arrival_timestamp").alias("server_timestamp"))
    stored = spark.read.schema(events.schema)
    events.limit(0).write.mode("append").parquet(path)
    events.join(stored.parquet(path).select("event_id"), "event_id", "left_anti").write.mode("append").parquet(path)
    return stored.parquet(path)


def build_silver_events(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The clean event table of the batch feature jobs: valid, one row per event, typed and priced."""
    return append_silver_events(_raw(spark, tables_dir), read_named(spark, tables_dir, "products"),
                                path or work_path(spark, "silver_events"))
