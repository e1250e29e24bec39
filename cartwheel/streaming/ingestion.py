"""Continuous ingestion: validate, enrich, publish and quarantine transport records.

One ``foreachBatch`` runs the batch operators of :mod:`cartwheel.operators.ingest`
on each micro-batch and writes three outputs keyed by batch id: processed
events (the table form of the downstream stream), quarantined rejects and
per-batch counts.  A bad record only becomes a reject; a sink error fails the
batch, which Spark retries from the checkpoint.  Events and messages of a batch appear
whole and only once; the retry replaces the batch's rejects and counts.  So another stream can
read the messages without loss or repeats, such as the session features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_day
from cartwheel.operators import ingest
from cartwheel.sources.sinks import publish_batch, read_batch, write_batch


def make_batch_writer(events_path: str, topic_path: str, quarantine_path: str, counts_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.check_records(batch).persist()
        try:
            processed = ingest.processed_events(checked)
            publish_batch(processed, events_path, batch_id)
            # Messages are built from the rows just written, so they carry the same ids and clock.
            written = read_batch(batch.sparkSession, events_path, batch_id, processed.schema)
            publish_batch(ingest.to_messages(written), topic_path, batch_id)
            rejects = checked.filter(~F.col("is_valid")).select(
                "sequence_number", "arrival_timestamp", "data", "reject_reason",
                ingest.reject_class(F.col("reject_reason")).alias("reject_class"))
            write_batch(rejects, quarantine_path, batch_id)
            write_batch(ingest.ingestion_summary(checked), counts_path, batch_id)
        finally:
            checked.unpersist()

    return write


def start_ingestion(raw: DataFrame, events_path: str, topic_path: str, quarantine_path: str, counts_path: str,
                    checkpoint: str, available_now: bool = False):
    """Start continuous ingestion over a stream of transport records."""
    writer = (raw.writeStream.foreachBatch(make_batch_writer(events_path, topic_path, quarantine_path, counts_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts(raw: DataFrame) -> DataFrame:
    """Running counts per UTC day of arrival: records, valid, rejected (a streaming aggregate)."""
    checked = ingest.check_records(raw)
    return (checked.groupBy(utc_day("arrival_timestamp").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_valid")).alias("valid"),
                 F.count_if(~F.col("is_valid")).alias("rejected")))
