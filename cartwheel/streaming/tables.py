"""Keyed result tables for streaming aggregates in update mode.

Each micro-batch carries the new values of the keys it changed; the table
keeps one row per key and replaces a key's row with the batch's row.  Rows
are hash-bucketed on the key, and only touched buckets are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.update_log import UpdateLog


class KeyedTable:
    """One row per key, the last batch's values winning."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.keys = keys
        self.log = UpdateLog(spark, path, keys, self._newest)

    def _newest(self, rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_r"))
                .select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))

    def read(self) -> DataFrame | None:
        stored = self.log.read()
        return None if stored is None else stored.drop("_batch")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``updates`` (one row per key) with the batch's values."""
        self.log.add(updates.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")))


def start_keyed_aggregate(aggregate: DataFrame, keys: list[str], table_path: str, checkpoint: str,
                          available_now: bool = False):
    """Run a streaming aggregate in update mode into a :class:`KeyedTable`."""
    table = KeyedTable(aggregate.sparkSession, table_path, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
