"""Upsert a stream of feature updates into a latest-value table.

Each micro-batch is reduced to its newest row per key, then merged into the
hash-bucketed table; only touched buckets are rewritten.  The merge keeps the
newer row by the view's order (event time, then the counts, which only grow),
so replays, repeated rows and batch sizes do not change the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.store import FeatureView, LatestValueTable, latest_per_key


def start_upsert(updates: DataFrame, view: FeatureView, table_path: str, checkpoint: str,
                 available_now: bool = False):
    schema = updates.select(*view.columns).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        table = LatestValueTable(batch.sparkSession, table_path, view, schema)
        table.merge(latest_per_key(batch.select(*view.columns), view), batch=0)

    writer = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
