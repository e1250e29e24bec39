"""Streaming scoring of requests against fixed latest-value feature tables.

A stream-static left join attaches the features, the fitted pipeline scores
the rows inside the streaming query, and the file sink's commit log makes the
response table exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame


def start_scoring(requests: DataFrame, model: PipelineModel, version: str | None, latest: list,
                  responses_path: str, checkpoint: str, available_now: bool = False):
    from cartwheel.plans.model import score

    scored = score(requests, model, version, latest)
    writer = (scored.writeStream.format("parquet").option("path", responses_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
