"""Streaming one-minute endpoint metrics.

A streaming aggregate keyed by endpoint, variant, metric and minute, in update
mode and without a watermark: no datapoint is ever dropped as late, and a
minute that gets more data is emitted again with its new mean and count.  The
state store holds one small row per key; the result table is upserted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.canary import minute_averages
from cartwheel.streaming.tables import start_keyed_aggregate

MINUTE_KEYS = ["endpoint_name", "variant_name", "metric_name", "minute"]


def start_minute_metrics(metrics: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    return start_keyed_aggregate(minute_averages(metrics), MINUTE_KEYS, table_path, checkpoint, available_now)
