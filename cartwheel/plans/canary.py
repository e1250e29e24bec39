"""Canary deployment check jobs over endpoint metric datapoints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import canary
from cartwheel.runtime import work_path
from cartwheel.sources.tables import read_named

log = logging.getLogger(__name__)

BAKE_MINUTES = 15

# Reference SQL (DuckDB).
VARIANT_MINUTE_METRICS_SQL = """
WITH e AS (SELECT endpoint_name, max(ts) AS end_ts FROM endpoint_metrics GROUP BY 1)
SELECT m.endpoint_name, variant_name, metric_name,
       date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute, avg(value) AS avg_value, count(*) AS datapoints
FROM endpoint_metrics m JOIN e USING (endpoint_name)
WHERE value IS NOT NULL AND ts >= end_ts - INTERVAL 15 MINUTE AND ts <= end_ts
GROUP BY 1, 2, 3, 4
"""

CANARY_VERDICT_SQL = """
WITH e AS (SELECT endpoint_name, max(ts) AS end_ts FROM endpoint_metrics GROUP BY 1),
m AS (SELECT m.endpoint_name, variant_name, metric_name,
             date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute, avg(value) AS avg_value
      FROM endpoint_metrics m JOIN e USING (endpoint_name)
      WHERE value IS NOT NULL AND ts >= end_ts - INTERVAL 15 MINUTE AND ts <= end_ts
      GROUP BY 1, 2, 3, 4),
v AS (SELECT endpoint_name,
        coalesce(arg_max(avg_value, minute) FILTER (WHERE variant_name = 'champion' AND metric_name = 'ModelLatency'), 0.0) AS champion_latency,
        coalesce(arg_max(avg_value, minute) FILTER (WHERE variant_name = 'challenger' AND metric_name = 'ModelLatency'), 0.0) AS challenger_latency,
        coalesce(arg_max(avg_value, minute) FILTER (WHERE variant_name = 'challenger' AND metric_name = 'Invocation5XXErrors'), 0.0) AS challenger_errors,
        count(*) FILTER (WHERE variant_name = 'challenger' AND metric_name IN ('ModelLatency', 'Invocation5XXErrors')) > 0 AS has_data
      FROM m GROUP BY endpoint_name)
SELECT *, NOT (challenger_latency > 1.10 * champion_latency OR challenger_errors > 0.01) AS healthy FROM v
"""


def _metrics(spark, tables_dir):
    return read_named(spark, tables_dir, "endpoint_metrics")


def variant_minute_metrics(spark: SparkSession, tables_dir: str, bake_minutes: int = BAKE_MINUTES) -> DataFrame:
    """Minute averages over each endpoint's trailing bake window."""
    return canary.variant_minute_metrics(_metrics(spark, tables_dir), bake_minutes)


def canary_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health verdict per endpoint from the bake-window minute averages."""
    return canary.canary_verdict(canary.variant_minute_metrics(_metrics(spark, tables_dir), BAKE_MINUTES))


class CanaryFailed(RuntimeError):
    """Raised when an endpoint's challenger is unhealthy and the caller asked to fail."""


def analyze_canary(spark: SparkSession, tables_dir: str, minutes_path: str | None = None,
                   fail_on_unhealthy: bool = False) -> DataFrame:
    """Canary job: write the minute averages, then decide each endpoint's health.

    Unhealthy endpoints are logged; with ``fail_on_unhealthy`` the job raises
    :class:`CanaryFailed` so a scheduler can roll the deployment back.
    """
    minutes_path = minutes_path or work_path(spark, "canary_minutes")
    canary.variant_minute_metrics(_metrics(spark, tables_dir), BAKE_MINUTES) \
        .write.mode("errorifexists").parquet(minutes_path)
    verdict = canary.canary_verdict(spark.read.parquet(minutes_path))
    bad = [r["endpoint_name"] for r in verdict.filter(~F.col("healthy")).select("endpoint_name").collect()]
    if bad:
        log.warning("unhealthy canary endpoints: %s", ", ".join(bad))
        if fail_on_unhealthy:
            raise CanaryFailed(f"unhealthy endpoints: {', '.join(bad)}")
    return verdict
