"""Canary analysis over endpoint metric datapoints.

The bake window ends at each endpoint's latest datapoint.  That end is a
grouped ``max`` (a table with one row per endpoint) joined back, rather than a
window over all of an endpoint's rows, so a busy endpoint is not sorted in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_minute

LATENCY = "ModelLatency"
ERRORS = "Invocation5XXErrors"


def minute_averages(metrics: DataFrame) -> DataFrame:
    """One-minute mean and count per endpoint, variant, metric; null values ignored."""
    return (metrics.filter(F.col("value").isNotNull())
            .groupBy("endpoint_name", "variant_name", "metric_name", utc_minute("ts").alias("minute"))
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("datapoints")))


def variant_minute_metrics(metrics: DataFrame, bake_minutes: int = 15) -> DataFrame:
    """Minute averages inside ``[end - bake, end]``, end being each endpoint's latest ``ts``."""
    ends = metrics.groupBy("endpoint_name").agg(F.max("ts").alias("_end"))
    window = metrics.join(ends, "endpoint_name").filter(
        (F.col("ts") >= F.col("_end") - F.expr(f"INTERVAL {int(bake_minutes)} MINUTES"))
        & (F.col("ts") <= F.col("_end")))
    return minute_averages(window.drop("_end"))


def _newest(variant: str, metric: str):
    is_series = (F.col("variant_name") == variant) & (F.col("metric_name") == metric)
    return F.coalesce(F.max_by(F.when(is_series, F.col("avg_value")), F.when(is_series, F.col("minute"))),
                      F.lit(0.0))


def canary_verdict(minutes: DataFrame, latency_factor: float = 1.10, max_error: float = 0.01,
                   control: str = "champion", canary: str = "challenger") -> DataFrame:
    """Per endpoint: newest-minute latency and error values and a health verdict.

    A series without data reads as 0.0; ``has_data`` tells whether the canary
    reported either metric at all.
    """
    has_data = F.count_if((F.col("variant_name") == canary) & F.col("metric_name").isin(LATENCY, ERRORS)) > 0
    verdict = minutes.groupBy("endpoint_name").agg(
        _newest(control, LATENCY).alias("champion_latency"),
        _newest(canary, LATENCY).alias("challenger_latency"),
        _newest(canary, ERRORS).alias("challenger_errors"),
        has_data.alias("has_data"))
    unhealthy = ((F.col("challenger_latency") > F.lit(latency_factor) * F.col("champion_latency"))
                 | (F.col("challenger_errors") > F.lit(max_error)))
    return verdict.withColumn("healthy", ~unhealthy)
