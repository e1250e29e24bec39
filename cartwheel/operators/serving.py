"""Reports over the scoring endpoint's prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_day


def score_distribution(log: DataFrame, bins: int = 10, score: str = "propensity",
                       by: str = "variant_name") -> DataFrame:
    """Equal-width histogram of scores in [0, 1] per group, with each bin's share of the group.

    A score of exactly 1.0 goes to the top bin.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = (log.filter(F.col(score).isNotNull())
              .groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("requests")))
    # One row per (group, bin): at most ``bins`` rows per window partition.
    total = F.sum("requests").over(Window.partitionBy(by))
    return counts.withColumn("share", F.col("requests") / total)


def latency_by_variant_daily(log: DataFrame) -> DataFrame:
    """Per UTC day and variant: requests, 5xx errors, error rate and mean latency."""
    return (log.groupBy(utc_day("logged_at").alias("day"), "variant_name")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status_code").between(500, 599)).alias("server_errors"),
                 F.avg("latency_ms").alias("avg_latency_ms"))
            .withColumn("error_rate", F.col("server_errors") / F.col("requests"))
            .select("day", "variant_name", "requests", "server_errors", "error_rate", "avg_latency_ms"))


def calibration_by_score_bin(log: DataFrame, bins: int = 10, score: str = "propensity",
                             label: str = "converted") -> DataFrame:
    """Reliability table: per equal-width score bin, mean score against the observed conversion rate.

    Rows need a score and a 0/1 outcome.  A well-calibrated model has
    ``mean_propensity`` close to ``conversion_rate`` in every bin.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    usable = log.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    return (usable.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("requests"), F.avg(score).alias("mean_propensity"),
                 F.avg(F.col(label).cast("double")).alias("conversion_rate"))
            .withColumn("gap", F.col("conversion_rate") - F.col("mean_propensity")))


LOGGED_FEATURES = ("lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase",
                   "session_duration_seconds", "distinct_products_viewed_count", "add_to_cart_count")


def null_rates_daily(log: DataFrame, features: tuple[str, ...] = LOGGED_FEATURES) -> DataFrame:
    """Share of requests per UTC day in which a feature was null; zero and NaN are values."""
    nulls = [F.count_if(F.col(name).isNull()).alias(name) for name in features]
    days = log.groupBy(utc_day("logged_at").alias("day")).agg(F.count("*").alias("requests"), *nulls)
    return (days.unpivot(["day", "requests"], list(features), "feature", "null_requests")
            .select("day", "feature", "requests", "null_requests", (F.col("null_requests") / F.col("requests")).alias("null_rate")))
