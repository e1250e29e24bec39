"""Clickstream reports over validated (silver) click events.

Distinct counts are written as two-stage aggregates where that helps: first a
``groupBy`` on the fine key (for example day and session) that partial
aggregation de-duplicates on the map side, then a plain count on the coarse
key.  A heavy session, user or repeated event id is collapsed before any
shuffle, and no ``Expand`` multiplies the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.time import MICROS_PER_HOUR, epoch_micros, utc_day, utc_hour
from cartwheel.operators.user_features import catalog_categories


def _is(event_type: str):
    return (F.col("event_type") == F.lit(event_type)).cast("int")


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions, and sessions that viewed, added to cart and bought."""
    per_session = (events.groupBy(utc_day("event_timestamp").alias("day"), "session_id")
                   .agg(F.max(_is("page_view")).alias("v"), F.max(_is("add_to_cart")).alias("c"),
                        F.max(_is("purchase")).alias("b")))
    return per_session.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("v").cast("bigint").alias("viewing_sessions"),
        F.sum("c").cast("bigint").alias("carting_sessions"),
        F.sum("b").cast("bigint").alias("buying_sessions"))


def session_conversion_by_device(events: DataFrame) -> DataFrame:
    """Per device type (null its own group): sessions seen on it and those that bought on any device."""
    per_pair = (events.groupBy("session_id", "device_type")
                .agg(F.max(_is("purchase")).alias("bought_here")))
    bought = F.max("bought_here").over(Window.partitionBy("session_id"))
    return (per_pair.withColumn("bought", bought)
            .groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("bought").cast("bigint").alias("buying_sessions"))
            .withColumn("conversion_rate", F.col("buying_sessions") / F.col("sessions")))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product: distinct views, cart adds, purchases, buyers and revenue."""
    distinct_events = (events
                       .filter(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
                       .groupBy("product_id", "event_type", "event_id")
                       .agg(F.first("user_id").alias("user_id"), F.first("price").alias("price")))
    is_purchase = F.col("event_type") == F.lit("purchase")
    return distinct_events.groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "page_view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
        F.count_if(is_purchase).alias("purchases"),
        F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("price"))), F.lit(0.0)).alias("revenue"))


def top_products_by_category(events: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products per catalog category, ranked without ties."""
    purchases = (events.filter(F.col("event_type") == "purchase")
                 .groupBy("product_id").agg(F.count_distinct("event_id").alias("purchases")))
    ranked = purchases.join(catalog_categories(products), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category", "rank", "product_id", "purchases"))


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Per UTC hour and event type: distinct events, sessions and identified users."""
    return (events.groupBy(utc_hour("event_timestamp").alias("hour"), "event_type")
            .agg(F.count_distinct("event_id").alias("events"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users")))


def late_event_report(events: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per UTC day of arrival: rows, late rows, early (clock-skewed) rows and the worst lateness."""
    lag_micros = epoch_micros("server_timestamp") - epoch_micros("event_timestamp")
    return (events.groupBy(utc_day("server_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag_micros > late_after_hours * MICROS_PER_HOUR).alias("late_rows"),
                 F.count_if(lag_micros < 0).alias("early_rows"),
                 F.max(lag_micros).alias("_max_lag"))
            .withColumn("max_lateness_seconds", F.floor(F.col("_max_lag") / 1_000_000).cast("bigint"))
            .drop("_max_lag"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies are identical, so any one is kept."""
    return events.dropDuplicates(["event_id"])


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once and their number of copies."""
    return (events.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def approx_distinct_users_daily(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per UTC day: exact row count and an HLL sketch estimate of distinct identified users.

    The DataSketches HLL sketch keeps exact hash coupons for small cardinalities, so small
    days come out exact; ``lg_config_k=12`` gives about 1.6% relative standard error.
    """
    return (events.groupBy(utc_day("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users")))


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions that added to cart, those that also bought that day, and the abandonment rate."""
    per_session = (events.groupBy(utc_day("event_timestamp").alias("day"), "session_id")
                   .agg(F.max(_is("add_to_cart")).alias("c"), F.max(_is("purchase")).alias("b"))
                   .filter(F.col("c") == 1))
    return (per_session.groupBy("day")
            .agg(F.count(F.lit(1)).alias("carting_sessions"), F.sum("b").cast("bigint").alias("buying_sessions"))
            .withColumn("abandonment_rate", 1 - F.col("buying_sessions") / F.col("carting_sessions")))

