"""Clickstream report jobs over the silver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import clickstream as cs
from cartwheel.runtime import work_path
from cartwheel.sources.tables import read_named

# Reference SQL (DuckDB) for each report, over views named as the tables.
CONVERSION_FUNNEL_DAILY_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS viewing_sessions,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END) AS carting_sessions,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS buying_sessions
FROM silver_events GROUP BY 1
"""

SESSION_CONVERSION_BY_DEVICE_SQL = """
WITH bought AS (SELECT DISTINCT session_id FROM silver_events WHERE event_type = 'purchase'),
pairs AS (SELECT DISTINCT device_type, session_id FROM silver_events)
SELECT p.device_type, count(*) AS sessions, count(b.session_id) AS buying_sessions,
       count(b.session_id) / count(*) AS conversion_rate
FROM pairs p LEFT JOIN bought b USING (session_id) GROUP BY p.device_type
"""

PRODUCT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_type, product_id, user_id, price FROM silver_events
           WHERE product_id IS NOT NULL AND product_id <> '')
SELECT product_id,
       count(DISTINCT CASE WHEN event_type = 'page_view' THEN event_id END) AS views,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN event_id END) AS cart_adds,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0.0) AS revenue
FROM e GROUP BY product_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH p AS (SELECT product_id, count(DISTINCT event_id) AS purchases FROM silver_events
           WHERE event_type = 'purchase' GROUP BY product_id),
c AS (SELECT p.product_id, trim(pr.category) AS category, p.purchases
      FROM p JOIN products pr ON p.product_id = pr.product_id WHERE pr.category IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY purchases DESC, product_id COLLATE "binary" ASC) AS rank FROM c)
SELECT category, rank::INTEGER AS rank, product_id, purchases FROM r WHERE rank <= 10
"""

HOURLY_EVENT_VOLUME_SQL = """
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS hour, event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users
FROM silver_events GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = """
SELECT CAST(server_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(server_timestamp) - epoch_us(event_timestamp) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE server_timestamp < event_timestamp) AS early_rows,
       floor(max(epoch_us(server_timestamp) - epoch_us(event_timestamp)) / 1000000)::BIGINT AS max_lateness_seconds
FROM silver_events GROUP BY 1
"""

DEDUPE_SILVER_EVENTS_SQL = """
SELECT DISTINCT event_id, event_type, user_id, session_id, product_id, price, device_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, server_timestamp AT TIME ZONE 'UTC' AS server_timestamp
FROM silver_events
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies FROM silver_events GROUP BY event_id HAVING count(*) > 1
"""

CART_ABANDONMENT_DAILY_SQL = """
WITH s AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, session_id,
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS b
           FROM silver_events GROUP BY 1, 2
           HAVING max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) = 1)
SELECT day, count(*) AS carting_sessions, sum(b)::BIGINT AS buying_sessions,
       1 - sum(b) / count(*) AS abandonment_rate
FROM s GROUP BY day
"""


def _events(spark, tables_dir):
    return read_named(spark, tables_dir, "silver_events")


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session funnel: sessions that viewed, added to cart and bought."""
    return cs.conversion_funnel_daily(_events(spark, tables_dir))


def session_conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions with a purchase, per device type."""
    return cs.session_conversion_by_device(_events(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product views, cart adds, purchases, buyers and revenue."""
    return cs.product_funnel(_events(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most purchased products per catalog category."""
    return cs.top_products_by_category(_events(spark, tables_dir),
                                       read_named(spark, tables_dir, "products"))


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, sessions and users per hour and event type."""
    return cs.hourly_event_volume(_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lateness of event arrival, for choosing watermarks."""
    return cs.late_event_report(_events(spark, tables_dir))


def dedupe_silver_events(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the silver events with one row per event id and return the written table."""
    output_path = output_path or work_path(spark, "silver_events_dedup")
    cs.dedupe_events(_events(spark, tables_dir)).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once, with their copy counts."""
    return cs.duplicate_event_report(_events(spark, tables_dir))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows and a sketch estimate of distinct identified users."""
    return cs.approx_distinct_users_daily(_events(spark, tables_dir))


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of carting sessions that did not buy that day."""
    return cs.cart_abandonment_daily(_events(spark, tables_dir))
