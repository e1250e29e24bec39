"""Daily user feature jobs: the four features, the published snapshot and its backfill."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import instant, utc_day
from cartwheel.operators import quality
from cartwheel.operators import user_features as uf
from cartwheel.runtime import work_path
from cartwheel.sources.sinks import overwrite_partitions
from cartwheel.sources.tables import read_named

AS_OF = "2026-04-01T00:00:00Z"
PURCHASES_SINCE = "2026-01-01T00:00:00Z"
VIEW_COLUMNS = uf.USER_FEATURE_COLUMNS + ["event_timestamp", "created_timestamp"]

# Reference SQL (DuckDB) for the single-feature reports, over views named as the tables.
LIFETIME_PURCHASE_COUNT_SQL = """
SELECT user_id, count(*)::BIGINT AS lifetime_purchase_count
FROM silver_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL
  AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY user_id
"""

AVG_ORDER_VALUE_90D_SQL = """
SELECT user_id,
       avg(CASE WHEN event_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY
                THEN price END) AS avg_order_value_90d
FROM silver_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL
  AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY user_id
"""

DAYS_SINCE_LAST_PURCHASE_SQL = """
SELECT user_id,
       date_diff('day', CAST(max(event_timestamp) AT TIME ZONE 'UTC' AS DATE),
                 DATE '2026-04-01')::BIGINT AS days_since_last_purchase
FROM silver_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL
  AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY user_id
"""

PREFERRED_PRODUCT_CATEGORY_SQL = """
WITH p AS (
  SELECT user_id, product_id FROM silver_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL
    AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
votes AS (
  SELECT p.user_id, trim(c.category) AS category, count(*) AS n
  FROM p JOIN products c ON p.product_id = c.product_id
  WHERE c.category IS NOT NULL
  GROUP BY 1, 2),
best AS (
  SELECT user_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category COLLATE "binary" ASC) AS rk
    FROM votes) WHERE rk = 1)
SELECT u.user_id, b.category AS preferred_product_category
FROM (SELECT DISTINCT user_id FROM p) u LEFT JOIN best b USING (user_id)
"""

PURCHASE_EVENTS_SQL = """
SELECT event_id, event_type, user_id, session_id, product_id, price, device_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, server_timestamp AT TIME ZONE 'UTC' AS server_timestamp
FROM silver_events
WHERE event_type = 'purchase' AND event_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "silver_events")


def lifetime_purchase_count(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Purchases per identified user up to ``as_of``."""
    return uf.lifetime_purchase_count(_events(spark, tables_dir), as_of)


def avg_order_value_90d(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean purchase price per user over the 90 days up to ``as_of``."""
    return uf.avg_order_value(_events(spark, tables_dir), as_of, 90)


def days_since_last_purchase(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """UTC calendar days from each user's latest purchase to ``as_of``."""
    return uf.days_since_last_purchase(_events(spark, tables_dir), as_of)


def preferred_product_category(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each user's most purchased catalog category up to ``as_of``."""
    return uf.preferred_product_category(_events(spark, tables_dir),
                                         read_named(spark, tables_dir, "products"), as_of)


def purchase_events(spark: SparkSession, tables_dir: str, since=PURCHASES_SINCE) -> DataFrame:
    """Purchase rows from ``since`` on, all columns unchanged."""
    return uf.purchase_events(_events(spark, tables_dir), since=since)


def user_feature_snapshot(events: DataFrame, products: DataFrame, as_of, created) -> DataFrame:
    """The user feature view's rows for one snapshot instant, typed as stored."""
    feats = uf.user_features(events, as_of, products)
    return (uf.stamp_features(feats, as_of, created)
            .withColumn("avg_order_value_90d", F.col("avg_order_value_90d").cast("float"))
            .select(*VIEW_COLUMNS))


def build_user_features(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                        view_path: str | None = None, run_time=None) -> DataFrame:
    """Daily job: compute, stage, validate, then publish one dated snapshot of the view.

    The snapshot is written to a staging folder first; the quality rules run on
    the staged rows and any failure stops the job before the view changes.  The
    staged rows are then published as the ``snapshot_date`` partition of the
    view, replacing only that date.  Returns the published snapshot.
    """
    products = read_named(spark, tables_dir, "products")
    created = instant(run_time or datetime.now(timezone.utc))
    snapshot = user_feature_snapshot(_events(spark, tables_dir), products, as_of, created)
    view_path = view_path or work_path(spark, "user_feature_view")
    staging = f"{view_path}/_staging/{uuid.uuid4().hex}"
    snapshot.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    quality.enforce(quality.validate_table(staged, quality.user_feature_rules(products)))
    snapshot_date = instant(as_of).date()
    overwrite_partitions(staged.withColumn("snapshot_date", F.lit(snapshot_date)),
                         view_path, ["snapshot_date"])
    return (spark.read.parquet(view_path)
            .filter(F.col("snapshot_date") == F.lit(snapshot_date))
            .select(*VIEW_COLUMNS))


def validate_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts over the offline user feature table, one row per rule."""
    rows = read_named(spark, tables_dir, "user_feature_rows")
    products = read_named(spark, tables_dir, "products")
    return quality.validate_table(rows, quality.user_feature_rules(products))


BACKFILL_START = "2026-01-01T00:00:00Z"
BACKFILL_END = "2026-04-01T00:00:00Z"


def backfill_user_features(spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                           view_path: str | None = None, run_time=None) -> DataFrame:
    """Rebuild the daily snapshots from ``start`` to ``end`` (UTC midnights) in one pass.

    Each snapshot is written as its own ``snapshot_date`` partition of the view;
    rerunning a date replaces only that partition.  Returns the written snapshots.
    """
    from cartwheel.operators.backfill import user_feature_snapshots

    created = instant(run_time or datetime.now(timezone.utc))
    view_path = view_path or work_path(spark, "user_feature_view")
    snaps = user_feature_snapshots(_events(spark, tables_dir), read_named(spark, tables_dir, "products"), start, end)
    stamped = (snaps.withColumn("created_timestamp", F.lit(created))
               .withColumn("snapshot_date", utc_day("event_timestamp")))
    overwrite_partitions(stamped.select(*VIEW_COLUMNS, "snapshot_date"), view_path, ["snapshot_date"])
    first, last = instant(start).date(), instant(end).date()
    return (spark.read.parquet(view_path)
            .filter(F.col("snapshot_date").between(F.lit(first), F.lit(last)))
            .select(*VIEW_COLUMNS))


# Reference SQL (DuckDB) for the backfill, without the run-time column, used by the tests.
BACKFILL_USER_FEATURES_SQL = """
WITH t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2026-04-01 00:00:00+00',
                                        INTERVAL 1 DAY)) AS t),
p AS (SELECT user_id, product_id, price, event_timestamp FROM silver_events
      WHERE event_type = 'purchase' AND user_id IS NOT NULL),
pt AS (SELECT t.t, p.* FROM t JOIN p ON p.event_timestamp <= t.t),
agg AS (SELECT t, user_id, count(*) AS lpc,
               avg(CASE WHEN event_timestamp >= t - INTERVAL 90 DAY THEN price END) AS aov,
               date_diff('day', CAST(max(event_timestamp) AT TIME ZONE 'UTC' AS DATE),
                         CAST(t AT TIME ZONE 'UTC' AS DATE)) AS ds
        FROM pt GROUP BY t, user_id),
votes AS (SELECT t, user_id, trim(c.category) AS category, count(*) AS n
          FROM pt JOIN products c USING (product_id) WHERE c.category IS NOT NULL GROUP BY 1, 2, 3),
best AS (SELECT t, user_id, category FROM (
           SELECT *, row_number() OVER (PARTITION BY t, user_id ORDER BY n DESC, category COLLATE "binary") AS rk
           FROM votes) WHERE rk = 1)
SELECT a.user_id, a.lpc::BIGINT AS lifetime_purchase_count, a.aov::FLOAT AS avg_order_value_90d,
       a.ds::BIGINT AS days_since_last_purchase, b.category AS preferred_product_category,
       a.t AT TIME ZONE 'UTC' AS event_timestamp
FROM agg a LEFT JOIN best b USING (t, user_id)
"""
