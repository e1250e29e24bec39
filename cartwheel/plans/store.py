"""Feature store jobs: materialisation, online lookup, training sets and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import quality, store
from cartwheel.plans import user_features
from cartwheel.runtime import work_path
from cartwheel.sources.tables import read_named

MATERIALIZE_END = "2026-04-01T00:00:00Z"
FRESHNESS_AS_OF = "2026-04-01T00:00:00Z"

_USER_ORDER = ("event_timestamp DESC, created_timestamp DESC, lifetime_purchase_count DESC NULLS LAST, "
               "days_since_last_purchase DESC NULLS LAST, avg_order_value_90d DESC NULLS LAST, "
               "preferred_product_category COLLATE \"binary\" DESC NULLS LAST")
_SESSION_ORDER = ("event_timestamp DESC, session_duration_seconds DESC, distinct_products_viewed_count DESC, "
                  "add_to_cart_count DESC")

# Reference SQL (DuckDB) for the store jobs.
MATERIALIZE_USER_FEATURES_SQL = f"""
SELECT user_id, lifetime_purchase_count, avg_order_value_90d, days_since_last_purchase,
       preferred_product_category, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       created_timestamp AT TIME ZONE 'UTC' AS created_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}) AS rk
      FROM user_feature_rows
      WHERE event_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY
        AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rk = 1
"""

MATERIALIZE_SESSION_FEATURES_SQL = f"""
SELECT session_id, session_duration_seconds, distinct_products_viewed_count, add_to_cart_count,
       event_timestamp AT TIME ZONE 'UTC' AS event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY {_SESSION_ORDER}) AS rk
      FROM session_feature_rows
      WHERE event_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 2 DAY
        AND event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rk = 1
"""

LOOKUP_ONLINE_FEATURES_SQL = f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}) AS rk
                          FROM user_feature_rows) WHERE rk = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY {_SESSION_ORDER}) AS rk
                     FROM session_feature_rows) WHERE rk = 1)
SELECT p.request_id, p.user_id, p.session_id, u.lifetime_purchase_count, u.avg_order_value_90d,
       u.days_since_last_purchase, u.preferred_product_category, s.session_duration_seconds,
       s.distinct_products_viewed_count, s.add_to_cart_count
FROM prediction_log p LEFT JOIN u ON p.user_id = u.user_id LEFT JOIN s ON p.session_id = s.session_id
"""

BUILD_TRAINING_SET_SQL = f"""
WITH u AS (SELECT * FROM (
    SELECT l.label_id, f.*, row_number() OVER (PARTITION BY l.label_id ORDER BY {_USER_ORDER.replace('event_timestamp', 'f.event_timestamp').replace('created_timestamp', 'f.created_timestamp')}) AS rk
    FROM label_events l JOIN user_feature_rows f ON f.user_id = l.user_id
     AND f.event_timestamp <= l.event_timestamp AND f.event_timestamp >= l.event_timestamp - INTERVAL 90 DAY)
  WHERE rk = 1),
s AS (SELECT * FROM (
    SELECT l.label_id, f.*, row_number() OVER (PARTITION BY l.label_id ORDER BY {_SESSION_ORDER.replace('event_timestamp', 'f.event_timestamp')}) AS rk
    FROM label_events l JOIN session_feature_rows f ON f.session_id = l.session_id
     AND f.event_timestamp <= l.event_timestamp AND f.event_timestamp >= l.event_timestamp - INTERVAL 2 DAY)
  WHERE rk = 1)
SELECT l.label_id, l.user_id, l.session_id, l.event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, l.target,
       u.lifetime_purchase_count, u.avg_order_value_90d, u.days_since_last_purchase, u.preferred_product_category,
       s.session_duration_seconds, s.distinct_products_viewed_count, s.add_to_cart_count
FROM label_events l LEFT JOIN u USING (label_id) LEFT JOIN s USING (label_id)
"""

FEATURE_FRESHNESS_SQL = """
WITH u AS (SELECT user_id, max(event_timestamp) AS m FROM user_feature_rows
           WHERE event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1),
s AS (SELECT session_id, max(event_timestamp) AS m FROM session_feature_rows
      WHERE event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1)
SELECT 'user' AS view, count(*) AS keys,
       count(*) FILTER (WHERE m >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY) AS fresh_keys,
       max(m) AT TIME ZONE 'UTC' AS newest_event_timestamp FROM u
UNION ALL
SELECT 'session', count(*), count(*) FILTER (WHERE m >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 2 DAY),
       max(m) AT TIME ZONE 'UTC' FROM s
"""

TRAINING_SET_COLUMNS = ["label_id", "user_id", "session_id", "event_timestamp", "target",
                        *store.USER_VIEW.features, *store.SESSION_VIEW.features]


def materialize_user_features(spark: SparkSession, tables_dir: str, end=MATERIALIZE_END,
                              table_path: str | None = None) -> DataFrame:
    """Incrementally load the newest user feature row per user into the latest-value table."""
    table_path = table_path or work_path(spark, "online_user_features")
    history = read_named(spark, tables_dir, "user_feature_rows")
    return store.materialize(spark, history, store.USER_VIEW, table_path, end)


def materialize_session_features(spark: SparkSession, tables_dir: str, end=MATERIALIZE_END,
                                 table_path: str | None = None) -> DataFrame:
    """Load the newest session feature row per session within the TTL into the latest-value table."""
    table_path = table_path or work_path(spark, "online_session_features")
    history = read_named(spark, tables_dir, "session_feature_rows")
    return store.materialize(spark, history, store.SESSION_VIEW, table_path, end)


def latest_tables(spark: SparkSession, tables_dir: str):
    """Latest user and session rows from the offline history (no TTL)."""
    users = store.latest_per_key(read_named(spark, tables_dir, "user_feature_rows")
                                 .select(*store.USER_VIEW.columns), store.USER_VIEW)
    sessions = store.latest_per_key(read_named(spark, tables_dir, "session_feature_rows")
                                    .select(*store.SESSION_VIEW.columns), store.SESSION_VIEW)
    return [(store.USER_VIEW, users), (store.SESSION_VIEW, sessions)]


def lookup_online_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest user and session features for every logged request."""
    requests = read_named(spark, tables_dir, "prediction_log").select("request_id", "user_id", "session_id")
    return store.lookup_features(requests, latest_tables(spark, tables_dir)).select(
        "request_id", "user_id", "session_id", *store.USER_VIEW.features, *store.SESSION_VIEW.features)


def training_set_rules():
    return [
        quality.NotNull("label_id_not_null", "label_id"),
        quality.Unique("label_id_unique", ("label_id",)),
        quality.NotNull("target_not_null", "target"),
        quality.AtLeast("target_non_negative", "target"),
        quality.AtLeast("lifetime_purchase_count_non_negative", "lifetime_purchase_count"),
        quality.AtLeast("add_to_cart_count_non_negative", "add_to_cart_count"),
    ]


def point_in_time_features(labels: DataFrame, user_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Labels with the newest user and session features known at each label's time."""
    with_users = store.as_of_join(labels, user_rows.select(*store.USER_VIEW.columns), store.USER_VIEW)
    return store.as_of_join(with_users, session_rows.select(*store.SESSION_VIEW.columns), store.SESSION_VIEW)


def build_training_set(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Point-in-time correct training set: validated, written, and returned from storage."""
    output_path = output_path or work_path(spark, "training_set")
    labels = read_named(spark, tables_dir, "label_events").select(
        "label_id", "user_id", "session_id", "event_timestamp", "target")
    rows = point_in_time_features(labels, read_named(spark, tables_dir, "user_feature_rows"),
                                  read_named(spark, tables_dir, "session_feature_rows"))
    staging = f"{output_path}/_staging"
    rows.select(*TRAINING_SET_COLUMNS).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    quality.enforce(quality.validate_table(staged, training_set_rules()))
    staged.write.mode("errorifexists").parquet(f"{output_path}/data")
    return spark.read.parquet(f"{output_path}/data")


def feature_freshness(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Keys and keys within TTL per feature view at ``as_of``."""
    users = store.feature_freshness(read_named(spark, tables_dir, "user_feature_rows"), store.USER_VIEW, as_of)
    sessions = store.feature_freshness(read_named(spark, tables_dir, "session_feature_rows"),
                                       store.SESSION_VIEW, as_of)
    return users.unionByName(sessions)


def refresh_and_serve_user_features(spark: SparkSession, tables_dir: str, as_of=user_features.AS_OF,
                                    view_path: str | None = None, table_path: str | None = None) -> DataFrame:
    """Daily run: publish validated user features, load them into a latest-value table, answer requests from it.

    A failed quality rule stops the run before the view or the table changes.
    Requests of users without a published row keep nulls.
    """
    published = user_features.build_user_features(spark, tables_dir, as_of, view_path)
    table = store.LatestValueTable(spark, table_path or work_path(spark, "served_user_features"), store.USER_VIEW, published.schema)
    table.merge(published)
    requests = read_named(spark, tables_dir, "prediction_log").select("request_id", "user_id")
    served = table.read().select("user_id", *store.USER_VIEW.features, "event_timestamp")
    return requests.join(served, "user_id", "left").select("request_id", "user_id", *store.USER_VIEW.features, "event_timestamp")
