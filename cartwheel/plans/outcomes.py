"""What shoppers did next: labels for training, conversions of served predictions, entry products."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import instant, ts_lit
from cartwheel.operators import sessions, store
from cartwheel.runtime import work_path
from cartwheel.sources.tables import read_named

AS_OF = "2026-04-01T00:00:00Z"
#: A session may still buy this long after a prediction.
OPEN_FOR = timedelta(hours=24)

# Reference SQL (DuckDB), over views named as the tables.
_SEGMENTS = """
WITH g AS (SELECT *, CASE WHEN epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) <= 86400000000
                          THEN 0 ELSE 1 END AS new_seg
           FROM silver_events WHERE {condition} WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(new_seg) OVER (PARTITION BY session_id ORDER BY event_timestamp, new_seg DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM g)
"""

SEGMENT_CONVERSION_BY_ENTRY_PRODUCT_SQL = _SEGMENTS.format(condition="true") + """
, v AS (SELECT session_id, seg, product_id, row_number() OVER (
          PARTITION BY session_id, seg ORDER BY event_timestamp, event_id COLLATE "binary") AS rk
        FROM s WHERE event_type = 'page_view' AND product_id <> ''),
b AS (SELECT session_id, seg, bool_or(event_type = 'purchase') AS bought FROM s GROUP BY ALL)
SELECT v.product_id AS entry_product_id, count(*) AS segments, count(*) FILTER (WHERE bought) AS converted_segments,
       count(*) FILTER (WHERE bought) / count(*) AS conversion_rate
FROM v JOIN b ON v.session_id IS NOT DISTINCT FROM b.session_id AND v.seg = b.seg WHERE rk = 1 GROUP BY 1
"""

BUILD_SESSION_LABELS_SQL = _SEGMENTS.format(condition="event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'") + """
, w AS (SELECT *, max(event_timestamp) OVER (PARTITION BY session_id, seg) AS ended,
               max(CASE WHEN event_type = 'purchase' THEN event_timestamp END) OVER (PARTITION BY session_id, seg) AS bought
        FROM s)
SELECT DISTINCT event_id, user_id, session_id, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       CASE WHEN bought > event_timestamp THEN 1 ELSE 0 END AS target
FROM w WHERE event_type <> 'purchase' AND ended < TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""

LABEL_SERVED_PREDICTIONS_SQL = """
SELECT request_id, user_id, variant_name, propensity,
       CASE WHEN EXISTS (SELECT 1 FROM silver_events e WHERE e.event_type = 'purchase' AND e.session_id = p.session_id
                         AND e.event_timestamp > p.logged_at AND e.event_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
            THEN 1 WHEN logged_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' THEN 0 END AS converted
FROM prediction_log p
"""


def segment_conversion_by_entry_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of session segments by the first product viewed, to rank landing products."""
    return sessions.conversion_by_entry_product(read_named(spark, tables_dir, "silver_events"))


def build_session_labels(spark: SparkSession, tables_dir: str, as_of=AS_OF, output_path: str | None = None) -> DataFrame:
    """Labelled moments for training sets, written and read back: did the shopper buy later in the session?"""
    output_path = output_path or work_path(spark, "session_labels")
    sessions.purchase_labels(read_named(spark, tables_dir, "silver_events"), as_of).write.parquet(output_path)
    return spark.read.parquet(output_path)


def label_served_predictions(spark: SparkSession, tables_dir: str, as_of=AS_OF, output_path: str | None = None) -> DataFrame:
    """The prediction log with observed conversions, written for the monitoring jobs.

    ``converted`` is 1 once the session buys after the prediction, null while it
    may still do so, and 0 afterwards.  The newest purchase of a session decides
    for all its predictions, so the join has one row per session on its right.
    """
    output_path = output_path or work_path(spark, "labelled_predictions")
    events = read_named(spark, tables_dir, "silver_events")
    bought = (events.where((F.col("event_type") == "purchase") & (F.col("event_timestamp") <= ts_lit(as_of)))
              .groupBy("session_id").agg(F.max("event_timestamp").alias("last_purchase")))
    converted = (F.when(F.col("last_purchase") > F.col("logged_at"), 1)
                 .when(F.col("logged_at") <= ts_lit(instant(as_of) - OPEN_FOR), 0).cast("bigint"))
    (read_named(spark, tables_dir, "prediction_log").join(bought, "session_id", "left")
     .select("request_id", "user_id", "variant_name", "propensity", converted.alias("converted"))
     .write.parquet(output_path))
    return spark.read.parquet(output_path)


_USER_NUMBERS = ("lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase")

# For each feature: the logged value, the offline value, and whether equally new offline rows disagree.
TRAINING_SERVING_SKEW_SQL = """
WITH l AS (SELECT row_number() OVER () AS i, * REPLACE (avg_order_value_90d::FLOAT AS avg_order_value_90d) FROM prediction_log),
u AS (SELECT l.i, f.* FROM l JOIN user_feature_rows f ON f.user_id = l.user_id AND f.event_timestamp <= l.logged_at
        AND f.event_timestamp >= l.logged_at - INTERVAL 90 DAY
      QUALIFY rank() OVER (PARTITION BY l.i ORDER BY f.event_timestamp DESC, f.created_timestamp DESC) = 1),
s AS (SELECT l.i, f.* FROM l JOIN session_feature_rows f ON f.session_id = l.session_id AND f.event_timestamp <= l.logged_at
        AND f.event_timestamp >= l.logged_at - INTERVAL 2 DAY
      QUALIFY row_number() OVER (PARTITION BY l.i ORDER BY f.event_timestamp DESC, f.session_duration_seconds DESC,
                                 f.distinct_products_viewed_count DESC, f.add_to_cart_count DESC) = 1),
v AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, l.i, any_value(l.{f})::DOUBLE AS online, min(o.{f})::DOUBLE AS offline, "
    f"count(DISTINCT coalesce(o.{f}::VARCHAR, 'none')) > 1 AS tied FROM l LEFT JOIN {side} o USING (i) GROUP BY l.i"
    for side, names in (("u", _USER_NUMBERS), ("s", store.SESSION_VIEW.features)) for f in names) + """)
SELECT feature, count(*) AS requests, count(*) FILTER (WHERE online IS NOT DISTINCT FROM offline) AS same,
       count(*) FILTER (WHERE online IS NULL AND offline IS NOT NULL) AS missing_online,
       count(*) FILTER (WHERE online IS NOT NULL AND offline IS NULL) AS missing_offline,
       count(*) FILTER (WHERE online <> offline) AS different
FROM v WHERE NOT tied GROUP BY feature
"""


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how often the value logged at serving time is the one the offline store gives for that moment.

    Where equally new offline rows of a user disagree on a feature, the request
    says nothing about that feature and is left out of its counts.
    """
    user_key = ["user_id", "event_timestamp", "created_timestamp"]
    user_rows = read_named(spark, tables_dir, "user_feature_rows")
    agreed = {f: F.min(f).eqNullSafe(F.max(f)) & F.count(f).isin(0, F.count("*")) for f in _USER_NUMBERS}
    users = user_rows.groupBy(*user_key).agg(*[F.min(f).alias(f) for f in _USER_NUMBERS],
                                             *[(~same).alias(f"{f}_tied") for f, same in agreed.items()])
    user_view = replace(store.USER_VIEW, features=(*_USER_NUMBERS, *[f"{f}_tied" for f in _USER_NUMBERS]),
                        order=("event_timestamp", "created_timestamp"))
    compared = [*_USER_NUMBERS, *store.SESSION_VIEW.features]
    logged = read_named(spark, tables_dir, "prediction_log").select(
        "user_id", "session_id", "logged_at", *[F.col(f).alias(f"logged_{f}") for f in compared])
    both = store.as_of_join(logged, users.select(*user_view.columns), user_view, "logged_at")
    session_rows = read_named(spark, tables_dir, "session_feature_rows").select(*store.SESSION_VIEW.columns)
    both = store.as_of_join(both, session_rows, store.SESSION_VIEW, "logged_at")

    def counts(f: str):
        kind = "float" if f == "avg_order_value_90d" else "bigint"
        online, offline = F.col(f"logged_{f}").cast(kind), F.col(f).cast(kind)
        known = ~F.coalesce(F.col(f"{f}_tied"), F.lit(False)) if f in _USER_NUMBERS else F.lit(True)
        return F.struct(F.lit(f).alias("feature"), F.count_if(known).alias("requests"),
                        F.count_if(known & online.eqNullSafe(offline)).alias("same"),
                        F.count_if(known & online.isNull() & offline.isNotNull()).alias("missing_online"),
                        F.count_if(known & online.isNotNull() & offline.isNull()).alias("missing_offline"),
                        F.count_if(known & (online != offline)).alias("different"))

    return both.agg(F.array(*[counts(f) for f in compared]).alias("features")).select(F.inline("features"))
