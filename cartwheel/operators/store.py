"""Feature views, latest-value tables and point-in-time joins.

A feature view names an entity key, its features, the event-time column, the
order that picks the newest row for a key, and a time-to-live.  Offline
history is a plain table of rows; the latest-value ("online") table keeps one
row per key.

* Top-1 per key is ``max_by(struct(row), struct(order))``: an aggregate with
  partial aggregation, so a heavy key is reduced map-side.
* The latest-value table is a log of updates behind one manifest: a merge
  writes only its own rows, and a merge that stops half-way changes nothing.
* The as-of join avoids a range join and avoids sorting a key's whole history
  in one task: rows are cut into time buckets; inside a ``(key, bucket)`` a
  window carries the newest feature row forward to each entity row, and the
  newest row of earlier buckets comes from a small per-bucket table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.time import MICROS_PER_HOUR, epoch_micros, instant, ts_lit
from cartwheel.sources.update_log import UpdateLog


NULL_KEY_BUCKETS = 4096


@dataclass(frozen=True)
class FeatureView:
    name: str
    key: str
    features: tuple[str, ...]
    ttl: timedelta
    order: tuple[str, ...]
    ts_col: str = "event_timestamp"
    extra: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.features, self.ts_col, *self.extra]


USER_VIEW = FeatureView(
    name="user", key="user_id",
    features=("lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase",
              "preferred_product_category"),
    # Newest snapshot, then newest write; rewrites with equal times are ordered by their
    # values so that the choice among exact ties is reproducible.
    ttl=timedelta(days=90),
    order=("event_timestamp", "created_timestamp", "lifetime_purchase_count", "days_since_last_purchase",
           "avg_order_value_90d", "preferred_product_category"),
    extra=("created_timestamp",))

SESSION_VIEW = FeatureView(
    name="session", key="session_id",
    features=("session_duration_seconds", "distinct_products_viewed_count", "add_to_cart_count"),
    ttl=timedelta(days=2),
    order=("event_timestamp", "session_duration_seconds", "distinct_products_viewed_count", "add_to_cart_count"))


def latest_per_key(rows: DataFrame, view: FeatureView, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """The newest row per key by the view's order (then ``tie_break`` columns), taken whole."""
    cols = [c for c in rows.columns if c != view.key]
    order = F.struct(*[F.col(c) for c in (*view.order, *tie_break)])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return (rows.filter(F.col(view.key).isNotNull()).groupBy(view.key).agg(best)
            .select(view.key, *[F.col(f"_best.{c}").alias(c) for c in cols]))


def in_range(rows: DataFrame, view: FeatureView, start, end) -> DataFrame:
    ts = F.col(view.ts_col)
    return rows.filter((ts >= ts_lit(start)) & (ts <= ts_lit(end)))


# --------------------------------------------------------------------------- latest-value table

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_log(spark: SparkSession, path: str, view: FeatureView) -> UpdateLog:
    return UpdateLog(spark, path, [view.key], lambda rows: latest_per_key(rows, view, tie_break=("_batch",)))


def read_latest(spark: SparkSession, path: str, view: FeatureView) -> DataFrame:
    """Current rows of an existing latest-value table."""
    return _latest_log(spark, path, view).read().select(*view.columns)


class LatestValueTable:
    """A table that gives one row per key, stored as a log of updates.

    A stored row gives way only to a newer one (the view's order, then
    ``_batch``, so a later batch wins exact ties); replaying the same updates
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, view: FeatureView, schema: StructType):
        self.spark, self.view = spark, view
        self.schema = StructType([schema[c] for c in view.columns])
        self.log = _latest_log(spark, path, view)

    def read(self) -> DataFrame:
        """Current rows with the view's columns."""
        stored = self.log.read()
        return self.spark.createDataFrame([], self.schema) if stored is None else stored.select(*self.view.columns)

    def merge(self, updates: DataFrame, batch: int = 0) -> None:
        """Merge ``updates`` (view columns) into the table."""
        rows = updates.select(*self.view.columns).filter(F.col(self.view.key).isNotNull())
        self.log.add(rows.withColumn("_batch", F.lit(int(batch)).cast("bigint")))


def materialize(spark: SparkSession, history: DataFrame, view: FeatureView, table_path: str,
                end, start=None) -> DataFrame:
    """Load the newest row per key with ``start <= ts <= end`` into the latest-value table.

    Without ``start`` the run continues from the end of the last recorded run,
    or, on the first run, from ``end - ttl``.  The range is recorded under
    ``_materialized`` for the next incremental run.  Returns the table.
    """
    log_path = f"{table_path.rstrip('/')}/_materialized"
    if start is None:
        log = _read_or_none(spark, log_path)
        start = log.agg(F.max("end")).first()[0] if log is not None else None
    if start is None:
        start = instant(end) - view.ttl
    rows = history.select(*view.columns)
    table = LatestValueTable(spark, table_path, view, rows.schema)
    table.merge(latest_per_key(in_range(rows, view, start, end), view), batch=0)
    spark.createDataFrame([(view.name, instant(start), instant(end), datetime.now(timezone.utc))],
                          "view string, start timestamp, end timestamp, run_at timestamp") \
        .write.mode("append").parquet(log_path)
    return table.read()


# --------------------------------------------------------------------------- lookups and as-of joins

def lookup_features(requests: DataFrame, latest_tables: list[tuple[FeatureView, DataFrame]],
                    now=None) -> DataFrame:
    """Attach each view's latest values to request rows; unknown or null keys give nulls.

    With ``now``, a value older than its view's TTL at that instant reads as null.
    """
    out = requests
    for view, latest in latest_tables:
        cols = [F.col(c) for c in view.features]
        if now is not None:
            cutoff = ts_lit(instant(now) - view.ttl)
            cols = [F.when(F.col(view.ts_col) >= cutoff, F.col(c)).alias(c) for c in view.features]
        out = out.join(latest.select(view.key, *cols), view.key, "left")
    return out


def as_of_join(entities: DataFrame, features: DataFrame, view: FeatureView, entity_ts: str = "event_timestamp",
               bucket_hours: int = 24) -> DataFrame:
    """Point-in-time join: each entity row gets the newest feature row with ts in ``[t - ttl, t]``.

    The newest row is chosen by the view's order among rows at or before ``t``;
    it is taken whole (a null feature stays null) and dropped when older than
    the TTL.  A null or unknown key gives nulls.  No row later than ``t`` is used.
    Entity rows travel through the join as a struct, so nothing is joined back.
    """
    key, width = view.key, bucket_hours * MICROS_PER_HOUR
    payload_cols = [c for c in view.columns if c != key]
    order = F.struct(*[F.col(c) for c in view.order])
    f = features.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(view.ts_col).alias("_t"), F.lit(0).alias("_side"),
        order.alias("_o"), F.struct(*[F.col(c) for c in payload_cols]).alias("_p"))
    e = entities.select(F.col(key).alias("_k"), F.col(entity_ts).alias("_t"), F.lit(1).alias("_side"),
                        F.struct(*[F.col(c) for c in entities.columns]).alias("_e"))
    o_type, p_type, e_type = f.schema["_o"].dataType, f.schema["_p"].dataType, e.schema["_e"].dataType
    f = f.withColumn("_e", F.lit(None).cast(e_type))
    e = e.withColumn("_o", F.lit(None).cast(o_type)).withColumn("_p", F.lit(None).cast(p_type))
    # Rows without a key match nothing, so they are spread over many buckets instead of filling one.
    bucket = F.when(F.col("_k").isNull(), F.pmod(F.xxhash64("_t", "_e"), F.lit(NULL_KEY_BUCKETS))).otherwise(F.floor(epoch_micros("_t") / width))
    both = f.unionByName(e).withColumn("_b", bucket)
    # Newest feature row of each (key, bucket), carried forward to every later bucket of the key.
    best_type = F.struct(F.col("_o"), F.col("_p"))
    per_bucket = both.groupBy("_k", "_b").agg(
        F.max_by(F.when(F.col("_side") == 0, best_type), F.when(F.col("_side") == 0, F.col("_o"))).alias("_best"))
    carry = per_bucket.withColumn("_carried", F.last("_best", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).drop("_best")
    # Inside a bucket, feature rows sort before entity rows at equal times, then by the view's order.
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    newest = F.last(F.when(F.col("_side") == 0, best_type), ignorenulls=True).over(w)
    matched = (both.withColumn("_in", newest).filter(F.col("_side") == 1)
               .join(carry, ["_k", "_b"], "left")
               .withColumn("_m", F.coalesce("_in", "_carried")))
    age = epoch_micros("_t") - epoch_micros(F.col("_m._p")[view.ts_col])
    fresh = age <= int(view.ttl.total_seconds()) * 1_000_000
    picked = matched.withColumn("_p", F.when(fresh & F.col("_k").isNotNull(), F.col("_m._p")))
    return picked.select(*[F.col(f"_e.{c}").alias(c) for c in entities.columns],
                         *[F.col(f"_p.{c}").alias(c) for c in view.features])


def feature_freshness(rows: DataFrame, view: FeatureView, as_of) -> DataFrame:
    """Keys with a value, keys still within the TTL at ``as_of``, and the newest timestamp considered."""
    considered = rows.filter(F.col(view.ts_col) <= ts_lit(as_of))
    newest = considered.groupBy(view.key).agg(F.max(view.ts_col).alias("_newest"))
    cutoff = ts_lit(instant(as_of) - view.ttl)
    return newest.agg(F.count(F.lit(1)).alias("keys"),
                      F.count_if(F.col("_newest") >= cutoff).alias("fresh_keys"),
                      F.max("_newest").alias("newest_event_timestamp")) \
        .select(F.lit(view.name).alias("view"), "keys", "fresh_keys", "newest_event_timestamp")
