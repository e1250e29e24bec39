"""Daily user-feature snapshots over a date range in one pass.

Rebuilding snapshot ``T`` for every midnight of a range by running the daily
job once per day would scan the events once per day.  Here each purchase is
turned into dated deltas instead:

* it enters every snapshot from ``k``, the first midnight at or after it
  (count +1, price +p, latest-purchase candidate, category vote +1);
* it leaves the 90-day price window from day ``floor(ts) + window + 1``
  (price -p).

Deltas are pre-aggregated per ``(user, day)`` (partial aggregation collapses a
heavy user), then a running sum per user ordered by day, interleaved with one
row per snapshot, yields every snapshot's features.  A user's window holds one
row per day with deltas plus one per snapshot, however many events the user
has.  Category votes are pivoted over the catalog's category list, which is
bounded by the catalog, not by event volume.  A snapshot only ever sees events
at or before its own instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.time import MICROS_PER_DAY, epoch_micros, instant
from cartwheel.operators.user_features import catalog_categories, purchase_events

PRICE = "decimal(38,18)"


def _day_number(value) -> int:
    return int(instant(value).timestamp() // 86400)


def user_feature_snapshots(events: DataFrame, products: DataFrame, start, end,
                           window_days: int = 90) -> DataFrame:
    """One row per (user, midnight T in [start, end]) for users with a purchase at or before T.

    Columns: user_id, the four features (``avg_order_value_90d`` as float) and
    ``event_timestamp`` = T.  ``start`` and ``end`` must be UTC midnights.
    """
    d_start, d_end = _day_number(start), _day_number(end)
    micros = epoch_micros("event_timestamp")
    floor_day = F.floor(micros / MICROS_PER_DAY).cast("int")
    exact = (micros % MICROS_PER_DAY) == 0
    purchases = (purchase_events(events).filter(F.col("user_id").isNotNull())
                 .select("user_id", "product_id", "event_timestamp", F.col("price").cast(PRICE).alias("price"),
                         floor_day.alias("f"), F.when(exact, floor_day).otherwise(floor_day + 1).alias("k"))
                 .filter(F.col("k") <= d_end))
    cats = sorted({r[0] for r in catalog_categories(products).select("category").distinct().collect()})
    enters = purchases.select("user_id", F.col("k").alias("day"), F.lit(1).alias("cnt"),
                              F.coalesce("price", F.lit(0).cast(PRICE)).alias("psum"),
                              F.col("price").isNotNull().cast("int").alias("pn"), F.col("event_timestamp").alias("ts"))
    leaves = (purchases.filter(F.col("price").isNotNull())
              .select("user_id", (F.col("f") + window_days + 1).alias("day"), F.lit(0).alias("cnt"),
                      (-F.col("price")).alias("psum"), F.lit(-1).alias("pn"),
                      F.lit(None).cast("timestamp").alias("ts"))
              .filter(F.col("day") <= d_end))
    deltas = (enters.unionByName(leaves).groupBy("user_id", "day")
              .agg(F.sum("cnt").alias("cnt"), F.sum("psum").alias("psum"), F.sum("pn").alias("pn"),
                   F.max("ts").alias("ts")))
    if cats:
        # Votes are pivoted on the category's number, so no name can clash with a column.
        number = F.array_position(F.array(*[F.lit(c) for c in cats]), F.col("category"))
        votes = (purchases.join(catalog_categories(products), "product_id")
                 .withColumn("_number", number).groupBy("user_id", F.col("k").alias("day"))
                 .pivot("_number", list(range(1, len(cats) + 1))).count())
        deltas = deltas.join(votes, ["user_id", "day"], "left")
    vote_cols = [f"_c{i}" for i in range(len(cats))]
    deltas = deltas.select("user_id", "day", "cnt", "psum", "pn", "ts",
                           *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).alias(v) for i, v in enumerate(vote_cols, 1)]
                           if cats else [])
    first = deltas.filter(F.col("cnt") > 0).groupBy("user_id").agg(F.min("day").alias("first"))
    snapshots = first.select("user_id", F.explode(F.sequence(F.greatest(F.col("first"), F.lit(d_start)),
                                                             F.lit(d_end))).alias("day"))
    zeros = {"cnt": F.lit(0), "psum": F.lit(0).cast(PRICE), "pn": F.lit(0), "ts": F.lit(None).cast("timestamp"),
             **{v: F.lit(0).cast("bigint") for v in vote_cols}}
    timeline = (deltas.withColumn("_snap", F.lit(0))
                .unionByName(snapshots.withColumns(zeros).withColumn("_snap", F.lit(1))))
    so_far = Window.partitionBy("user_id").orderBy("day", "_snap").rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.select(
        "user_id", "day", "_snap",
        F.sum("cnt").over(so_far).alias("cnt"), F.sum("psum").over(so_far).alias("psum"),
        F.sum("pn").over(so_far).alias("pn"), F.max("ts").over(so_far).alias("last"),
        *[F.sum(v).over(so_far).alias(v) for v in vote_cols])
    snaps = running.filter(F.col("_snap") == 1)
    if cats:
        # Most votes, then the smallest name: the first category in sorted order wins a tie.
        best = F.array_max(F.array(*[F.struct(F.col(v).cast("bigint").alias("votes"), F.lit(-i).alias("rank"))
                                     for i, v in enumerate(vote_cols)]))
        names = F.array(*[F.lit(c) for c in cats])
        category = F.when(best.getField("votes") > 0, F.element_at(names, -best.getField("rank") + 1))
    else:
        category = F.lit(None).cast("string")
    t = F.timestamp_seconds(F.col("day").cast("bigint") * 86400)
    last_day = F.floor(epoch_micros("last") / MICROS_PER_DAY).cast("int")
    return snaps.select(
        "user_id", F.col("cnt").cast("bigint").alias("lifetime_purchase_count"),
        F.when(F.col("pn") > 0, F.col("psum") / F.col("pn")).cast("double").cast("float")
        .alias("avg_order_value_90d"),
        (F.col("day") - last_day).cast("bigint").alias("days_since_last_purchase"),
        category.alias("preferred_product_category"), t.alias("event_timestamp"))
