"""User features from purchase history.

Four features per identified user, as of one instant ``as_of``:

* ``lifetime_purchase_count`` - purchases at or before ``as_of``;
* ``avg_order_value_90d`` - mean non-null price of purchases in ``[as_of - 90 days, as_of]``;
* ``days_since_last_purchase`` - UTC calendar days from the latest purchase to ``as_of``;
* ``preferred_product_category`` - the most purchased catalog category, ties to the
  smallest name.

Plan shape: one linear pipeline over a single scan.  Purchases are filtered in
the scan and pre-aggregated per ``(user_id, product_id)`` (partial aggregation
collapses a heavy user's rows on the map side), the catalog category is
attached to that aggregate, which is then reduced per ``(user, category)`` and
finally per user, where the totals and the category vote are computed
together.  Later events and anonymous rows are ignored, so a backfill at an
earlier ``as_of`` never sees the future.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import calendar_days_between, instant, ts_lit

PURCHASE = "purchase"
USER_FEATURE_COLUMNS = [
    "user_id", "lifetime_purchase_count", "avg_order_value_90d",
    "days_since_last_purchase", "preferred_product_category",
]


def purchase_events(events: DataFrame, since=None, until=None) -> DataFrame:
    """Rows with ``event_type`` exactly 'purchase', optionally bounded in time (inclusive)."""
    cond = F.col("event_type") == F.lit(PURCHASE)
    if since is not None:
        cond = cond & (F.col("event_timestamp") >= ts_lit(since))
    if until is not None:
        cond = cond & (F.col("event_timestamp") <= ts_lit(until))
    return events.filter(cond)


def _user_product_purchases(events: DataFrame, as_of, window_days: int) -> DataFrame:
    in_window = F.col("event_timestamp") >= ts_lit(instant(as_of) - timedelta(days=window_days))
    window_price = F.when(in_window, F.col("price"))
    return (purchase_events(events, until=as_of)
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(window_price).alias("window_price_sum"),
                 F.count(window_price).alias("window_price_count"),
                 F.max("event_timestamp").alias("last_purchase")))


def _purchase_summary(per_product: DataFrame, as_of) -> DataFrame:
    return (per_product.groupBy("user_id")
            .agg(F.sum("purchases").cast("bigint").alias("lifetime_purchase_count"),
                 F.try_divide(F.sum("window_price_sum"), F.sum("window_price_count"))
                 .alias("avg_order_value_90d"),
                 F.max("last_purchase").alias("last_purchase"))
            .withColumn("days_since_last_purchase",
                        calendar_days_between("last_purchase", ts_lit(as_of))))


def catalog_categories(products: DataFrame) -> DataFrame:
    """``(product_id, category)`` for catalog rows with a category, trimmed, case kept."""
    return (products.filter(F.col("category").isNotNull())
            .select("product_id", F.trim(F.col("category")).alias("category")))


def _preferred_category(per_product: DataFrame, products: DataFrame) -> DataFrame:
    votes = (per_product.select("user_id", "product_id", "purchases")
             .join(catalog_categories(products), "product_id")
             .groupBy("user_id", "category")
             .agg(F.sum("purchases").alias("votes")))
    # Most votes first, then the smallest name in binary order.
    return votes.groupBy("user_id").agg(
        F.min_by("category", F.struct(-F.col("votes"), F.col("category")))
        .alias("preferred_product_category"))


def lifetime_purchase_count(events: DataFrame, as_of) -> DataFrame:
    return (purchase_events(events, until=as_of)
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("lifetime_purchase_count")))


def avg_order_value(events: DataFrame, as_of, window_days: int = 90) -> DataFrame:
    in_window = F.col("event_timestamp") >= ts_lit(instant(as_of) - timedelta(days=window_days))
    return (purchase_events(events, until=as_of)
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.avg(F.when(in_window, F.col("price"))).alias("avg_order_value_90d")))


def days_since_last_purchase(events: DataFrame, as_of) -> DataFrame:
    return (purchase_events(events, until=as_of)
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("event_timestamp").alias("last_purchase"))
            .select("user_id",
                    calendar_days_between("last_purchase", ts_lit(as_of))
                    .alias("days_since_last_purchase")))


def preferred_product_category(events: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """One row per user with a purchase; null category when no purchase matches the catalog."""
    per_product = _user_product_purchases(events, as_of, 90)
    users = per_product.select("user_id").distinct()
    return users.join(_preferred_category(per_product, products), "user_id", "left")


def user_features(events: DataFrame, as_of, products: DataFrame | None = None,
                  window_days: int = 90) -> DataFrame:
    """The four user features for every user with a purchase at or before ``as_of``.

    ``avg_order_value_90d`` is a double here; the stored view narrows it to float.
    Without ``products`` the category is null.
    """
    per_product = _user_product_purchases(events, as_of, window_days)
    if products is None:
        category = F.lit(None).cast("string").alias("preferred_product_category")
        return _purchase_summary(per_product, as_of).select(
            "user_id", "lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase", category)
    per_category = (per_product.join(catalog_categories(products), "product_id", "left")
                    .groupBy("user_id", "category")
                    .agg(F.sum("purchases").alias("purchases"), F.sum("window_price_sum").alias("window_price_sum"),
                         F.sum("window_price_count").alias("window_price_count"),
                         F.max("last_purchase").alias("last_purchase")))
    known = F.col("category").isNotNull()
    # Most votes first, then the smallest name in binary order; purchases outside the catalog do not vote.
    preferred = F.min_by(F.when(known, F.col("category")),
                         F.when(known, F.struct(-F.col("purchases"), F.col("category"))))
    return (per_category.groupBy("user_id")
            .agg(F.sum("purchases").cast("bigint").alias("lifetime_purchase_count"),
                 F.try_divide(F.sum("window_price_sum"), F.sum("window_price_count")).alias("avg_order_value_90d"),
                 F.max("last_purchase").alias("last_purchase"),
                 preferred.alias("preferred_product_category"))
            .select("user_id", "lifetime_purchase_count", "avg_order_value_90d",
                    calendar_days_between("last_purchase", ts_lit(as_of)).alias("days_since_last_purchase"),
                    "preferred_product_category"))


def stamp_features(df: DataFrame, as_of, created) -> DataFrame:
    """Add the view's ``event_timestamp`` (snapshot instant) and ``created_timestamp`` (write time)."""
    return df.withColumns({"event_timestamp": ts_lit(as_of), "created_timestamp": ts_lit(created)})
