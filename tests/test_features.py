"""User features, sessions, store and quality gate on small hand-made rows."""

from datetime import datetime, timedelta, timezone

import pytest

from cartwheel.operators import quality, store
from cartwheel.operators import user_features as uf
from cartwheel.operators.backfill import user_feature_snapshots

UTC = timezone.utc
AS_OF = datetime(2026, 4, 1, tzinfo=UTC)
EVENTS = ("event_id string, event_type string, user_id string, session_id string, product_id string, "
          "price double, device_type string, event_timestamp timestamp, server_timestamp timestamp")


def events(spark, rows):
    full = [(r + (None,) * (9 - len(r))) for r in rows]
    full = [r[:8] + (r[8] or r[7],) for r in full]
    return spark.createDataFrame(full, EVENTS)


def test_user_features_follow_the_rules(spark):
    products = spark.createDataFrame(
        [("pA", "toys "), ("pB", "books"), ("pC", "books"), ("pD", None)], "product_id string, category string")
    ev = events(spark, [
        ("e1", "purchase", "u1", "s1", "pA", 10.0, None, AS_OF - timedelta(days=1)),
        ("e2", "purchase", "u2", "s2", "pB", 20.0, None, AS_OF),
        ("e3", "purchase", "u2", "s3", "pC", 30.0, None, AS_OF - timedelta(days=100)),
        ("e4", "page_view", "u1", "s1", "pB", None, None, AS_OF),
        ("e5", "purchase", "u3", "s4", "pA", None, None, AS_OF - timedelta(days=90)),  # exactly 90 days: inside
        ("e6", "purchase", "u3", "s4", "pA", 0.0, None, AS_OF - timedelta(days=90, seconds=1)),  # just outside
        ("e7", "purchase", "u4", "s5", "pB", 5.0, None, AS_OF + timedelta(seconds=1)),  # future: ignored
        ("e8", "purchase", None, "s6", "pB", 5.0, None, AS_OF),  # anonymous: ignored
        ("e9", "purchase", "u5", "s7", "pD", 7.0, None, AS_OF - timedelta(minutes=2)),  # no category
        ("e9", "purchase", "u5", "s7", "pD", 7.0, None, AS_OF - timedelta(minutes=2)),  # repeated row counts
        ("e10", "purchase", "u6", "s8", "pA", 1.0, None, AS_OF - timedelta(days=2)),
        ("e11", "purchase", "u6", "s8", "pB", 1.0, None, AS_OF - timedelta(days=2)),  # tie: books < toys
    ])
    got = {r[0]: tuple(r[1:]) for r in uf.user_features(ev, AS_OF, products).collect()}
    assert got["u1"] == (1, 10.0, 1, "toys")
    assert got["u2"] == (2, 20.0, 0, "books")
    assert got["u3"] == (2, None, 90, "toys")
    assert got["u5"] == (2, 7.0, 1, None)
    assert got["u6"] == (2, 1.0, 2, "books")
    assert set(got) == {"u1", "u2", "u3", "u5", "u6"}


def test_calendar_days_count_dates_not_hours(spark):
    ev = events(spark, [("e1", "purchase", "u1", "s", "p", 1.0, None, datetime(2026, 3, 31, 23, 59, tzinfo=UTC))])
    row = uf.days_since_last_purchase(ev, datetime(2026, 4, 1, 0, 1, tzinfo=UTC)).first()
    assert row["days_since_last_purchase"] == 1


def test_as_of_join_edges(spark):
    t = datetime(2026, 3, 1, tzinfo=UTC)
    labels = spark.createDataFrame([(1, "u1", t), (2, "u2", t), (3, None, t), (4, "u3", t), (5, "u4", t)],
                                   "label_id long, user_id string, event_timestamp timestamp")
    rows = [
        ("u1", 1, None, None, None, t, t),  # at exactly t: used
        ("u1", 9, 5.0, 1, "x", t - timedelta(days=1), t),
        ("u2", 2, 1.0, 1, "a", t - timedelta(days=90), t),  # exactly the TTL: used
        ("u3", 3, 1.0, 1, "a", t - timedelta(days=90, seconds=1), t),  # just past the TTL
        ("u4", 4, 1.0, 1, "a", t + timedelta(seconds=1), t),  # later than t: never used
        ("u4", 5, 1.0, 1, "a", t - timedelta(days=3), t),
        ("u4", 6, 1.0, 1, "b", t - timedelta(days=3), t + timedelta(days=1)),  # newer write wins
    ]
    feats = spark.createDataFrame(rows, "user_id string, lifetime_purchase_count long, avg_order_value_90d float, "
                                        "days_since_last_purchase long, preferred_product_category string, "
                                        "event_timestamp timestamp, created_timestamp timestamp")
    got = {r["label_id"]: r for r in store.as_of_join(labels, feats, store.USER_VIEW).collect()}
    assert got[1]["lifetime_purchase_count"] == 1 and got[1]["avg_order_value_90d"] is None
    assert got[2]["lifetime_purchase_count"] == 2
    assert got[3]["lifetime_purchase_count"] is None
    assert got[4]["lifetime_purchase_count"] is None
    assert got[5]["lifetime_purchase_count"] == 6


def test_latest_value_table_merges_incrementally(spark, tmp_path):
    t = datetime(2026, 3, 1, tzinfo=UTC)
    schema = ("session_id string, session_duration_seconds long, distinct_products_viewed_count long, "
              "add_to_cart_count long, event_timestamp timestamp")
    first = spark.createDataFrame([("s1", 10, 1, 0, t), ("s2", 5, 1, 1, t)], schema)
    second = spark.createDataFrame([("s1", 20, 2, 0, t + timedelta(hours=1)), ("s2", 1, 1, 0, t - timedelta(1))],
                                   schema)
    table = store.LatestValueTable(spark, str(tmp_path / "latest"), store.SESSION_VIEW, first.schema)
    table.merge(first)
    table.merge(second)
    table.merge(second)  # a replayed batch changes nothing
    got = {r[0]: r[1] for r in table.read().collect()}
    assert got == {"s1": 20, "s2": 5}


def test_materialize_records_range_and_continues(spark, tmp_path):
    t = datetime(2026, 4, 1, tzinfo=UTC)
    schema = ("session_id string, session_duration_seconds long, distinct_products_viewed_count long, "
              "add_to_cart_count long, event_timestamp timestamp")
    hist = spark.createDataFrame([("s1", 1, 1, 0, t - timedelta(days=3)), ("s1", 2, 1, 0, t - timedelta(days=1)),
                                  ("s2", 3, 1, 0, t + timedelta(hours=5))], schema)
    path = str(tmp_path / "online")
    first = store.materialize(spark, hist, store.SESSION_VIEW, path, end=t)
    assert {r[0]: r[1] for r in first.collect()} == {"s1": 2}
    second = store.materialize(spark, hist, store.SESSION_VIEW, path, end=t + timedelta(days=1))
    assert {r[0]: r[1] for r in second.collect()} == {"s1": 2, "s2": 3}


def test_quality_gate_counts_and_stops(spark):
    rows = spark.createDataFrame(
        [("u1", 1, 1.0, 1, "books ", datetime(2026, 1, 1), datetime(2026, 1, 1)),
         ("u1", 1, 1.0, 1, "books", datetime(2026, 1, 1), datetime(2026, 1, 1)),
         (None, -1, -2.0, None, "nope", None, datetime(2026, 1, 1))],
        "user_id string, lifetime_purchase_count long, avg_order_value_90d float, days_since_last_purchase long, "
        "preferred_product_category string, event_timestamp timestamp, created_timestamp timestamp")
    products = spark.createDataFrame([("p", " books")], "product_id string, category string")
    result = {r[0]: (r[1], r[2]) for r in quality.validate_table(rows, quality.user_feature_rules(products)).collect()}
    assert result == {"user_id_not_null": (1, False), "event_timestamp_not_null": (1, False),
                      "snapshot_unique": (2, False), "lifetime_purchase_count_non_negative": (1, False),
                      "days_since_last_purchase_non_negative": (0, True),
                      "avg_order_value_non_negative": (1, False), "category_known": (1, False)}
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.validate_table(rows, quality.user_feature_rules(products)))


def test_snapshots_never_see_later_events(spark):
    products = spark.createDataFrame([("pA", "toys")], "product_id string, category string")
    day = datetime(2026, 1, 2, tzinfo=UTC)
    ev = events(spark, [
        ("e1", "purchase", "u1", "s", "pA", 4.0, None, day),  # exactly at midnight: in that day's snapshot
        ("e2", "purchase", "u1", "s", "pA", 8.0, None, day + timedelta(seconds=1)),
    ])
    snaps = {r["event_timestamp"]: r for r in user_feature_snapshots(ev, products, datetime(2026, 1, 1, tzinfo=UTC),
                                                                        datetime(2026, 1, 3, tzinfo=UTC)).collect()}
    assert datetime(2026, 1, 1) not in snaps
    assert snaps[datetime(2026, 1, 2)]["lifetime_purchase_count"] == 1
    assert snaps[datetime(2026, 1, 3)]["lifetime_purchase_count"] == 2
    assert snaps[datetime(2026, 1, 3)]["avg_order_value_90d"] == pytest.approx(6.0)


def test_lookup_keeps_unknown_keys_and_applies_ttl_when_asked(spark):
    t = datetime(2026, 3, 1, tzinfo=UTC)
    latest = spark.createDataFrame([("s1", 5, 2, 1, t - timedelta(days=3)), ("s2", 7, 3, 0, t)],
                                   "session_id string, session_duration_seconds long, "
                                   "distinct_products_viewed_count long, add_to_cart_count long, "
                                   "event_timestamp timestamp")
    requests = spark.createDataFrame([("r1", "s1"), ("r2", "s2"), ("r3", "nope"), ("r4", None)],
                                     "request_id string, session_id string")
    plain = {r["request_id"]: r["add_to_cart_count"] for r in
             store.lookup_features(requests, [(store.SESSION_VIEW, latest)]).collect()}
    assert plain == {"r1": 1, "r2": 0, "r3": None, "r4": None}
    fresh = {r["request_id"]: r["session_duration_seconds"] for r in
             store.lookup_features(requests, [(store.SESSION_VIEW, latest)], now=t).collect()}
    assert fresh == {"r1": None, "r2": 7, "r3": None, "r4": None}
