"""Inputs and stops that a long-running pipeline meets sooner or later.  All records are made up for the tests."""

import base64
import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import backfill, drift, evaluation, ingest, model, store, user_features
from cartwheel.operators.prefix import cumulative, in_ranges
from cartwheel.plans import ingestion
from cartwheel.streaming.ingestion import make_batch_writer

UTC = timezone.utc
EVENT = {"event_id": "e", "event_type": "search", "session_id": "s", "client_timestamp": "2026-01-01T00:00:00Z"}


def records(spark, payloads):
    now = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(str(i), now, base64.b64encode(p.encode()).decode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "sequence_number string, arrival_timestamp timestamp, data string")


def test_only_one_complete_object_counts(spark):
    good = json.dumps(EVENT)
    payloads = [good, f" {good}\n", good + " xyz", good + good, good + "}", f"{good},{good}", "[1],[2", f"[{good}]", "",
                json.dumps(EVENT | {"client_timestamp": "2026-01-01T00:00:00Z\n"}), json.dumps(EVENT | {"client_timestamp": "0000-01-01T00:00:00Z"})]
    rows = ingest.check_records(records(spark, payloads)).orderBy(F.col("sequence_number").cast("int")).collect()
    assert [r.is_valid for r in rows] == [True, True] + [False] * 9
    assert [r.is_json_object for r in rows] == [True, True] + [False] * 7 + [True, True]


def test_a_batch_of_rejects_only_is_quarantined(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("events", "topic", "quarantine", "counts")]
    write = make_batch_writer(*paths)
    write(records(spark, ["nonsense", "{}"]), 0)
    write(records(spark, [json.dumps(EVENT)]), 1)
    assert spark.read.parquet(paths[2]).count() == 2 and spark.read.parquet(paths[1]).count() == 1


def test_a_merge_that_stops_before_its_commit_loses_no_key(spark, tmp_path):
    t = datetime(2026, 3, 1, tzinfo=UTC)
    schema = ("session_id string, session_duration_seconds long, distinct_products_viewed_count long, "
              "add_to_cart_count long, event_timestamp timestamp")
    table = store.LatestValueTable(spark, str(tmp_path / "latest"), store.SESSION_VIEW,
                                   spark.createDataFrame([], schema).schema)
    table.merge(spark.createDataFrame([(f"s{i}", 1, 1, 0, t) for i in range(50)], schema), 0)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "latest" / "rows").rglob("*.parquet")}
    # A write that stopped: its rows are there, its manifest row is not.
    spark.createDataFrame([("s1", 9, 9, 9, t, 1)], schema + ", _batch long").write.parquet(str(tmp_path / "latest" / "rows" / "stopped"))
    assert table.read().count() == 50 and table.read().where("session_duration_seconds = 9").isEmpty()
    table.merge(spark.createDataFrame([("s1", 2, 2, 0, t + timedelta(hours=1))], schema), 1)
    assert table.read().count() == 50 and table.read().where("session_id = 's1'").first()[1] == 2
    assert all(f.stat().st_mtime_ns == stamp for f, stamp in before.items())


def test_one_extreme_value_is_part_of_the_distance(spark):
    reference = spark.range(20000).select((F.col("id") % 1000).cast("double").alias("x"))
    current = reference.unionByName(spark.createDataFrame([(5e7,)], "x double"))
    exact = drift.column_drift(reference, current, ["x"]).first()
    rough = drift.approx_column_drift(reference, current, ["x"]).first()
    assert abs(exact.statistic - rough.statistic) <= 0.01 and exact.drifted == rough.drifted


def test_curves_that_cross_far_out_stay_within_the_error(spark):
    body = spark.range(20000).select((F.col("id") % 1000).cast("double").alias("x"))
    reference = body.unionByName(spark.createDataFrame([(1e4,)] * 5 + [(9e4,)] * 4, "x double"))
    current = body.unionByName(spark.createDataFrame([(5e4,)] * 9, "x double"))
    exact = drift.column_drift(reference, current, ["x"]).first()
    rough = drift.approx_column_drift(reference, current, ["x"]).first()
    assert exact.statistic > 0.012 and abs(exact.statistic - rough.statistic) <= 0.01


@pytest.mark.parametrize("rare, method", [(4.0, "jensenshannon"), (4.0 + 1e-15, "wasserstein"), (1e12, "wasserstein")])
def test_one_rare_value_decides_the_method(spark, rare, method):
    reference = spark.range(5000).select((F.col("id") % 5).cast("double").alias("x"), F.lit(7).alias("same"))
    current = reference.where("x != 3").unionByName(spark.createDataFrame([(rare, 7), (None, None), (float("nan"), 7)], "x double, same int"))
    exact = {r.column: r for r in drift.column_drift(reference, current, ["x", "same"]).collect()}
    rough = {r.column: r for r in drift.approx_column_drift(reference, current, ["x", "same"]).collect()}
    assert rough["x"].method == exact["x"].method == method and rough["same"].statistic == exact["same"].statistic == 0
    assert abs(exact["x"].statistic - rough["x"].statistic) <= (0.01 if method == "wasserstein" else 1e-12)


def test_ranges_hold_equal_shares_beside_an_extreme_value(spark):
    values = spark.range(20000).select(F.lit("a").alias("k"), F.col("id").cast("double").alias("v"), F.lit(1).alias("n"))
    rows = values.unionByName(spark.createDataFrame([("a", 1e15, 1), ("b", 5.0, 3), ("b", 6.0, 4)], "k string, v double, n int"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        ranged = in_ranges(rows, ["k"], "v")
    finally:
        spark.conf.set(setting, before)
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 0.5 * sum(sizes)
    sums = {(r.k, r.v): (r.cum_n, r.next_v) for r in cumulative(ranged, ["k"], "v", ["n"], with_next=True).collect()}
    assert all(sums["a", float(i)] == (i + 1, i + 1.0 if i < 19999 else 1e15) for i in range(20000))
    assert (sums["a", 1e15], sums["b", 5.0], sums["b", 6.0]) == ((20001, None), (3, 6.0), (7, None))


def test_an_empty_log_has_no_auc(spark):
    row = evaluation.approx_roc_auc(spark.createDataFrame([], "propensity double, converted int")).first()
    assert tuple(row) == (None, 0, 0)


def test_empty_slices_are_listed_on_request(spark):
    rows = spark.createDataFrame([(0.1, 0, 1), (0.9, 1, 1)], "propensity double, converted int, a int")
    got = {r.slice: (r.rows, r.auc, r.passed) for r in evaluation.sliced_auc(rows, {"some": "a = 1", "none": "a = 2"}, keep_empty=True).collect()}
    assert got == {"some": (2, 1.0, True), "none": (0, None, None)}


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_the_price_window_is_the_same_in_every_zone(spark, zone):
    as_of = datetime(2026, 4, 1, tzinfo=UTC)
    schema = "user_id string, event_type string, product_id string, price double, event_timestamp timestamp"
    events = spark.createDataFrame([("u", "purchase", "p", 10.0, as_of - timedelta(days=90))], schema)
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert user_features.avg_order_value(events, as_of).first().avg_order_value_90d == 10.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_category_may_be_named_like_a_column(spark):
    t = datetime(2026, 1, 1, 12, tzinfo=UTC)
    schema = "user_id string, event_type string, product_id string, price double, event_timestamp timestamp"
    events = spark.createDataFrame([("u", "purchase", "p", 10.0, t)], schema)
    products = spark.createDataFrame([("p", "day"), ("q", "user_id")], "product_id string, category string")
    got = backfill.user_feature_snapshots(events, products, datetime(2026, 1, 2, tzinfo=UTC), datetime(2026, 1, 2, tzinfo=UTC)).first()
    assert got.preferred_product_category == "day"


def test_many_categories_can_be_trained_on(spark):
    rows = spark.range(300).select("id", (F.col("id") % 2).cast("int").alias(model.LABEL), F.format_string("c%d", F.col("id") % 70).alias(model.TEXT_FEATURE),
                                   *[F.lit(1.0).alias(c) for c in model.NUMERIC_FEATURES])
    result, *_ = model.train(rows, F.col("id") % 5 == 0, max_trees=2)
    assert result.trees >= 1


def test_archive_and_quarantine_can_run_again(spark, tmp_path):
    raw = records(spark, [json.dumps(EVENT), "nonsense", "{}"]).unionByName(
        spark.createDataFrame([("9", datetime(2026, 1, 1, 5, tzinfo=UTC), "two\nlines")], "sequence_number string, arrival_timestamp timestamp, data string"))
    archived, rejected = str(tmp_path / "archive"), str(tmp_path / "quarantine")
    _, rejects = ingest.ingest(raw)
    for _ in range(2):
        ingestion.archive(raw, archived)
        ingestion.quarantine(rejects, rejected)
    assert ingestion.read_archive(spark, archived).count() == 3 and spark.read.text(f"{archived}/_errors").count() == 1
    assert spark.read.parquet(rejected).count() == 3
    # Another load of the same hour adds to it.
    ingestion.archive(raw.where("sequence_number = '0'").withColumn("sequence_number", F.lit("10")), archived)
    assert ingestion.read_archive(spark, archived).count() == 4
