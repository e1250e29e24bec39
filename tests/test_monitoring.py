"""AUC, log loss, A/B statistics, canary verdicts and drift against plain-Python versions."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F


import brute
from cartwheel.operators import canary, drift, evaluation, experiments
from cartwheel.plans import drift as drift_jobs
from cartwheel.sources.tables import read_named


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "propensity double, converted long")


def test_exact_auc_counts_ties_half(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(800)] + [(None, 1), (0.5, None), (0.5, 2)]
    row = evaluation.overall_roc_auc(scored(spark, pairs)).first()
    usable = [(s, y) for s, y in pairs if s is not None and y in (0, 1)]
    assert row["auc"] == pytest.approx(brute.auc_pairs(*zip(*usable)), abs=1e-12)
    assert row["positives"] + row["negatives"] == len(usable)


def test_auc_is_null_for_one_class_and_empty(spark):
    one_class = evaluation.overall_roc_auc(scored(spark, [(0.1, 1), (0.2, 1)])).first()
    assert one_class["auc"] is None and one_class["positives"] == 2 and one_class["negatives"] == 0
    empty = evaluation.overall_roc_auc(scored(spark, [(None, 1)])).first()
    assert (empty["auc"], empty["positives"], empty["negatives"]) == (None, 0, 0)


def test_approx_auc_within_bound_even_with_crowded_scores(spark, sf001):
    log = read_named(spark, sf001, "prediction_log")
    exact = evaluation.overall_roc_auc(log).first()["auc"]
    assert evaluation.approx_roc_auc(log).first()["auc"] == pytest.approx(exact, abs=0.005)
    rng = random.Random(3)
    crowded = [(0.5 + rng.random() * 1e-9 * (1 + y), y) for y in (rng.randint(0, 1) for _ in range(5000))]
    crowded += [(0.5, rng.randint(0, 1)) for _ in range(2000)]
    df = scored(spark, crowded)
    assert evaluation.approx_roc_auc(df).first()["auc"] == pytest.approx(
        evaluation.overall_roc_auc(df).first()["auc"], abs=0.005)


def test_log_loss_clips_scores(spark):
    row = evaluation.log_loss(scored(spark, [(0.0, 1), (1.0, 1), (0.25, 0)])).first()
    expected = (-math.log(1e-15) - math.log(1 - 1e-15) - math.log(0.75)) / 3
    assert row["log_loss"] == pytest.approx(expected) and row["rows"] == 3


def test_sliced_auc_fails_only_below_floor(spark):
    rows = [(0.9, 1, "mobile"), (0.1, 0, "mobile"), (0.2, 1, "desktop"), (0.8, 0, "desktop"),
            (0.5, 1, "tablet"), (0.4, 0, "tablet"), (0.3, 1, "tv")]
    df = spark.createDataFrame(rows, "propensity double, converted long, device_type string")
    slices = {"mobile": "device_type = 'mobile'", "desktop": "device_type = 'desktop'", "tv": "device_type = 'tv'"}
    got = {r["slice"]: r for r in evaluation.sliced_auc(df, slices).collect()}
    assert got["mobile"]["passed"] is True and got["desktop"]["passed"] is False
    assert got["tv"]["auc"] is None and got["tv"]["passed"] is None


def test_welch_matches_incomplete_beta(spark):
    rng = random.Random(11)
    rows = [("x", "champion", int(rng.random() < 0.10), datetime(2026, 1, 1)) for _ in range(3000)]
    rows += [("x", "challenger", int(rng.random() < 0.13), datetime(2026, 1, 1)) for _ in range(600)]
    rows += [("x", "holdout", 1, datetime(2026, 1, 1)), ("x", "Challenger", 1, datetime(2026, 1, 1)),
             ("x", "champion", None, datetime(2026, 1, 1)), ("y", "champion", 1, datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "experiment_id string, variant_name string, converted int, assigned_at timestamp")
    got = {r["experiment_id"]: r for r in experiments.welch_t_test(df).collect()}
    c = [r[2] for r in rows if r[0] == "x" and r[1] == "champion" and r[2] is not None]
    t = [r[2] for r in rows if r[0] == "x" and r[1] == "challenger"]

    def mv(xs):
        mean = sum(xs) / len(xs)
        return mean, sum((x - mean) ** 2 for x in xs) / (len(xs) - 1)
    (mc, vc), (mt, vt) = mv(c), mv(t)
    a, b = vt / len(t), vc / len(c)
    tt = (mt - mc) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(t) - 1) + b * b / (len(c) - 1))
    p = brute.regularized_beta(dof / (dof + tt * tt), dof / 2, 0.5)
    assert got["x"]["t"] == pytest.approx(tt) and got["x"]["df"] == pytest.approx(dof)
    assert got["x"]["p_value"] == pytest.approx(p, rel=1e-9)
    assert got["x"]["winner"] == ("challenger" if p < 0.05 and tt > 0 else "champion" if p < 0.05 else None)
    assert got["y"]["t"] is None and got["y"]["significant"] is None and got["y"]["winner"] is None
    lift = {r["experiment_id"]: r for r in experiments.conversion_lift(df).collect()}
    assert lift["x"]["lift"] == pytest.approx((mt - mc) / mc)
    assert lift["y"]["treatment_rate"] is None and lift["y"]["lift"] is None


def test_assign_variants_is_sticky_and_md5_based(spark):
    import hashlib
    df = spark.createDataFrame([("r1", "u1"), ("r2", "u1"), ("r3", None), ("r4", "ü")],
                               "request_id string, user_id string")
    got = {r["request_id"]: (r["bucket"], r["variant_name"]) for r in experiments.assign_variants(df, "user_id", 10).collect()}
    for rid, uid in [("r1", "u1"), ("r4", "ü")]:
        bucket = int(hashlib.md5(uid.encode()).hexdigest()[:8], 16) % 100
        assert got[rid] == (bucket, "challenger" if bucket < 10 else "champion")
    assert got["r1"] == got["r2"] and got["r3"] == (None, "champion")


def test_canary_silent_challenger_is_healthy_but_flagged(spark):
    end = datetime(2026, 1, 1, 12, 0)
    rows = [("ep", "champion", "ModelLatency", end - timedelta(minutes=m), 100.0) for m in range(0, 20)]
    rows += [("ep", "challenger", "ModelLatency", end - timedelta(minutes=30), 500.0)]  # outside the window
    rows += [("ep2", "champion", "ModelLatency", end, 100.0), ("ep2", "challenger", "ModelLatency", end, 110.0),
             ("ep2", "challenger", "Invocation5XXErrors", end, 0.01), ("ep2", "challenger", "ModelLatency",
                                                                       end - timedelta(minutes=1), 999.0),
             ("ep3", "champion", "ModelLatency", end, 100.0), ("ep3", "challenger", "ModelLatency", end, None),
             ("ep3", "challenger", "Invocation5XXErrors", end, 1.0)]
    df = spark.createDataFrame(rows, "endpoint_name string, variant_name string, metric_name string, ts timestamp, "
                                     "value double")
    got = {r["endpoint_name"]: r for r in canary.canary_verdict(canary.variant_minute_metrics(df)).collect()}
    assert got["ep"]["has_data"] is False and got["ep"]["healthy"] is True
    assert got["ep2"]["challenger_latency"] == 110.0 and got["ep2"]["healthy"] is True
    assert got["ep3"]["healthy"] is False and got["ep3"]["challenger_latency"] == 0.0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_column_drift_matches_numpy(spark, tables, request):
    tables_dir = request.getfixturevalue("sf0001" if tables == "sf0.001" else "sf001")
    ref = read_named(spark, tables_dir, "training_examples")
    cur = read_named(spark, tables_dir, "prediction_log")
    got = {r["column"]: r for r in drift_jobs.column_drift(spark, tables_dir).collect()}
    ref_pd, cur_pd = ref.toPandas(), cur.toPandas()
    for col in drift_jobs.FEATURE_COLUMNS:
        a = [x for x in ref_pd[col].tolist() if x is not None and math.isfinite(x)]
        b = [x for x in cur_pd[col].tolist() if x is not None and math.isfinite(x)]
        method, stat = brute.drift_statistic(a, b)
        assert got[col]["method"] == method, col
        assert got[col]["statistic"] == pytest.approx(stat, rel=1e-6, abs=1e-9), col


def test_each_method_on_planted_data(spark):
    rng = random.Random(5)
    small_ref = [(float(rng.randint(0, 9)), float(rng.randint(0, 3)), float(rng.randint(0, 1))) for _ in range(400)]
    shifted = [(float(rng.randint(3, 12)), float(rng.randint(0, 3)), float(rng.random() < 0.8)) for _ in range(900)]
    schema = "a double, b double, c double"
    got = {r["column"]: r for r in drift.column_drift(spark.createDataFrame(small_ref, schema),
                                                      spark.createDataFrame(shifted, schema)).collect()}
    for col, idx in (("a", 0), ("b", 1), ("c", 2)):
        method, stat = brute.drift_statistic([r[idx] for r in small_ref], [r[idx] for r in shifted])
        assert got[col]["method"] == method and got[col]["statistic"] == pytest.approx(stat, rel=1e-6, abs=1e-12)
    assert got["a"]["method"] == "ks" and got["a"]["drifted"]
    assert got["b"]["method"] == "chisquare" and not got["b"]["drifted"]
    assert got["c"]["method"] == "z" and got["c"]["drifted"]
    same = spark.createDataFrame(small_ref, schema)
    assert all(not r["drifted"] for r in drift.column_drift(same, same).collect())
    flag = drift.dataset_drift(drift.column_drift(same, same).limit(0)).first()
    assert flag["columns_tested"] == 0 and flag["share"] is None and flag["dataset_drift"] is False


def test_approx_drift_close_to_exact(spark, sf001):
    exact = {r["column"]: r for r in drift_jobs.column_drift(spark, sf001).collect()}
    approx = {r["column"]: r for r in drift_jobs.approx_column_drift(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for col, r in exact.items():
        assert approx[col]["method"] == r["method"]
        assert approx[col]["statistic"] == pytest.approx(r["statistic"], abs=0.01)
        if abs(r["statistic"] - r["threshold"]) > 0.01:
            assert approx[col]["drifted"] == r["drifted"]



def test_sketched_distinct_users_exact_when_small_and_close_otherwise(spark, sf001):
    from cartwheel.operators import clickstream
    from cartwheel.functions.time import utc_day
    events = read_named(spark, sf001, "silver_events")
    got = {r[0]: (r[1], r[2]) for r in clickstream.approx_distinct_users_daily(events).collect()}
    exact = {r[0]: (r[1], r[2]) for r in events.groupBy(utc_day("event_timestamp").alias("d")).agg(
        F.count(F.lit(1)), F.count_distinct("user_id")).collect()}
    assert set(got) == set(exact)
    for day, (rows, users) in exact.items():
        assert got[day][0] == rows
        if users < 100:
            assert got[day][1] == users
        else:
            assert abs(got[day][1] - users) <= 0.05 * users


def test_weekly_drift_equals_drift_of_each_week(spark, sf001):
    from cartwheel.functions.time import utc_week_start
    weekly = {(r["week_start"], r["column"]): r for r in drift_jobs.drift_by_week(spark, sf001).collect()}
    ref = read_named(spark, sf001, "training_examples")
    log = read_named(spark, sf001, "prediction_log").withColumn("w", utc_week_start("logged_at"))
    weeks = sorted({k[0] for k in weekly})
    for week in (weeks[0], weeks[-1]):
        alone = drift.column_drift(ref, log.filter(F.col("w") == F.lit(week)), drift_jobs.FEATURE_COLUMNS)
        for r in alone.collect():
            w = weekly[(week, r["column"])]
            assert (w["method"], w["drifted"]) == (r["method"], r["drifted"])
            assert w["statistic"] == pytest.approx(r["statistic"], rel=1e-9, abs=1e-12)
