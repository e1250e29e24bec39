"""Model split, input matrix, training on a planted signal, gates and scoring."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwheel.operators import evaluation
from cartwheel.operators import model as mdl
from cartwheel.operators import model_checks as mc
from cartwheel.plans import model as jobs
from cartwheel.sources.tables import read_named


def test_split_depends_only_on_id(spark, sf001):
    ex = read_named(spark, sf001, "training_examples")
    a = {r[0]: r[1] for r in jobs.split_train_validation(spark, sf001).collect()}
    shuffled = ex.repartition(7, "target").select("example_id", mdl.split_flag(F.col("example_id")).alias("v"))
    assert {r[0]: r[1] for r in shuffled.collect()} == a
    n = len(a)
    share = sum(a.values()) / n
    assert abs(share - 0.2) <= 3 * (0.2 * 0.8 / n) ** 0.5


def test_input_matrix_keeps_order_and_nulls(spark, sf001):
    row = jobs.model_input_matrix(spark, sf001).filter(F.col("example_id") == 2).first()
    src = read_named(spark, sf001, "training_examples").filter(F.col("example_id") == 2).first()
    assert row["features"] == [None if src[c] is None else float(src[c]) for c in mdl.NUMERIC_FEATURES]
    assert row["label"] == src["target"] and row["preferred_product_category"] == src["preferred_product_category"]


def planted(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        carts = rng.randint(0, 5)
        aov = None if rng.random() < 0.3 else rng.uniform(5, 200)
        target = int(rng.random() < (0.05 + 0.15 * carts))
        rows.append((i, rng.randint(0, 10 ** 9), rng.randint(0, 9), aov, rng.choice([None, 3, 40]),
                     rng.choice([None, "books", "toys"]), rng.randint(1, 900), rng.randint(1, 9), carts,
                     rng.randint(0, 1), 0, target))
    return spark.createDataFrame(rows, "example_id long, session_uuid long, lifetime_purchase_count long, "
                                       "avg_order_value_90d double, days_since_last_purchase long, "
                                       "preferred_product_category string, session_duration_seconds long, "
                                       "distinct_products_viewed_count long, add_to_cart_count long, "
                                       "device_type_mobile int, device_type_desktop int, target int")


def test_training_learns_planted_signal_and_round_trips(spark, tmp_path):
    df = planted(spark)
    flag = mdl.split_flag(F.col("example_id"))
    result, train_rows, valid_rows = mdl.train(df, flag, max_trees=40, learning_rate=0.1, first_stage=16)
    assert 1 <= result.trees <= 40 and len(result.curve) >= result.trees
    assert result.curve[result.trees - 1] == min(result.curve)
    holdout = df.filter(flag)
    s = mdl.propensity(result.model, holdout)
    auc = evaluation.overall_roc_auc(s, "propensity", "target").first()["auc"]
    assert auc > 0.7
    rate = df.filter(~flag).agg(F.avg("target")).first()[0]
    base = evaluation.log_loss(holdout.withColumn("p", F.lit(rate)), "p", "target").first()["log_loss"]
    assert evaluation.log_loss(s, "propensity", "target").first()["log_loss"] < base
    mdl.save(result, str(tmp_path / "m"), {"auc": auc})
    loaded, info = mdl.load(spark, str(tmp_path / "m"))
    again = mdl.propensity(loaded, holdout)
    a = {r[0]: r[1] for r in s.select("example_id", "propensity").collect()}
    b = {r[0]: r[1] for r in again.select("example_id", "propensity").collect()}
    assert a == b and info["trees"] == result.trees
    assert mc.invariance_test(lambda d: mdl.propensity(loaded, d), holdout).first()["violations"] == 0


def test_late_stopping_fits_few_more_trees_than_it_keeps(spark, monkeypatch):
    fitted = []

    class Stage:
        def __init__(self, trees, *_):
            fitted.append(trees)

        def fit(self, rows):
            return self

    monkeypatch.setattr(mdl, "_pipeline", Stage)
    monkeypatch.setattr(mdl, "round_curve", lambda *_: [1 / i for i in range(1, fitted[-1] + 1)])  # every round is better
    monkeypatch.setattr(mdl, "TASK_ROWS", 100, raising=False)
    result, *cached = mdl.train(planted(spark, 800).coalesce(1), mdl.split_flag(F.col("example_id")))
    assert result.trees == 250 and sum(fitted) < 2 * 250
    assert cached[0].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    for rows in cached:
        rows.unpersist()


def test_large_tables_fit_no_round_twice(spark, monkeypatch):
    fitted = []

    class Stage:
        def __init__(self, trees, *_):
            fitted.append(trees)

        def fit(self, rows):
            return self

    monkeypatch.setattr(mdl, "_pipeline", Stage)
    monkeypatch.setattr(mdl, "round_curve", lambda *_: [1 / i for i in range(1, fitted[-1] + 1)])
    monkeypatch.setattr(mdl, "TASK_ROWS", 100)
    result, *cached = mdl.train(planted(spark, 800), mdl.split_flag(F.col("example_id")))
    assert result.trees == 250 and fitted == [250]
    for rows in cached:
        rows.unpersist()


def test_constant_inputs_are_left_out_without_changing_scores(spark):
    df = planted(spark, 800)  # device_type_desktop is 0 throughout, and six features are never missing
    result, *cached = mdl.train(df, mdl.split_flag(F.col("example_id")), max_trees=5)
    assert result.model.stages[-1].numFeatures == 10
    whole = mdl.first_rounds(mdl._pipeline(5, 0.05, 42, 4, 3).fit(cached[0]), result.trees)
    scores = [mdl.propensity(model, df).select("example_id", "propensity").orderBy("example_id").collect() for model in (result.model, whole)]
    assert scores[0] == scores[1]
    for rows in cached:
        rows.unpersist()


def test_a_cut_model_equals_a_shorter_fit(spark, tmp_path):
    rows = mdl.training_frame(planted(spark, 800))
    long, short = (mdl._pipeline(trees, 0.1, 42, 3, 3).fit(rows) for trees in (8, 3))
    cut = mdl.first_rounds(long, 3)
    cut.write().save(str(tmp_path / "cut"))
    expected = mdl.propensity(short, rows).select("example_id", "propensity").orderBy("example_id").collect()
    for model in (cut, PipelineModel.load(str(tmp_path / "cut"))):
        assert mdl.propensity(model, rows).select("example_id", "propensity").orderBy("example_id").collect() == expected


def test_best_round_rule():
    # Nine flat rounds then an improvement: training goes on and keeps the later round.
    assert mdl.best_round([5, 4, 3] + [3.5] * 9 + [2.0]) == (13, 13)
    # Ten rounds without a lower loss stop the run; a later improvement is never reached.
    assert mdl.best_round([5, 4, 3] + [3.5] * 10 + [2.0]) == (3, 13)
    assert mdl.best_round([5, 4, 3]) == (3, 3)
    assert mdl.best_round([1, 1, 1]) == (1, 3)


def formula(df):
    return df.withColumn("propensity", 1 / (1 + F.exp(-(F.col("add_to_cart_count") * 0.5 - 2))))


def test_behaviour_tests_with_formula_scorer(spark):
    df = planted(spark, 200)
    inv = mc.invariance_test(formula, df).first()
    assert (inv["rows_tested"], inv["violations"], inv["passed"]) == (200, 0, True)
    direc = mc.directional_test(formula, df).first()
    assert direc["rows_tested"] == df.filter("add_to_cart_count > 0").count()
    assert direc["violations"] == 0 and direc["passed"] is True
    flat = mc.directional_test(lambda d: d.withColumn("propensity", F.lit(0.5)), df).first()
    assert flat["passed"] is False
    none = mc.directional_test(formula, df.filter("add_to_cart_count < 0")).first()
    assert (none["rows_tested"], none["violations"], none["passed"]) == (0, 0, True)
    missing = mc.invariance_test(formula, df.drop("session_uuid")).first()
    assert missing["passed"] is None


def test_promotion_gate_is_strict(spark):
    df = spark.createDataFrame([(0.9, 1), (0.1, 0), (0.4, 1), (0.6, 0)], "propensity double, target int")
    row = mc.evaluate_candidate(df, production_auc=0.7).first()
    assert row["new_model_auc"] == pytest.approx(0.75) and row["is_better"] is True
    # A gain of exactly the margin is not enough.
    assert mc.evaluate_candidate(df, production_auc=0.745).first()["is_better"] is False
    assert mc.evaluate_candidate(df).first()["prod_model_auc"] == -1.0


def test_checks_combine_with_skips(spark):
    slices = spark.createDataFrame([("a", True), ("b", None)], "slice string, passed boolean")
    inv = spark.createDataFrame([(10, 0, True)], "rows_tested long, violations long, passed boolean")
    skipped = spark.createDataFrame([(0, 0, True)], "rows_tested long, violations long, passed boolean")
    got = {r[0]: r[1] for r in mc.combine_checks(slices, inv, skipped).collect()}
    assert got == {"slice:a": True, "slice:b": None, "invariance": True, "directional": None, "overall": True}
