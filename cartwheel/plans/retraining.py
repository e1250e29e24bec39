"""Weekly retraining from the feature store: training set, model, gate, checks and staging in one run."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import evaluation as ev
from cartwheel.operators import model as mdl
from cartwheel.operators import model_checks as mc
from cartwheel.operators import quality, store
from cartwheel.plans.model import LEARNING_RATE, MAX_TREES, SEED, VALIDATION_FRACTION
from cartwheel.plans.store import training_set_rules
from cartwheel.runtime import materialize, work_path
from cartwheel.sources.tables import read_named

#: AUC that stands for "no model in production", and the gain that a new model must show.
NO_PRODUCTION_AUC = -1.0
LEAST_GAIN = 0.005
#: Trees are piecewise constant, so one more cart add often leaves a score as it is.
DIRECTIONAL_ALLOWED = 0.5
FEATURES = [*store.USER_VIEW.features, *store.SESSION_VIEW.features]


def labels_with_features(labels: DataFrame, histories: list[tuple[store.FeatureView, DataFrame]]) -> DataFrame:
    """Labels with each view's features as known at the label's time, and ``<view>_matched`` where there was a row."""
    for view, history in histories:
        flag = f"{view.name}_matched"
        marked = replace(view, features=(*view.features, flag))
        labels = store.as_of_join(labels, history.withColumn(flag, F.lit(True)).select(*marked.columns), marked)
    return labels


def retrain(training_set: DataFrame, model_path: str, production_auc: float = NO_PRODUCTION_AUC) -> dict:
    """Train on a stored training set, save the model under ``model_path``, and decide on staging.

    The model knows nothing of devices: those inputs are null in every row.
    Model checks whose columns are absent are skipped.
    """
    spark = training_set.sparkSession
    unknown = [c for c in mdl.NUMERIC_FEATURES if c not in FEATURES]
    examples = training_set.withColumns({c: F.lit(None).cast("int") for c in unknown})
    held_out = mdl.split_flag(F.col("label_id"), VALIDATION_FRACTION, SEED)
    version = datetime.now(timezone.utc).strftime("v%Y.%m.%d.%H%M%S")
    result, *cached = mdl.train(examples, held_out, MAX_TREES, LEARNING_RATE, SEED, version=version)
    for rows in cached:
        rows.unpersist()

    holdout = examples.where(held_out)
    scored = materialize(mdl.propensity(result.model, holdout).select("propensity", "target"))
    metrics = {"validation_rows": scored.count(),
               "validation_log_loss": ev.log_loss(scored, "propensity", "target").first()["log_loss"],
               "validation_auc": ev.overall_roc_auc(scored, "propensity", "target").first()["auc"]}
    mdl.save(result, model_path, metrics | {"features": FEATURES})

    directional = mc.directional_test(lambda df: mdl.propensity(result.model, df), holdout,
                                      allowed_share=DIRECTIONAL_ALLOWED).first()
    auc = metrics["validation_auc"]
    is_better = auc is not None and auc > production_auc + LEAST_GAIN
    staged = is_better and directional["passed"]
    spark.createDataFrame([(version, "Staging" if staged else "None", datetime.now(timezone.utc))],
                          "version string, stage string, decided_at timestamp").write.parquet(f"{model_path}/stage")
    return metrics | {"is_better": is_better, "checks_passed": directional["passed"], "staged": staged}


def retrain_from_feature_store(spark: SparkSession, tables_dir: str, run_path: str | None = None) -> DataFrame:
    """Build, validate and write the training set of all session outcomes, then train, check and stage a model on it."""
    run_path = run_path or work_path(spark, "retraining")
    histories = [(store.USER_VIEW, read_named(spark, tables_dir, "user_feature_rows")),
                 (store.SESSION_VIEW, read_named(spark, tables_dir, "session_feature_rows"))]
    labels = read_named(spark, tables_dir, "session_outcomes").select(
        "label_id", "user_id", "session_id", "event_timestamp", "target")
    labels_with_features(labels, histories).write.parquet(f"{run_path}/training_set")
    training_set = spark.read.parquet(f"{run_path}/training_set")
    quality.enforce(quality.validate_table(training_set, training_set_rules()))
    counts = training_set.agg(F.count("*").alias("rows"), F.count("user_matched").alias("rows_with_user_features"),
                              F.count("session_matched").alias("rows_with_session_features")).first().asDict()
    report = counts | retrain(training_set.drop("user_matched", "session_matched"), f"{run_path}/model")
    columns = {"rows": "bigint", "rows_with_user_features": "bigint", "rows_with_session_features": "bigint",
               "validation_rows": "bigint", "validation_log_loss": "double", "validation_auc": "double",
               "is_better": "boolean", "checks_passed": "boolean", "staged": "boolean"}
    return spark.createDataFrame([tuple(report[c] for c in columns)], ", ".join(f"{c} {t}" for c, t in columns.items()))
