"""Training, gating and scoring jobs for the purchase-propensity model."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import evaluation as ev
from cartwheel.operators import experiments as ex
from cartwheel.operators import model as mdl
from cartwheel.operators import model_checks as mc
from cartwheel.operators import store
from cartwheel.plans.store import latest_tables
from cartwheel.runtime import checkpoint_root, materialize
from cartwheel.sources.tables import read_named

MAX_TREES = 250
LEARNING_RATE = 0.05
SEED = 42
VALIDATION_FRACTION = 0.2
SLICES = {"device_type_mobile": "device_type_mobile = 1", "device_type_desktop": "device_type_desktop = 1"}


def _examples(spark, tables_dir):
    return read_named(spark, tables_dir, "training_examples")


def _is_validation():
    return mdl.split_flag(F.col("example_id"), VALIDATION_FRACTION, SEED)


def split_train_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split flag per example id."""
    return _examples(spark, tables_dir).select("example_id", _is_validation().alias("is_validation"))


def model_input_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features in fixed order, the category and the label per example."""
    return mdl.model_input_matrix(_examples(spark, tables_dir))


def training_fingerprint(df: DataFrame) -> str:
    """A content fingerprint of the training rows: row count and an order-free hash sum (one scan)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def model_path(spark: SparkSession, tables_dir: str, max_trees: int = MAX_TREES,
               learning_rate: float = LEARNING_RATE) -> str:
    """Where the model for these training rows and parameters is saved.

    Boosting is deterministic here, so the same rows and parameters always give
    the same model: the path is keyed by a content fingerprint, and changed
    data always trains a new model.
    """
    fingerprint = training_fingerprint(_examples(spark, tables_dir))
    tag = hashlib.sha1(f"{fingerprint}|{max_trees}|{learning_rate}|{SEED}|{VALIDATION_FRACTION}|{mdl.RECIPE}".encode()).hexdigest()
    return f"{checkpoint_root(spark)}/models/propensity-{tag[:16]}"


def train_model(spark: SparkSession, tables_dir: str, path: str, max_trees: int = MAX_TREES,
                learning_rate: float = LEARNING_RATE) -> dict:
    """Fit with early stopping, record validation metrics under their own names, save."""
    examples = _examples(spark, tables_dir)
    version = datetime.now(timezone.utc).strftime("v%Y.%m.%d.%H%M%S")
    result, train_rows, valid_rows = mdl.train(examples, _is_validation(), max_trees, learning_rate, SEED,
                                               version=version)
    scored = mdl.propensity(result.model, valid_rows.select(*examples.columns))
    loss = ev.log_loss(scored, "propensity", "target").first()
    auc = ev.overall_roc_auc(scored, "propensity", "target").first()
    metrics = {"validation_log_loss": loss["log_loss"], "validation_auc": auc["auc"],
               "train_rows": train_rows.count(), "validation_rows": valid_rows.count()}
    mdl.save(result, path, metrics)
    train_rows.unpersist()
    valid_rows.unpersist()
    _, info = mdl.load(spark, path)
    return info


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """A fully saved training attempt under ``path``: its metadata is written last."""
    try:
        row = spark.read.json(f"{path}/*/info").select(F.input_file_name().alias("f")).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return row["f"].rsplit("/info/", 1)[0]


def trained_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, dict]:
    """The model trained on ``tables_dir`` by the weekly job, training it if not yet saved.

    Each training attempt saves into its own folder, so an attempt that died
    half-way is never loaded and never blocks the next one.
    """
    path = model_path(spark, tables_dir)
    attempt = complete_attempt(spark, path)
    if attempt is None:
        attempt = f"{path}/attempt-{uuid.uuid4().hex[:12]}"
        train_model(spark, tables_dir, attempt)
    return mdl.load(spark, attempt)


def train_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly training job: fit (unless this exact data was already fitted), save, report metrics."""
    _, info = trained_model(spark, tables_dir)
    return spark.createDataFrame(
        [(info["trees"], info["validation_log_loss"], info["validation_auc"], info["train_rows"],
          info["validation_rows"])],
        "trees bigint, validation_log_loss double, validation_auc double, train_rows bigint, validation_rows bigint")


def boosting_round_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation log loss after each fitted round, marking the kept round."""
    _, info = trained_model(spark, tables_dir)
    rows = [(i, loss, i == info["trees"]) for i, loss in enumerate(info["curve"], start=1)]
    return spark.createDataFrame(rows, "round bigint, validation_log_loss double, best boolean")


def _holdout(spark, tables_dir):
    return _examples(spark, tables_dir).filter(_is_validation())


def _scorer(model):
    return lambda df: mdl.propensity(model, df)


def evaluate_candidate_model(spark: SparkSession, tables_dir: str, production_auc: float | None = None) -> DataFrame:
    """Promotion gate on the holdout AUC."""
    model, _ = trained_model(spark, tables_dir)
    scored = mdl.propensity(model, _holdout(spark, tables_dir))
    return mc.evaluate_candidate(scored, production_auc, 0.005, "propensity", "target")


def sliced_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC on the device slices against 95% of the overall AUC."""
    model, _ = trained_model(spark, tables_dir)
    scored = mdl.propensity(model, _holdout(spark, tables_dir))
    return ev.sliced_auc(scored, SLICES, "propensity", "target")


def invariance_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores must not move when the irrelevant session_uuid is overwritten."""
    model, _ = trained_model(spark, tables_dir)
    return mc.invariance_test(_scorer(model), _holdout(spark, tables_dir), "session_uuid", 12345)


def directional_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One more cart add must raise the score on every holdout row that has one."""
    model, _ = trained_model(spark, tables_dir)
    return mc.directional_test(_scorer(model), _holdout(spark, tables_dir), "add_to_cart_count", 1)


def run_model_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All model checks; marks the model fit for staging only when the overall check passes."""
    model, info = trained_model(spark, tables_dir)
    holdout = _holdout(spark, tables_dir)
    scored = mdl.propensity(model, holdout)
    checks = materialize(mc.combine_checks(ev.sliced_auc(scored, SLICES, "propensity", "target", keep_empty=True),
                                           mc.invariance_test(_scorer(model), holdout),
                                           mc.directional_test(_scorer(model), holdout)))
    overall = checks.filter(F.col("check") == "overall").first()["passed"]
    stage = "Staging" if overall else "None"
    spark.createDataFrame([(info["version"], stage, datetime.now(timezone.utc))],
                          "version string, stage string, decided_at timestamp") \
        .write.mode("append").parquet(f"{model_path(spark, tables_dir)}/_stage")
    return checks


def score(requests: DataFrame, model: PipelineModel, version: str | None,
          latest: list, challenger_weight: int = 0) -> DataFrame:
    """Look up features, score, and attach the model version and the variant."""
    feats = store.lookup_features(requests, latest)
    for c in ("device_type_mobile", "device_type_desktop"):
        if c not in feats.columns:
            feats = feats.withColumn(c, F.lit(None).cast("int"))
    if mdl.TEXT_FEATURE not in feats.columns:
        feats = feats.withColumn(mdl.TEXT_FEATURE, F.lit(None).cast("string"))
    scored = mdl.propensity(model, feats)
    with_variant = ex.assign_variants(scored, "user_id", challenger_weight)
    return with_variant.select(
        "request_id", F.coalesce(F.col("propensity"), F.lit(0.0)).alias("propensity"),
        F.lit(version or mdl.DEFAULT_VERSION).alias("model_version"),
        F.coalesce(F.col("variant_name"), F.lit("unknown")).alias("variant_name"))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch scoring of logged requests with the trained model."""
    model, info = trained_model(spark, tables_dir)
    requests = read_named(spark, tables_dir, "prediction_log").select("request_id", "user_id", "session_id")
    return score(requests, model, info.get("version"), latest_tables(spark, tables_dir))
