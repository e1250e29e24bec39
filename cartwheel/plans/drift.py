"""Drift monitoring jobs: training reference against live traffic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_week_start
from cartwheel.operators import drift
from cartwheel.runtime import checkpoint_root, work_path
from cartwheel.sources.tables import read_named

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase",
                   "session_duration_seconds", "distinct_products_viewed_count", "add_to_cart_count"]


def _sides(spark, tables_dir):
    return read_named(spark, tables_dir, "training_examples"), read_named(spark, tables_dir, "prediction_log")


def column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature drift between the training table and the prediction log."""
    ref, cur = _sides(spark, tables_dir)
    return drift.column_drift(ref, cur, FEATURE_COLUMNS).drop("_g")


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table-level drift flag that triggers retraining."""
    return drift.dataset_drift(column_drift(spark, tables_dir))


def target_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the label between training and live outcomes."""
    ref, cur = _sides(spark, tables_dir)
    return drift.target_drift(ref, cur)


def drift_report(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """Feature rows, target rows and the dataset row of the monitoring report."""
    features = drift.column_drift(ref, cur, FEATURE_COLUMNS).drop("_g")
    # The feature rows feed both the report and the dataset flag: compute them once.
    checkpoint_root(ref.sparkSession)
    features = features.checkpoint(eager=True)
    target = drift.target_drift(ref, cur)
    flag = drift.dataset_drift(features).select(
        F.lit("dataset").alias("kind"), F.lit(None).cast("string").alias("column"), F.lit("share").alias("method"),
        F.col("share").alias("statistic"), F.lit(0.5).alias("threshold"), F.col("dataset_drift").alias("drifted"))
    return (features.withColumn("kind", F.lit("feature"))
            .unionByName(target.withColumn("kind", F.lit("target")))
            .select("kind", *drift.RESULT_COLUMNS)
            .unionByName(flag))


def check_feature_drift(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Scheduled monitoring job: write the drift report and emit the retraining flag.

    The retraining signal is the dataset row's ``drifted`` value only; any
    failure to compute raises instead of reading as drift.
    """
    report_path = report_path or work_path(spark, "drift_report")
    ref, cur = _sides(spark, tables_dir)
    drift_report(ref, cur).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    flag = report.filter(F.col("kind") == "dataset").select("drifted").first()
    log.info("retrain flag: %s", bool(flag and flag["drifted"]))
    return report


def retrain_flag(report: DataFrame) -> bool:
    """The retraining decision from a drift report (the dataset row)."""
    row = report.filter(F.col("kind") == "dataset").select("drifted").first()
    if row is None:
        raise RuntimeError("drift report has no dataset row")
    return bool(row["drifted"])


def approx_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column drift from compact summaries for very large logs."""
    ref, cur = _sides(spark, tables_dir)
    return drift.approx_column_drift(ref, cur, FEATURE_COLUMNS)


def drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week of live traffic compared with the whole training reference."""
    ref, cur = _sides(spark, tables_dir)
    weekly = cur.withColumn("week_start", utc_week_start("logged_at"))
    return (drift.column_drift(ref, weekly, FEATURE_COLUMNS, group="week_start")
            .withColumnRenamed("_g", "week_start")
            .select("week_start", *drift.RESULT_COLUMNS))
