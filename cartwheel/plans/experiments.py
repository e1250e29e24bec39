"""A/B test analysis jobs over experiment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import experiments as ex
from cartwheel.runtime import work_path
from cartwheel.sources.tables import read_named

# Reference SQL (DuckDB) for the reports a plain SQL engine can state.
CONVERSION_LIFT_SQL = """
WITH k AS (SELECT * FROM experiment_results
           WHERE variant_name IN ('champion', 'challenger') AND converted IS NOT NULL),
s AS (SELECT experiment_id,
             count(*) FILTER (WHERE variant_name = 'champion') AS control_rows,
             count(*) FILTER (WHERE variant_name = 'challenger') AS treatment_rows,
             avg(converted) FILTER (WHERE variant_name = 'champion') AS control_rate,
             avg(converted) FILTER (WHERE variant_name = 'challenger') AS treatment_rate
      FROM k GROUP BY experiment_id)
SELECT *, CASE WHEN control_rate <> 0 THEN (treatment_rate - control_rate) / control_rate END AS lift FROM s
"""

EXPERIMENT_DAILY_CONVERSION_SQL = """
SELECT experiment_id, CAST(assigned_at AT TIME ZONE 'UTC' AS DATE) AS day, variant_name,
       count(*) AS rows, sum(converted)::BIGINT AS conversions, sum(converted) / count(*) AS rate
FROM experiment_results
WHERE variant_name IN ('champion', 'challenger') AND converted IS NOT NULL
GROUP BY 1, 2, 3
"""


def _results(spark, tables_dir):
    return read_named(spark, tables_dir, "experiment_results")


def conversion_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per arm and relative lift per experiment."""
    return ex.conversion_lift(_results(spark, tables_dir))


def welch_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of conversion per experiment with a sign-aware winner."""
    return ex.welch_t_test(_results(spark, tables_dir))


def analyze_ab_test(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Scheduled A/B job: write the per-experiment report table and return it."""
    report_path = report_path or work_path(spark, "ab_test_report")
    ex.ab_report(_results(spark, tables_dir)).write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)


def experiment_daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily conversion per experiment arm."""
    return ex.experiment_daily_conversion(_results(spark, tables_dir))
