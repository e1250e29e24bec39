"""Live-traffic model monitoring over the prediction log: AUC, log loss, slices, traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import evaluation as ev
from cartwheel.operators import experiments as ex
from cartwheel.operators import serving
from cartwheel.sources.tables import read_named

DEVICE_SLICES = {"mobile": "device_type = 'mobile'", "desktop": "device_type = 'desktop'"}

_AUC_CTE = """
WITH u AS (SELECT {keys}propensity AS s, converted AS y FROM prediction_log
           WHERE propensity IS NOT NULL AND converted IN (0, 1)),
c AS (SELECT {keys}s, sum(y) AS pos, sum(1 - y) AS neg FROM u GROUP BY {keys}s),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {part} ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
"""

# Reference SQL (DuckDB) for the monitoring reports.
ROC_AUC_SQL = _AUC_CTE.format(keys="", part="1") + """
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives FROM r
"""

ROC_AUC_BY_VARIANT_SQL = _AUC_CTE.format(keys="variant_name, ", part="variant_name") + """
SELECT variant_name,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives FROM r GROUP BY variant_name
"""

SLICED_AUC_SQL = """
WITH u AS (SELECT device_type AS slice, propensity AS s, converted AS y FROM prediction_log
           WHERE propensity IS NOT NULL AND converted IN (0, 1)),
c AS (SELECT slice, s, sum(y) AS pos, sum(1 - y) AS neg FROM u WHERE slice IN ('mobile', 'desktop') GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY slice ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
sl AS (SELECT slice, (sum(pos) + sum(neg))::BIGINT AS rows,
              CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
       FROM r GROUP BY slice),
oc AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM u GROUP BY s),
orr AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM oc),
o AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS overall_auc FROM orr)
SELECT slice, rows, auc, overall_auc, auc >= 0.95 * overall_auc AS passed FROM sl, o
"""

VALIDATION_LOG_LOSS_SQL = """
SELECT avg(-(converted * ln(least(greatest(propensity, 1e-15), 1 - 1e-15))
             + (1 - converted) * ln(1 - least(greatest(propensity, 1e-15), 1 - 1e-15)))) AS log_loss,
       count(*) AS rows
FROM prediction_log WHERE propensity IS NOT NULL AND converted IN (0, 1)
"""

ASSIGN_VARIANTS_SQL = """
SELECT request_id, user_id,
       (('x' || substr(md5(user_id), 1, 8))::BIT::UBIGINT % 100)::INTEGER AS bucket,
       CASE WHEN (('x' || substr(md5(user_id), 1, 8))::BIT::UBIGINT % 100) < 10 THEN 'challenger' ELSE 'champion' END AS variant_name
FROM prediction_log
"""

SCORE_DISTRIBUTION_BY_VARIANT_SQL = """
WITH b AS (SELECT variant_name, least(floor(propensity * 10), 9)::INTEGER AS bin, count(*) AS requests
           FROM prediction_log WHERE propensity IS NOT NULL GROUP BY 1, 2)
SELECT variant_name, bin, requests, requests / sum(requests) OVER (PARTITION BY variant_name) AS share FROM b
"""

LATENCY_BY_VARIANT_DAILY_SQL = """
SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day, variant_name, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_rate,
       avg(latency_ms) AS avg_latency_ms
FROM prediction_log GROUP BY 1, 2
"""

CALIBRATION_BY_SCORE_BIN_SQL = """
SELECT least(floor(propensity * 10), 9)::INTEGER AS bin, count(*) AS requests, avg(propensity) AS mean_propensity,
       avg(converted::DOUBLE) AS conversion_rate, avg(converted::DOUBLE) - avg(propensity) AS gap
FROM prediction_log WHERE propensity IS NOT NULL AND converted IN (0, 1) GROUP BY 1
"""


FEATURE_NULL_RATES_DAILY_SQL = """
WITH logged AS (
  SELECT CAST(logged_at AS DATE) AS day, unnest([
    {'feature': 'lifetime_purchase_count', 'missing': lifetime_purchase_count IS NULL},
    {'feature': 'avg_order_value_90d', 'missing': avg_order_value_90d IS NULL},
    {'feature': 'days_since_last_purchase', 'missing': days_since_last_purchase IS NULL},
    {'feature': 'session_duration_seconds', 'missing': session_duration_seconds IS NULL},
    {'feature': 'distinct_products_viewed_count', 'missing': distinct_products_viewed_count IS NULL},
    {'feature': 'add_to_cart_count', 'missing': add_to_cart_count IS NULL}]) AS f
  FROM prediction_log)
SELECT day, f.feature AS feature, count(*) AS requests, count(*) FILTER (WHERE f.missing) AS null_requests,
       count(*) FILTER (WHERE f.missing) / count(*) AS null_rate
FROM logged GROUP BY ALL
"""


def _log(spark, tables_dir):
    return read_named(spark, tables_dir, "prediction_log")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of logged scores against observed conversions."""
    return ev.overall_roc_auc(_log(spark, tables_dir), "propensity", "converted")


def roc_auc_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of logged scores per serving variant."""
    return ev.roc_auc(_log(spark, tables_dir), "propensity", "converted", by="variant_name")


def sliced_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC on the mobile and desktop slices against 95% of the overall AUC."""
    return ev.sliced_auc(_log(spark, tables_dir), DEVICE_SLICES, "propensity", "converted")


def validation_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary log loss of logged scores."""
    return ev.log_loss(_log(spark, tables_dir), "propensity", "converted")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC from quantile sketches and a histogram, for logs too large to sort."""
    return ev.approx_roc_auc(_log(spark, tables_dir), "propensity", "converted")


def assign_variants(spark: SparkSession, tables_dir: str, challenger_weight: int = 10) -> DataFrame:
    """Sticky md5-bucket traffic split of the logged requests."""
    log = _log(spark, tables_dir).select("request_id", "user_id")
    return ex.assign_variants(log, "user_id", challenger_weight)


def score_distribution_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of logged scores per variant."""
    return serving.score_distribution(_log(spark, tables_dir))


def latency_by_variant_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests, 5xx rate and mean latency per variant."""
    return serving.latency_by_variant_daily(_log(spark, tables_dir))


def calibration_by_score_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logged score against observed conversion per score decile."""
    return serving.calibration_by_score_bin(_log(spark, tables_dir))


def feature_null_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of null values per feature and day, to catch broken online lookups."""
    return serving.null_rates_daily(_log(spark, tables_dir))
