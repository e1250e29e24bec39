"""A/B experiment statistics and the sticky traffic split.

Per-arm counts, means and sample variances come from one conditional
aggregate per experiment, so an experiment of any size is reduced map-side
before its single shuffle.  The Welch p-value is computed on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.stats import student_t_two_sided_p
from cartwheel.functions.time import utc_day

CONTROL = "champion"
TREATMENT = "challenger"


def hash_bucket(key: Column, buckets: int = 100) -> Column:
    """Integer value of the first 8 hex digits of md5(key) modulo ``buckets``; null for a null key."""
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def assign_variants(df: DataFrame, key: str = "user_id", challenger_weight: int = 0,
                    has_challenger: bool = True) -> DataFrame:
    """Add ``bucket`` and ``variant_name``: 'challenger' when ``bucket < weight``, else 'champion'.

    The bucket depends only on the key, so a user keeps the same variant.
    """
    bucket = hash_bucket(F.col(key))
    if challenger_weight <= 0 or not has_challenger:
        variant = F.lit(CONTROL)
    else:
        variant = F.when(bucket < challenger_weight, F.lit(TREATMENT)).otherwise(F.lit(CONTROL))
    return df.withColumn("bucket", bucket).withColumn("variant_name", variant)


def _kept(df: DataFrame, control: str, treatment: str) -> DataFrame:
    return df.filter(F.col("variant_name").isin(control, treatment) & F.col("converted").isNotNull())


def arm_statistics(df: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                   by: str = "experiment_id") -> DataFrame:
    """Per experiment: rows, mean and sample variance of ``converted`` in each arm."""
    y = F.col("converted").cast("double")
    c = F.when(F.col("variant_name") == control, y)
    t = F.when(F.col("variant_name") == treatment, y)
    return _kept(df, control, treatment).groupBy(by).agg(
        F.count(c).alias("control_rows"), F.count(t).alias("treatment_rows"),
        F.avg(c).alias("control_rate"), F.avg(t).alias("treatment_rate"),
        F.var_samp(c).alias("control_var"), F.var_samp(t).alias("treatment_var"))


def conversion_lift(df: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Conversion rate per arm and relative lift ``(t - c) / c`` per experiment."""
    s = arm_statistics(df, control, treatment)
    return s.select("experiment_id", "control_rows", "treatment_rows", "control_rate", "treatment_rate",
                    F.try_divide(F.col("treatment_rate") - F.col("control_rate"),
                                 F.when(F.col("control_rate") != 0, F.col("control_rate"))).alias("lift"))


def welch_t_test(df: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch t-test of treatment minus control, with a sign-aware winner."""
    s = arm_statistics(df, control, treatment)
    a = F.col("treatment_var") / F.col("treatment_rows")
    b = F.col("control_var") / F.col("control_rows")
    ok = (F.col("treatment_rows") >= 2) & (F.col("control_rows") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("treatment_rate") - F.col("control_rate")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("treatment_rows") - 1)
                                           + b * b / (F.col("control_rows") - 1)))
    tested = s.select("experiment_id", t.alias("t"), dof.alias("df"))
    p = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("df")))
    significant = F.col("p_value") < F.lit(alpha)
    winner = (F.when(significant & (F.col("t") > 0), F.lit(TREATMENT))
              .when(significant & (F.col("t") < 0), F.lit(CONTROL)))
    return (tested.withColumn("p_value", p)
            .withColumn("significant", significant)
            .withColumn("winner", winner))


def ab_report(df: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Rates, lift and significance per experiment in one row."""
    lift = conversion_lift(df, control, treatment)
    test = welch_t_test(df, control, treatment)
    return (lift.join(test, "experiment_id")
            .select("experiment_id", "control_rate", "treatment_rate", "lift", "p_value",
                    "significant", "winner"))


def experiment_daily_conversion(df: DataFrame, control: str = CONTROL,
                                treatment: str = TREATMENT) -> DataFrame:
    """Per experiment, UTC day of assignment and arm: rows, conversions and rate."""
    return (_kept(df, control, treatment)
            .groupBy("experiment_id", utc_day("assigned_at").alias("day"), "variant_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("converted").cast("bigint").alias("conversions"))
            .withColumn("rate", F.col("conversions") / F.col("rows")))
