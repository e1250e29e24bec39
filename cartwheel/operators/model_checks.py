"""Model gates: promotion against production AUC and behaviour tests on every holdout row.

A scorer is any ``DataFrame -> DataFrame`` that adds a ``propensity`` column
(a fitted pipeline or a formula).  Each test scores the holdout in chained
projections - before and after a change - so no join or shuffle is needed to
pair a row's two scores.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import evaluation as ev

Scorer = Callable[[DataFrame], DataFrame]


def evaluate_candidate(scored: DataFrame, production_auc: float | None = None, margin: float = 0.005,
                       score: str = "propensity", label: str = "target") -> DataFrame:
    """``new_model_auc``, ``prod_model_auc`` (-1.0 without a production model) and ``is_better``."""
    prod = -1.0 if production_auc is None else float(production_auc)
    auc = ev.overall_roc_auc(scored, score, label)
    return auc.select(F.col("auc").alias("new_model_auc"), F.lit(prod).alias("prod_model_auc"),
                      (F.col("auc") > F.lit(prod + margin)).alias("is_better"))


def _scored_twice(scorer: Scorer, df: DataFrame, change: dict) -> DataFrame:
    before = scorer(df).withColumnRenamed("propensity", "_before")
    after = scorer(before.withColumns(change)).withColumnRenamed("propensity", "_after")
    return after


def invariance_test(scorer: Scorer, df: DataFrame, col: str = "session_uuid", value=12345,
                    rtol: float = 1e-5, atol: float = 1e-8, allowed_share: float = 0.0) -> DataFrame:
    """Overwriting an irrelevant column must leave every score unchanged (within tolerance)."""
    if col not in df.columns:
        return df.sparkSession.createDataFrame([(0, 0, None)], "rows_tested bigint, violations bigint, passed boolean")
    pairs = _scored_twice(scorer, df, {col: F.lit(value).cast(df.schema[col].dataType)})
    violation = F.abs(F.col("_after") - F.col("_before")) > F.lit(atol) + F.lit(rtol) * F.abs(F.col("_before"))
    return _verdict(pairs, violation, allowed_share)


def directional_test(scorer: Scorer, df: DataFrame, col: str = "add_to_cart_count", delta=1,
                     allowed_share: float = 0.0, strict: bool = True) -> DataFrame:
    """Rows with ``col > 0``: adding ``delta`` must raise the score (strictly by default)."""
    eligible = df.filter(F.col(col) > 0)
    pairs = _scored_twice(scorer, eligible, {col: F.col(col) + F.lit(delta)})
    violation = (F.col("_after") <= F.col("_before")) if strict else (F.col("_after") < F.col("_before"))
    return _verdict(pairs, violation, allowed_share)


def _verdict(pairs: DataFrame, violation, allowed_share: float) -> DataFrame:
    counts = pairs.agg(F.count(F.lit(1)).alias("rows_tested"), F.count_if(violation).alias("violations"))
    share = F.try_divide(F.col("violations"), F.col("rows_tested"))
    return counts.withColumn("passed", F.coalesce(share <= F.lit(allowed_share), F.lit(True)))


def combine_checks(slices: DataFrame, invariance: DataFrame, directional: DataFrame) -> DataFrame:
    """One row per check plus 'overall', true exactly when no check failed (skipped checks are null)."""
    checks = (slices.select(F.concat(F.lit("slice:"), F.col("slice")).alias("check"), "passed")
              .unionByName(invariance.select(F.lit("invariance").alias("check"),
                                             F.when(F.col("rows_tested") > 0, F.col("passed")).alias("passed")))
              .unionByName(directional.select(F.lit("directional").alias("check"),
                                              F.when(F.col("rows_tested") > 0, F.col("passed")).alias("passed"))))
    overall = checks.agg(F.lit("overall").alias("check"),
                         (F.count_if(F.col("passed") == F.lit(False)) == 0).alias("passed"))
    return checks.unionByName(overall)
