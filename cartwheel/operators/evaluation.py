"""Classifier evaluation on scored rows: exact and sketched ROC AUC, log loss, slices.

Exact AUC (ties count half) is computed without a global sort.  Rows are first
counted per distinct score (partial aggregation); the negatives below each score
are a running sum over ranges of equally many scores (``cartwheel.operators.prefix``),
so no window ever holds all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.prefix import cumulative, in_ranges


def usable_scores(df: DataFrame, score: str, label: str) -> DataFrame:
    """Rows with a non-null score and a 0/1 label."""
    return df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))


def _group_cols(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by or [])


def roc_auc(df: DataFrame, score: str = "propensity", label: str = "converted", by=()) -> DataFrame:
    """Exact ROC AUC per group: ``by..., auc, positives, negatives``.

    ``auc`` is null for a group without positives or without negatives.
    """
    keys = _group_cols(by)
    rows = usable_scores(df, score, label)
    y = F.col(label).cast("long")
    per_score = in_ranges(rows.groupBy(*keys, F.col(score).cast("double").alias("s"))
                          .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")), keys, "s")
    ranked = cumulative(per_score, keys, "s", ["neg"])
    out = ranked.groupBy(*keys).agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)).alias("c"),
                                    F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return out.select(*keys, F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                    F.col("c") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"))


def overall_roc_auc(df: DataFrame, score: str = "propensity", label: str = "converted") -> DataFrame:
    """Exact AUC over all usable rows: always one row, zero counts and null auc when empty."""
    spark = df.sparkSession
    empty = spark.createDataFrame([(None, 0, 0)], "auc double, positives bigint, negatives bigint")
    result = roc_auc(df, score, label)
    return (empty.unionByName(result)
            .agg(F.max("auc").alias("auc"), F.sum("positives").cast("bigint").alias("positives"),
                 F.sum("negatives").cast("bigint").alias("negatives")))


def approx_roc_auc(df: DataFrame, score: str = "propensity", label: str = "converted",
                   bins: int = 400, accuracy: int = 20000) -> DataFrame:
    """ROC AUC from a compact summary: quantile sketches of both classes and a histogram.

    Bin edges are the approximate ``bins``-quantiles of the positive and of the
    negative scores; every edge value is also a point bin of its own, so exact
    ties stay exact.  Rows are binned by binary search over the edges
    (``Bucketizer``) and counted per bin and class.  Pairs in different bins are
    ranked exactly; pairs inside one open interval count half, and each interval
    holds about ``1/bins`` of either class, which bounds the error near
    ``1/(2 bins)`` plus the sketch's rank error.
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    rows = usable_scores(df, score, label).select(F.col(score).cast("double").alias("s"),
                                                  F.col(label).cast("int").alias("y"))
    probs = [i / bins for i in range(bins + 1)]
    sketch = rows.groupBy("y").agg(F.percentile_approx("s", probs, accuracy).alias("q"))
    # At most 2 * (bins + 1) edge values reach the driver: a bounded summary.
    edges = sorted({float(v) for r in sketch.collect() for v in (r["q"] or [])})
    splits = sorted({x for e in edges or [0.0] for x in (e, math.nextafter(e, math.inf))} - {math.inf})
    splits = [-math.inf] + splits + [math.inf]
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="bin", handleInvalid="keep").transform(rows)
    hist = (binned.groupBy("bin").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                      F.count_if(F.col("y") == 0).alias("neg")))
    # The histogram has at most len(splits) rows, so one ordered window is cheap.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    contrib = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    empty = spark.createDataFrame([(0.0, 0, 0)], "c double, positives bigint, negatives bigint")
    out = empty.unionByName(
        contrib.select((F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("c"),
                       F.col("pos").alias("positives"), F.col("neg").alias("negatives"))
    ).agg(F.sum("c").alias("c"), F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
    return out.select(F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("c") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"))


def log_loss(df: DataFrame, score: str = "propensity", label: str = "converted",
             eps: float = 1e-15, by=()) -> DataFrame:
    """Mean binary log loss with the score clipped to ``[eps, 1 - eps]``; ``log_loss, rows``."""
    keys = _group_cols(by)
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    agg = usable_scores(df, score, label).groupBy(*keys).agg(F.avg(loss).alias("log_loss"),
                                                             F.count(F.lit(1)).alias("rows"))
    if keys:
        return agg
    return agg.select(F.col("log_loss"), F.col("rows").cast("bigint"))


def sliced_auc(df: DataFrame, slices: dict, score: str = "propensity",
               label: str = "converted", floor: float = 0.95, keep_empty: bool = False) -> DataFrame:
    """AUC per named slice against the overall AUC; ``passed = auc >= floor * overall``.

    Rows are scored once; each row is tagged with the names of the slices it
    falls in (``explode``), so all slices share one grouped AUC pass.  A slice
    is a Column or a SQL predicate string.  One-class
    slices give null ``auc`` and ``passed``; so do empty ones with ``keep_empty``,
    else they give no row.
    """
    rows = usable_scores(df, score, label)
    conds = {name: F.expr(c) if isinstance(c, str) else c for name, c in slices.items()}
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in conds.items()])
    tagged = rows.withColumn("slice", F.explode(F.array_compact(names)))
    per_slice = roc_auc(tagged, score, label, by="slice")
    counts = tagged.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"))
    overall = overall_roc_auc(rows, score, label).first()["auc"]
    overall_col = F.lit(overall).cast("double")
    measured = per_slice.join(counts, "slice")
    if keep_empty:
        every = df.sparkSession.createDataFrame([(name,) for name in slices], "slice string")
        measured = every.join(measured, "slice", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return (measured
            .select("slice", "rows", "auc", overall_col.alias("overall_auc"),
                    (F.col("auc") >= F.lit(floor) * overall_col).alias("passed")))
