"""Two-sample drift tests between a reference table and current traffic.

Each column is compared on its non-null, finite values.  The method depends on
the reference size and the number of distinct values over both sides:

============================  =====================  ==========================
distinct values               reference <= 1,000     larger reference
============================  =====================  ==========================
more than 5                   Kolmogorov-Smirnov p   Wasserstein-1 / ref. std
3 to 5                        chi-square p           Jensen-Shannon distance
at most 2                     two-proportion z p     Jensen-Shannon distance
============================  =====================  ==========================

p-value methods flag drift when ``p < 0.05``; distances when ``>= 0.1``.

Plan shape: both sides are tagged, unpivoted to ``(column, value)`` and
counted per distinct value (partial aggregation).  Every statistic is then an
aggregate over that count table; empirical CDFs come from
:func:`cartwheel.operators.prefix.cumulative`, so no step sorts a column's
values in one task.  An optional group on the current side (for example a
week) runs all groups in the same pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.stats import chi_square_sf, kolmogorov_p, normal_two_sided_p
from cartwheel.operators.prefix import cumulative, in_ranges

SMALL_REFERENCE = 1000
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
#: Up to so many distinct values a column counts as categories.
FEW_VALUES = 5
#: Bins of a column in the first histogram, and about as many more in each finer one.
BINS = 1024
RESULT_COLUMNS = ["column", "method", "statistic", "threshold", "drifted"]


def _long(df: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    ids = extra
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    melted = wide.unpivot(ids or [], columns, "column", "value") if ids else \
        wide.unpivot([], columns, "column", "value")
    return melted.filter(F.col("value").isNotNull() & ~F.isnan("value")
                         & (F.abs(F.col("value")) != float("inf")))


def value_counts(reference: DataFrame, current: DataFrame, columns: list[str], group: str | None = None) -> DataFrame:
    """Per (group, column, value): reference and current counts, zeros filled."""
    ref = (_long(reference, columns, []).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_ref")))
    cur_ids = [group] if group else []
    cur = _long(current, columns, cur_ids)
    if not group:
        cur = cur.withColumn("_g", F.lit(0))
    else:
        cur = cur.withColumnRenamed(group, "_g")
    cur = cur.groupBy("_g", "column", "value").agg(F.count(F.lit(1)).alias("n_cur"))
    # Reference counts are repeated for each current group that has values of the column.
    ref_g = ref.join(cur.select("_g", "column").distinct(), "column")
    return (ref_g.join(cur, ["_g", "column", "value"], "full")
            .fillna(0, ["n_ref", "n_cur"]))


def column_drift(reference: DataFrame, current: DataFrame, columns: list[str] | None = None,
                 group: str | None = None) -> DataFrame:
    """Drift result per shared column (and per current-side group when ``group`` is given)."""
    if columns is None:
        columns = [c for c in reference.columns if c in current.columns]
    columns = [c for c in columns if c in reference.columns and c in current.columns]
    # The count table (one row per distinct value) feeds every statistic: compute it once.
    counts = in_ranges(value_counts(reference, current, columns, group), ["_g", "column"], "value")
    sizes = counts.groupBy("_g", "column").agg(
        F.sum("n_ref").alias("n"), F.sum("n_cur").alias("m"),
        F.count_if((F.col("n_ref") + F.col("n_cur")) > 0).alias("d"))
    # Population std of the reference, two passes over its value counts.
    ref_counts = counts.filter(F.col("n_ref") > 0).select("_g", "column", "value", "n_ref")
    means = ref_counts.groupBy("_g", "column").agg(
        (F.sum(F.col("n_ref") * F.col("value")) / F.sum("n_ref")).alias("_mean"))
    std = (ref_counts.join(means, ["_g", "column"]).groupBy("_g", "column")
           .agg(F.sqrt(F.sum(F.col("n_ref") * F.pow(F.col("value") - F.col("_mean"), 2)) / F.sum("n_ref"))
                .alias("ref_std")))
    cdf = cumulative(counts, ["_g", "column"], "value", ["n_ref", "n_cur"], with_next=True)
    cdf = cdf.join(sizes, ["_g", "column"])
    n, m = F.col("n"), F.col("m")
    gap = F.abs(F.try_divide(F.col("cum_n_ref"), n) - F.try_divide(F.col("cum_n_cur"), m))
    step = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    p_ref, p_cur = F.try_divide(F.col("n_ref"), n), F.try_divide(F.col("n_cur"), m)
    mid = (p_ref + p_cur) / 2
    both = F.col("n_ref") + F.col("n_cur")
    expected_ref = F.try_divide(n * both, n + m)
    expected_cur = F.try_divide(m * both, n + m)
    chi_term = (F.try_divide(F.pow(F.col("n_ref") - expected_ref, 2), expected_ref)
                + F.try_divide(F.pow(F.col("n_cur") - expected_cur, 2), expected_cur))
    stats = cdf.groupBy("_g", "column").agg(
        F.max(gap).alias("ks_d"), F.sum(gap * step).alias("w1"),
        F.sum(0.5 * _kl_term(p_ref, mid) + 0.5 * _kl_term(p_cur, mid)).alias("jsd"),
        F.sum(chi_term).alias("chi2"))
    return _finish(stats, sizes, std, counts)


def _kl_term(p, mid):
    return F.when(p > 0, p * F.log(F.try_divide(p, mid))).otherwise(F.lit(0.0))


def _finish(stats: DataFrame, sizes: DataFrame, std: DataFrame, counts: DataFrame) -> DataFrame:
    # Two-proportion z: the share of the smallest value on each side.
    first_value = counts.filter((F.col("n_ref") + F.col("n_cur")) > 0).groupBy("_g", "column").agg(
        F.min_by(F.struct("n_ref", "n_cur"), "value").alias("_first"))
    r = (stats.join(sizes, ["_g", "column"]).join(std, ["_g", "column"], "left")
         .join(first_value, ["_g", "column"], "left")
         .filter((F.col("n") > 0) & (F.col("m") > 0)))
    n, m, d = F.col("n"), F.col("m"), F.col("d")
    x1, x2 = F.col("_first.n_ref"), F.col("_first.n_cur")
    pooled = (x1 + x2) / (n + m)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = F.when(se > 0, F.try_divide(F.try_divide(x1, n) - F.try_divide(x2, m), se)).otherwise(F.lit(0.0))
    small = n <= SMALL_REFERENCE
    method = (F.when(small & (d > FEW_VALUES), "ks").when(small & (d > 2), "chisquare").when(small, "z")
              .when(d > FEW_VALUES, "wasserstein").otherwise("jensenshannon"))
    ks_p = kolmogorov_p(F.col("ks_d"), n.cast("double"), m.cast("double"))
    chi_p = F.when(d > 1, chi_square_sf(F.col("chi2"), (d - 1).cast("double"))).otherwise(F.lit(1.0))
    statistic = (F.when(F.col("method") == "ks", ks_p)
                 .when(F.col("method") == "chisquare", chi_p)
                 .when(F.col("method") == "z", normal_two_sided_p(z))
                 .when(F.col("method") == "wasserstein",
                       F.try_divide(F.col("w1"), F.greatest(F.coalesce(F.col("ref_std"), F.lit(0.0)),
                                                            F.lit(0.001))))
                 .otherwise(F.sqrt(F.greatest(F.col("jsd"), F.lit(0.0)))))
    is_p = F.col("method").isin("ks", "chisquare", "z")
    threshold = F.when(is_p, F.lit(P_THRESHOLD)).otherwise(F.lit(DISTANCE_THRESHOLD))
    drifted = F.when(is_p, F.col("statistic") < F.col("threshold")).otherwise(
        F.col("statistic") >= F.col("threshold"))
    return (r.withColumn("method", method)
            .withColumn("statistic", statistic.cast("double"))
            .withColumn("threshold", threshold)
            .withColumn("drifted", drifted)
            .select("_g", *RESULT_COLUMNS))


def dataset_drift(column_results: DataFrame, share: float = 0.5) -> DataFrame:
    """One row: columns tested, columns drifted, their share and the dataset flag."""
    agg = column_results.agg(F.count(F.lit(1)).alias("columns_tested"),
                             F.count_if(F.col("drifted")).alias("columns_drifted"))
    ratio = F.try_divide(F.col("columns_drifted"), F.col("columns_tested"))
    return agg.withColumn("share", ratio.cast("double")).withColumn(
        "dataset_drift", F.coalesce(F.col("share") >= F.lit(share), F.lit(False)))


def target_drift(reference: DataFrame, current: DataFrame, target: str = "target",
                 label: str = "converted", prediction: str = "propensity") -> DataFrame:
    """Drift of the label (reference ``target`` renamed) and, when both sides have it, the score."""
    ref = reference.withColumnRenamed(target, label)
    cols = [c for c in (label, prediction) if c in ref.columns and c in current.columns]
    return column_drift(ref, current, cols).drop("_g")


def _histogram(both: DataFrame, edges: dict[str, list[float]]) -> dict[str, np.ndarray]:
    """For each column the rows ``n0, n1, s0, s1, low, high`` of its non-empty bins, in order.

    ``n`` and ``s`` are counts and sums of the two sides, ``low`` and ``high`` the
    least and greatest value found in the bin.
    """
    columns = list(edges)
    binner = Bucketizer(inputCols=columns, outputCols=[f"{c}__bin" for c in columns], handleInvalid="keep",
                        splitsArray=[[-math.inf, *edges[c], math.inf] for c in columns])
    values = binner.transform(both).select("_side", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__bin").alias("bin"), F.col(c).alias("value")) for c in columns])))
    on_side = [F.when(F.col("_side") == side, F.col("value")) for side in (0, 1)]
    counted = values.where("value is not null").groupBy("column", "bin").agg(
        *[F.count(v) for v in on_side], *[F.coalesce(F.sum(v), F.lit(0.0)) for v in on_side], F.min("value"), F.max("value"))
    bins: dict[str, list] = {c: [] for c in columns}
    for column, _, *measures in sorted(map(tuple, counted.collect()), key=lambda row: row[1]):
        bins[column].append(measures)
    return {c: np.array(rows, float) for c, rows in bins.items()}


def _distances(bins: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Wasserstein-1 and Jensen-Shannon distance of two binned samples, and each bin's share in the doubt about the first.

    Between bins the area between the two distribution functions is known, and
    inside a bin it follows from the sums, unless the functions may cross there.
    Then at most half of the bin's rows times its width is missing.
    """
    n0, n1, s0, s1, low, high = bins.T
    p, q, width = n0 / n0.sum(), n1 / n1.sum(), high - low
    after = np.cumsum(p) - np.cumsum(q)
    before = after - p + q
    inside = np.abs(before * width + (n0 * high - s0) / n0.sum() - (n1 * high - s1) / n1.sum())
    between = np.abs(after[:-1]) * (low[1:] - high[:-1])
    doubt = np.where((before < q) & (before > -p), width * (p + q) / 2, 0.0)
    middle = (p + q) / 2
    divergence = sum((x[x > 0] * np.log(x[x > 0] / middle[x > 0])).sum() for x in (p, q)) / 2
    return inside.sum() + between.sum(), math.sqrt(max(divergence, 0.0)), doubt


def _finer(bins: np.ndarray, weight: np.ndarray) -> set[float]:
    """Edges that cut the bins with a weight into equal parts, the heaviest ones into most parts."""
    parts = np.where(weight > 0, 1 + np.ceil(BINS * weight / weight.sum()), 0).astype(int)
    # A bin's greatest value is an edge as well, so any two values part in the end.
    return {float(low + (high - low) * (i / n)) for (low, high), n in zip(bins[:, 4:], parts) for i in range(1, n)} | set(
        bins[parts > 0, 5].tolist())


def approx_column_drift(reference: DataFrame, current: DataFrame, columns: list[str], error: float = 0.01) -> DataFrame:
    """Column drift from histograms, for very large current sides.

    Distances are within ``error`` of those of :func:`column_drift`.  All columns
    share each pass over the rows: the first one finds sizes and ranges, the
    second one counts values in equally wide bins.  Only columns whose bins leave
    more doubt than ``error`` (or leave open whether there are more than five
    distinct values) get finer bins there and another pass.  Columns with a small
    reference take the exact path, because their methods are tests.
    """
    sides = [df.select(F.lit(side).alias("_side"), *[F.when(F.abs(F.col(c).cast("double")) < math.inf, F.col(c).cast("double")).alias(c)
                                                     for c in columns]) for side, df in enumerate((reference, current))]
    both = sides[0].unionByName(sides[1])
    on_reference = F.col("_side") == 0
    ranges = both.agg(*[F.struct(F.count(F.when(on_reference, F.col(c))), F.count(F.when(~on_reference, F.col(c))), F.min(c), F.max(c),
                                 F.stddev_pop(F.when(on_reference, F.col(c)))).alias(c) for c in columns]).first()
    usable = {c: tuple(ranges[c]) for c in columns if ranges[c][0] and ranges[c][1]}
    small = [c for c, (n, *_) in usable.items() if n <= SMALL_REFERENCE]
    edges = {c: {low + (high - low) * (i / BINS) for i in range(BINS + 1)} for c, (_, _, low, high, _) in usable.items() if c not in small}
    found = []
    while edges:
        # At most a few thousand bins of each column reach the driver, whatever the number of rows.
        for column, bins in _histogram(both, {c: sorted(cuts) for c, cuts in edges.items()}).items():
            wasserstein, jensen_shannon, doubt = _distances(bins)
            width, scale = bins[:, 5] - bins[:, 4], max(usable[column][4], 0.001)
            if len(bins) + (width > 0).sum() <= FEW_VALUES:  # each wide bin holds at least two values
                if width.any():
                    edges[column] |= _finer(bins, width)
                    continue
                found.append((column, "jensenshannon", jensen_shannon))
            elif doubt.sum() > error * scale:
                edges[column] |= _finer(bins, doubt)
                continue
            else:
                found.append((column, "wasserstein", float(wasserstein / scale)))
            del edges[column]
    distances = reference.sparkSession.createDataFrame(
        [(*row, DISTANCE_THRESHOLD, row[2] >= DISTANCE_THRESHOLD) for row in found],
        "column string, method string, statistic double, threshold double, drifted boolean")
    return distances.unionByName(column_drift(reference, current, small).drop("_g")) if small else distances
