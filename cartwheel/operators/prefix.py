"""Ordered running sums without a global sort.

Rows (one per distinct ordering value within a group) are first cut into ranges
of about equally many rows, whose edges Spark samples from the values.  Running
sums run inside each ``(group, range)`` partition; the totals of the ranges - at
most one row for each range and group - give each range's offset.  The same
table supplies the next range's first value, so "next value" lookups also stay
inside one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.runtime import materialize


def in_ranges(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``df``, computed once, with the number of each row's range of ``keys`` and ``order`` as ``_range``.

    However unevenly the values lie, no range holds much more than its share of
    the rows, and a large group takes many ranges.  Spark's shuffle settings
    decide how many there are.
    """
    return materialize(df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()))


def cumulative(ranged: DataFrame, keys: list[str], order: str, sums: list[str], with_next: bool = False) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows with ``order`` <= this row's) for each ``c``.

    ``ranged`` comes from :func:`in_ranges` with the same keys; ``order`` must be
    unique within a group.  With ``with_next``, also add ``next_<order>``: the
    following ordering value in the group, or null.
    """
    inner = Window.partitionBy(*keys, "_range").orderBy(order)
    rows = ranged.withColumns({f"_in_{c}": F.sum(c).over(inner.rowsBetween(Window.unboundedPreceding, 0)) for c in sums})
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums], F.min(order).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_range")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
                            F.lead("_first").over(across).alias("_next_range_first"))
    out = rows.join(offsets, [*keys, "_range"]).withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.col(f"_in_{c}") for c in sums})
    if with_next:
        out = out.withColumn(f"next_{order}", F.coalesce(F.lead(order).over(inner), F.col("_next_range_first")))
    return out.drop("_range", "_next_range_first", *[f"_in_{c}" for c in sums], *[f"_off_{c}" for c in sums])
