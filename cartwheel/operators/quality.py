"""Data-quality gate: declarative rules evaluated in a few Spark aggregates.

Each rule yields one result row ``(rule, failed_rows, passed)``.  Row-level
rules (not null, range) are folded into a single ``agg`` of ``count_if``;
uniqueness groups by the key once; membership in a reference set is a left
anti join against the (small, catalog-sized) set of allowed values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    name: str
    column: str


@dataclass(frozen=True)
class AtLeast:
    """Values must be >= ``minimum``; nulls pass."""
    name: str
    column: str
    minimum: float = 0


@dataclass(frozen=True)
class Unique:
    """Every row whose key occurs more than once fails."""
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class InSet:
    """Trimmed values must occur among the trimmed non-null values of ``allowed``; nulls pass."""
    name: str
    column: str
    allowed: DataFrame
    allowed_column: str


class QualityGateError(RuntimeError):
    """Raised when a table breaks a rule and the job must stop."""


def _row_rule_failure(rule) -> Column:
    if isinstance(rule, NotNull):
        return F.count_if(F.col(rule.column).isNull())
    return F.count_if(F.col(rule.column) < F.lit(rule.minimum))


def validate_table(df: DataFrame, rules) -> DataFrame:
    """Evaluate ``rules`` over ``df``; one row per rule in the given order."""
    spark = df.sparkSession
    parts = []
    row_rules = [r for r in rules if isinstance(r, (NotNull, AtLeast))]
    if row_rules:
        counts = df.agg(*[_row_rule_failure(r).alias(f"r{i}") for i, r in enumerate(row_rules)])
        stack = ", ".join(f"'{r.name}', r{i}" for i, r in enumerate(row_rules))
        parts.append(counts.selectExpr(f"stack({len(row_rules)}, {stack}) AS (rule, failed_rows)"))
    for rule in rules:
        if isinstance(rule, Unique):
            dupes = (df.groupBy(*rule.columns).count().filter(F.col("count") > 1)
                     .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failed_rows")))
            parts.append(dupes.select(F.lit(rule.name).alias("rule"), "failed_rows"))
        elif isinstance(rule, InSet):
            allowed = (rule.allowed.filter(F.col(rule.allowed_column).isNotNull())
                       .select(F.trim(F.col(rule.allowed_column)).alias("_allowed")).distinct())
            values = df.filter(F.col(rule.column).isNotNull()).select(
                F.trim(F.col(rule.column)).alias("_value"))
            unknown = values.join(allowed, values["_value"] == allowed["_allowed"], "left_anti")
            parts.append(unknown.agg(F.count(F.lit(1)).alias("failed_rows"))
                         .select(F.lit(rule.name).alias("rule"), "failed_rows"))
    result = reduce(DataFrame.unionByName, parts)
    order = {r.name: i for i, r in enumerate(rules)}
    order_col = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (result.select("rule", F.col("failed_rows").cast("bigint").alias("failed_rows"))
            .withColumn("passed", F.col("failed_rows") == 0)
            .withColumn("_order", order_col[F.col("rule")])
            .orderBy("_order").drop("_order"))


def failed_rules(results: DataFrame) -> list[str]:
    """Names of failed rules (the result has one row per rule, so this is small)."""
    return [r["rule"] for r in results.filter(~F.col("passed")).select("rule").collect()]


def enforce(results: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any rule failed."""
    failed = failed_rules(results)
    if failed:
        raise QualityGateError(f"quality rules failed: {', '.join(failed)}")


def user_feature_rules(products: DataFrame):
    """The rule set for the user feature view."""
    return [
        NotNull("user_id_not_null", "user_id"),
        NotNull("event_timestamp_not_null", "event_timestamp"),
        Unique("snapshot_unique", ("user_id", "event_timestamp", "created_timestamp")),
        AtLeast("lifetime_purchase_count_non_negative", "lifetime_purchase_count"),
        AtLeast("days_since_last_purchase_non_negative", "days_since_last_purchase"),
        AtLeast("avg_order_value_non_negative", "avg_order_value_90d"),
        InSet("category_known", "preferred_product_category", products, "category"),
    ]
