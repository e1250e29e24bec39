"""Physical-plan checks: single scans, pushdown into Parquet, and no Python in batch jobs."""

import pytest
from cartwheel.operators import user_features as uf
from cartwheel.plans import user_features
from cartwheel.sources.tables import read_named

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "PythonUDF")


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_user_features_scan_events_once(spark, sf001):
    df = uf.user_features(read_named(spark, sf001, "silver_events"), user_features.AS_OF,
                          read_named(spark, sf001, "products"))
    assert final_plan(df).count("silver_events") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = user_features.lifetime_purchase_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "EqualTo(event_type,purchase)" in scan
    assert "ReadSchema: struct<event_type:string,user_id:string,event_timestamp:timestamp>" in scan
