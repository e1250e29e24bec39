"""Command line: run one job over a folder of tables.

    python -m cartwheel JOB TABLES_DIR [--output PATH] [--show N] [--master URL]

The result is written as Parquet to ``--output`` or, by default, the first
rows are printed.  ``analyze_canary`` exits with status 2 when an endpoint is
unhealthy and ``check_feature_drift`` with status 3 when the dataset drifted,
so a scheduler can act on either.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from cartwheel.plans import canary, drift, experiments, ingestion, model, monitoring, outcomes, reports, retraining
from cartwheel.plans import sessions, store, user_features
from cartwheel.runtime import build_session

MODULES = [user_features, reports, ingestion, sessions, store, model, monitoring, experiments, canary, drift,
           outcomes, retraining]


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ \
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m cartwheel")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    status = 0
    if args.job == "analyze_canary" and result.filter(~F.col("healthy")).limit(1).count():
        status = 2
    if args.job == "check_feature_drift" and drift.retrain_flag(result):
        status = 3
    spark.stop()
    return status


if __name__ == "__main__":
    sys.exit(main())
