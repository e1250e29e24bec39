"""Helpers for comparing a Spark result with reference SQL run in DuckDB.

Used by the test-suite: DuckDB reads the same Parquet tables, registered as
views under their table names, and both results are normalised (instants to
naive UTC, floats rounded) and compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        return _norm(value.item(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    """Collect a small result with instants as naive UTC datetimes."""
    return [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, digits: int = 6):
    """Return ``(missing, extra)`` rows between DuckDB's and Spark's results (empty when equal)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else spark_df.collect()
    e = normalise(expected, digits)
    g = normalise([tuple(r) for r in got], digits)
    return e - g, g - e
