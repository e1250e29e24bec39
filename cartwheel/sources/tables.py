"""Parquet table access.

A dataset folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Reads go through ``spark.read.parquet`` so Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet file or directory."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` of the dataset folder ``base``."""
    return read_table(spark, table_path(base, name))
