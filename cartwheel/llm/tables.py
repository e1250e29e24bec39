"""Intermediate tables shared by the corpus operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.runtime import work_path

#: Shuffle files go when their query ends, not when the driver happens to collect garbage; and expressions too long for
#: the JVM to compile as one method (8,000 bytes) are split.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.codegen.hugeMethodLimit": "8000"}

#: The same, for Python steps on long rows: batches of 10,000 of them would take much memory on both sides of the pipe.
SMALL_BATCHES = WRITE_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, settings: dict[str, str] = WRITE_SETTINGS) -> DataFrame:
    """``df`` computed once into a new table in the shared checkpoint folder, where it survives lost executors.

    Spark knows the table's size in bytes, so it broadcasts it in a join only if that is small.
    ``settings`` of the session hold while the table is written.
    """
    spark = df.sparkSession
    before, folder = {name: spark.conf.get(name) for name in settings}, work_path(spark, "corpus-table")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` made and nothing reads any more."""
    for table in tables:
        spark, folder = table.sparkSession, _folders.pop(table)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
