"""Streaming sources.

Streaming jobs take any streaming DataFrame.  ``event_stream`` opens one from its format and options
and keeps its start position.  Spark's file source takes new files in modification-time order, so a
producer that lands files in arrival order gets arrival-order micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import instant, ts_lit
from cartwheel.sources.sinks import read_or_empty


def event_stream(spark: SparkSession, checkpoint: str, format: str = "parquet", schema=None, start=None,
                 time_column: str = "arrival_timestamp", **options) -> DataFrame:
    """A stream of any ``format`` with its reader ``options``, from the instant ``start`` on.

    Rows with an older ``time_column`` are left out.  The first start position is written to ``checkpoint``, the
    folder of the query that reads the stream, and holds for every later run, whatever ``start`` says then.
    """
    reader = spark.readStream.format(format).options(**options)
    stream = (reader.schema(schema) if schema is not None else reader).load()
    position = f"{checkpoint}/start_position"
    first = read_or_empty(spark, position, "start timestamp").select(F.unix_micros("start")).first()
    if first is None:
        since = None if start is None else instant(start)
        spark.createDataFrame([(since,)], "start timestamp").coalesce(1).write.parquet(position)
        return stream if since is None else stream.where(F.col(time_column) >= ts_lit(since))
    return stream if first[0] is None else stream.where(F.unix_micros(time_column) >= first[0])


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1,
                fmt: str = "parquet") -> DataFrame:
    """An unbounded stream over the files landing in ``path``; without a limit, all new files are one micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
