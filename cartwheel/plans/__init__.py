"""Jobs: operators composed over a dataset folder of Parquet tables.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame, so it can be
scheduled, tested or chained.  Parameters default to the scheduled run's values.
"""
