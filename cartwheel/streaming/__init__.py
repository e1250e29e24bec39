"""Structured Streaming jobs: ingestion, session state, upserts, scoring and metrics.

Every job takes a streaming DataFrame and output paths, starts a query with a
checkpoint location, and writes through sinks that are idempotent per batch
id, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
