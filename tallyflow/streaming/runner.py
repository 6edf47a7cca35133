"""Starting streaming queries with checkpoints and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Live default: one micro-batch every five seconds.
EVERY_5_SECONDS = {"processingTime": "5 seconds"}
# Replay default: consume everything available, then stop.
AVAILABLE_NOW = {"availableNow": True}


def start(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint location."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
