"""Restart-safe result tables for streaming queries.

Each class pairs a sink with a reader that turns what the sink holds into
the query's result:

- ``LatestPerKey``   update-mode output; the result keeps the newest row per key.
- ``MergedBatches``  each micro-batch is summarized on its own; the result merges the summaries.
- ``SummedPerKey``   the same for counts, which add up.
- ``LastSnapshot``   complete-mode output; the result is the newest full table.
- ``AppendOnly``     append-mode output through the exactly-once file sink.

All of them write under a run folder that also holds the query checkpoint,
so starting the same pipeline again on the same folder resumes it.  The first four
keep a bounded number of folders however many batches they have seen.

``run`` consumes what is available and returns the result.  With a processing-time trigger
it returns a ``LiveJob`` at once: the running query, and a way to read its result so far.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.counts import latest_per_key
from tallyflow.session import path_exists
from tallyflow.sinks.batches import BATCH_COL, BatchTable
from tallyflow.sinks.merged import MergedTable
from tallyflow.streaming.runner import AVAILABLE_NOW, run_until_done, start

View = Callable[[DataFrame], DataFrame]


class LiveJob(NamedTuple):
    """A job that keeps running: stop it with ``query.stop()``, read its result so far with ``result()``."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


class _Pipeline:
    output_mode = "update"

    def __init__(self, run_dir: str, view: View | None = None):
        """``view`` turns what the sink holds into the result."""
        self.run_dir = run_dir.rstrip("/")
        self.checkpoint = f"{self.run_dir}/checkpoint"
        self.schema: T.StructType | None = None
        self.view = view or (lambda df: df)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.schema = stream.schema
        return start(stream, self._handle, self.checkpoint, self.output_mode, trigger)

    def run(self, stream: DataFrame, trigger: dict | None = None) -> DataFrame | LiveJob:
        """Consume everything available and return the result; with a processing-time trigger, keep running."""
        spark = stream.sparkSession
        query = self.start(stream, trigger or AVAILABLE_NOW)
        if trigger and "processingTime" in trigger:
            return LiveJob(query, lambda: self.result(spark))
        run_until_done(query)
        return self.result(spark)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.view(self.rows(spark))


class LatestPerKey(_Pipeline):
    def __init__(self, run_dir: str, keys: list[str], view: View | None = None):
        super().__init__(run_dir, view)
        self.keys = keys
        self.sink = MergedTable(f"{self.run_dir}/sink", self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in rows.columns if name not in self.keys]
        return latest_per_key(rows, self.keys, BATCH_COL, values).select(*rows.columns)

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        self.sink.add(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), batch_id)

    def rows(self, spark: SparkSession) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType())])
        return self.sink.read(spark, full).drop(BATCH_COL)


class MergedBatches(_Pipeline):
    """Micro-batches are summarized without streaming state, so no row is ever too late."""

    output_mode = "append"

    def __init__(self, run_dir: str, summarize: View, merge: View, view: View | None = None):
        super().__init__(run_dir, view)
        self.summarize = summarize
        self.sink = MergedTable(f"{self.run_dir}/sink", merge)

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        self.sink.add(self.summarize(df), batch_id)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.schema = self.summarize(stream).schema
        return start(stream, self._handle, self.checkpoint, self.output_mode, trigger)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.sink.read(spark, self.schema)


class SummedPerKey(MergedBatches):
    def __init__(self, run_dir: str, aggregate: View, keys: list[str], value: str, view: View | None = None):
        super().__init__(run_dir, aggregate, lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)), view)


class LastSnapshot(_Pipeline):
    output_mode = "complete"

    def __init__(self, run_dir: str, finish: View | None = None):
        super().__init__(run_dir)
        self.finish = finish or (lambda df: df)
        self.sink = BatchTable(f"{self.run_dir}/sink")

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        self.sink.write(self.finish(df), batch_id)
        # The table before this one may still be read.
        self.sink.forget(df.sparkSession, batch_id - 1)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.schema = self.finish(stream).schema
        return start(stream, self._handle, self.checkpoint, self.output_mode, trigger)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.sink.last_batch(spark, self.schema)


class AppendOnly(_Pipeline):
    """Append-mode rows through Spark's file sink, which commits each batch exactly once."""

    @property
    def table(self) -> str:
        return f"{self.run_dir}/table"

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.schema = stream.schema
        return (stream.writeStream.format("parquet").outputMode("append")
                .option("path", self.table).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or AVAILABLE_NOW)).start())

    def rows(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.table}/_spark_metadata"):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.table)
