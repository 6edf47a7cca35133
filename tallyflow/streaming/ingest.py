"""Exactly-once ingestion of broker messages into a table.

Each micro-batch is decoded, deduplicated and flagged for lateness, then
written to its own batch folder.  Two small tables, versioned by batch id, carry
progress between batches: the offset ranges written so far, and the latest timestamp
of each topic-partition.  A message inside a written range is a repeated delivery and
is skipped; one that arrives out of order lies outside and is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.messages import MESSAGE_COLUMNS, decode, flag_late
from tallyflow.operators.ranges import merge_ranges, outside_ranges, position_ranges
from tallyflow.sinks.batches import BatchTable
from tallyflow.streaming.runner import AVAILABLE_NOW, run_until_done, start

PARTITION = ["topic", "partition"]
MARKS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("prior_max_us", T.LongType()),
])
OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
])
MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("bad_value", T.BooleanType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("behind_us", T.LongType()),
    T.StructField("late", T.BooleanType()),
])


class MessageIngest:
    def __init__(self, run_dir: str, late_delay_us: int = 10_000_000):
        self.run_dir = run_dir.rstrip("/")
        self.messages = BatchTable(f"{self.run_dir}/messages")
        self.offsets = BatchTable(f"{self.run_dir}/offsets")
        self.marks = BatchTable(f"{self.run_dir}/marks")
        self.checkpoint = f"{self.run_dir}/checkpoint"
        self.delay_us = late_delay_us

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.messages.committed(spark) and batch_id in self.marks.committed(spark):
            return
        prev = self.marks.latest_before(spark, batch_id)
        marks, offsets = (table.read_batch(spark, schema, prev) if prev is not None else spark.createDataFrame([], schema)
                          for table, schema in ((self.marks, MARKS_SCHEMA), (self.offsets, OFFSETS_SCHEMA)))
        fresh = outside_ranges(decode(batch), offsets, PARTITION, "offset")
        flagged = flag_late(fresh, self.delay_us, prior=marks)
        flagged = flagged.select(*MESSAGE_COLUMNS, "behind_us", "late")
        if batch_id not in self.messages.committed(spark):
            # After a failure between the writes, readers may have seen the messages: keep them.
            self.messages.write(flagged, batch_id)
        written = self.messages.read_batch(spark, MESSAGES_SCHEMA, batch_id)
        new_offsets = position_ranges(written, PARTITION, "offset")
        self.offsets.write(merge_ranges(offsets.unionByName(new_offsets), PARTITION), batch_id)
        step = written.groupBy(*PARTITION).agg(F.max(F.unix_micros("timestamp")).alias("prior_max_us"))
        # The marks are written last: they say that the batch is complete.
        self.marks.write(marks.unionByName(step).groupBy(*PARTITION).agg(F.max("prior_max_us").alias("prior_max_us")), batch_id)
        if prev is not None:
            self.offsets.forget(spark, prev)
            self.marks.forget(spark, prev)

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return start(records, self._handle, self.checkpoint, "append", trigger)

    def run(self, records: DataFrame, trigger: dict | None = None) -> DataFrame:
        run_until_done(self.start(records, trigger or AVAILABLE_NOW))
        return self.table(records.sparkSession)

    def table(self, spark: SparkSession) -> DataFrame:
        """All ingested messages with their lateness flags."""
        return self.messages.read(spark, MESSAGES_SCHEMA).drop("batch_id")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The ingested messages as a stream, for downstream queries."""
        full = T.StructType(list(MESSAGES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
        return spark.readStream.schema(full).parquet(self.messages.path).drop("batch_id")
