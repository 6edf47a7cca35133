"""Message-broker records: decoding, quarantine and per-partition lateness.

A message is identified by (topic, partition, offset); repeated deliveries of
the same message are identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import utf8_text

MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "bad_value", "timestamp"]
# Offsets per block in the two-level lateness scan.
OFFSET_BLOCK = 65536


def decode(records: DataFrame) -> DataFrame:
    """Broker records with text key and value: invalid UTF-8 values become null, flagged ``bad_value``."""
    value = utf8_text("value")
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        value.alias("value"),
        (F.col("value").isNotNull() & value.isNull()).alias("bad_value"),
        "timestamp",
    )


def keyed_messages(records: DataFrame) -> DataFrame:
    """``key`` and ``message`` of records with a readable key; the greatest message of a key is its latest."""
    message = F.struct("timestamp", "topic", "partition", "offset", F.col("value").isNull().alias("deleted"),
                       utf8_text("value").alias("value"))
    return records.select(utf8_text("key").alias("key"), message.alias("message")).where(F.col("key").isNotNull())


def rejected(records: DataFrame) -> DataFrame:
    """Distinct messages whose value is null or not valid UTF-8, with ``reason``."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(utf8_text("value").isNull(), F.lit("bad_utf8")))
    return (records.select(*MESSAGE_KEY, reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(MESSAGE_KEY))


def flag_late(messages: DataFrame, delay_us: int = 10_000_000, prior: DataFrame | None = None,
              block: int = OFFSET_BLOCK, dedupe: bool = True) -> DataFrame:
    """Add ``behind_us`` and ``late`` to messages of one or more topic-partitions.

    ``behind_us`` is the largest timestamp among messages with smaller offsets
    in the same topic-partition minus the message's own timestamp; a message is
    late when that exceeds ``delay_us``.  ``prior`` (topic, partition,
    ``prior_max_us``) seeds the running maximum with earlier batches.

    The running maximum is a two-level scan, so a huge partition is never one
    window: offsets are cut into blocks, each block's maximum is scanned over
    the (few) blocks of its partition, and rows are scanned only inside their
    block.  Rows are shuffled once, by (topic, partition, block).
    """
    us = F.unix_micros("timestamp")
    m = (messages.withColumn("_us", us)
         .withColumn("_blk", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
         .repartition("topic", "partition", "_blk"))
    if dedupe:
        m = m.dropDuplicates(["topic", "partition", "_blk", "offset"])
    blocks = m.groupBy("topic", "partition", "_blk").agg(F.max("_us").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_blk", F.max("_bmax").over(earlier).alias("_before"))
    if prior is not None:
        blocks = (blocks.join(prior, ["topic", "partition"], "left")
                  .withColumn("_before", F.greatest("_before", "prior_max_us"))
                  .drop("prior_max_us"))
    in_block = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    m = m.withColumn("_inblk", F.max("_us").over(in_block))
    out = m.join(blocks, ["topic", "partition", "_blk"], "left")
    behind = F.greatest("_inblk", "_before") - F.col("_us")
    return (out.withColumn("behind_us", behind)
            .withColumn("late", F.coalesce(F.col("behind_us") > F.lit(delay_us), F.lit(False)))
            .drop("_us", "_blk", "_inblk", "_before"))


def late_records(records: DataFrame, delay_us: int = 10_000_000) -> DataFrame:
    """Distinct messages more than ``delay_us`` behind their partition's event time."""
    m = records.select(*MESSAGE_KEY, "timestamp")
    return (flag_late(m, delay_us).where(F.col("late"))
            .select("topic", "partition", "offset", "timestamp", "behind_us"))
