"""Runs of activity: occurrences of a key whose gaps are at most a given length.

Occurrences are first reduced to one row per key and interval: how many there were, and the first and
last time.  No gap inside an interval can be longer than the interval, so these summaries decide all
runs exactly while it is no longer than the allowed gap.  Summaries of different batches add up in any
order.  A busy key costs one row per interval, and Spark reduces it within each partition before the
shuffle.

Rows without a key only carry the latest time; they close runs but are part of none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def summarize(events: DataFrame, key: str, interval_seconds: int, ts: str = "ts") -> DataFrame:
    """``key``, ``slot`` (interval number), ``cnt``, ``first_us``, ``last_us`` of events with a time."""
    us = F.unix_micros(ts)
    slot = F.when(F.col(key).isNotNull(), F.floor(us / (interval_seconds * SECOND)))
    return (events.where(F.col(ts).isNotNull()).groupBy(key, slot.alias("slot"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min(us).alias("first_us"), F.max(us).alias("last_us")))


def merge_summaries(summaries: DataFrame, key: str) -> DataFrame:
    return summaries.groupBy(key, "slot").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))


def _with_runs(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Number the runs of each key in the order of time."""
    in_order = Window.partitionBy(key).orderBy("slot")
    broken = F.col("first_us") - F.lag("last_us").over(in_order) > gap_seconds * SECOND
    return (summaries.where(F.col(key).isNotNull())
            .withColumn("broken", F.coalesce(broken.cast("int"), F.lit(0)))
            .withColumn("run", F.sum("broken").over(in_order)))


def run_totals(summaries: DataFrame, key: str, gap_seconds: int, interval_seconds: int) -> DataFrame:
    """``batch_start``, ``key``, ``total``: occurrences in the current run up to the interval's end."""
    so_far = Window.partitionBy(key, "run").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return _with_runs(summaries, key, gap_seconds).select(
        F.timestamp_micros(F.col("slot") * (interval_seconds * SECOND)).alias("batch_start"), key,
        F.sum("cnt").over(so_far).cast("bigint").alias("total"))


def runs(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """``key``, ``first_us``, ``last_us``, ``cnt`` of every run, open ones included."""
    return (_with_runs(summaries, key, gap_seconds).groupBy(key, "run")
            .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("cnt").cast("bigint").alias("cnt"))
            .drop("run"))


def sessions(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """``key``, ``session_start``, ``session_end`` (the last occurrence plus the gap), ``cnt``."""
    return runs(summaries, key, gap_seconds).select(
        key, F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_seconds * SECOND).alias("session_end"), "cnt")


def expired_runs(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """``key``, ``last_seen``, ``total`` of runs that ended more than the gap before the latest time of all."""
    latest = summaries.agg(F.max("last_us").alias("latest_us"))
    return (runs(summaries, key, gap_seconds).crossJoin(F.broadcast(latest))
            .where(F.col("last_us") + gap_seconds * SECOND < F.col("latest_us"))
            .select(key, F.timestamp_micros("last_us").alias("last_seen"), F.col("cnt").alias("total")))
