"""Token counts over a stream of timestamped text lines.

Inputs are streaming (or batch) DataFrames with a text column ``line`` and an
event-time column ``ts``.  Each operator is declarative, so the same function
runs as a micro-batch query or over a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import tokens


def token_events(lines: DataFrame, line: str = "line", ts: str = "ts", keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence: ``ts``, ``word``; with ``keep_empty``, a null word for lines without tokens."""
    explode = F.explode_outer if keep_empty else F.explode
    return lines.select(F.col(ts).alias("ts"), explode(tokens(line)).alias("word"))


def interval_start(ts: str = "ts", seconds: int = 5):
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.window(F.col(ts), f"{seconds} seconds").start


def interval_counts(events: DataFrame, seconds: int = 5) -> DataFrame:
    """Occurrences per interval and word: ``batch_start``, ``word``, ``cnt`` (stateless)."""
    return events.groupBy(interval_start("ts", seconds).alias("batch_start"), "word").agg(
        F.count(F.lit(1)).alias("cnt"))


def sliding_counts(events: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                   watermark: str | None = "10 seconds") -> DataFrame:
    """Occurrences per sliding window and word: window_start, window_end, word, cnt."""
    if watermark:
        events = events.withWatermark("ts", watermark)
    return (events.groupBy(F.window("ts", size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))


def running_counts(events: DataFrame, value: str = "word", name: str = "total") -> DataFrame:
    """Running occurrences per word (state kept by the streaming aggregate)."""
    return events.groupBy(F.col("word").alias(value)).agg(F.count(F.lit(1)).alias(name))


def window_dedup(events: DataFrame, size: str = "10 seconds", watermark: str = "10 seconds") -> DataFrame:
    """First appearance of every word in each tumbling window: window_start, window_end, word.

    The window column inherits the watermark, so closed windows leave the
    deduplication state and rows behind the watermark are dropped.
    """
    return (events.withWatermark("ts", watermark)
            .withColumn("w", F.window("ts", size))
            .drop("ts")
            .dropDuplicates(["w", "word"])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word"))


def window_words(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Every word once in each tumbling window it occurs in, without streaming state."""
    return (events.select(F.window("ts", size).alias("w"), "word")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word").distinct())


def approx_distinct_per_window(events: DataFrame, size: str = "10 seconds", rsd: float = 0.01,
                               watermark: str | None = "10 seconds") -> DataFrame:
    """HyperLogLog estimate of distinct words per tumbling window: window_start, n_words_est."""
    if watermark:
        events = events.withWatermark("ts", watermark)
    return (events.groupBy(F.window("ts", size).alias("w"))
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est"))
            .select(F.col("w.start").alias("window_start"), "n_words_est"))
