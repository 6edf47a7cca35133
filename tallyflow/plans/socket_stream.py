"""Jobs over a live text-line stream (socket lines with arrival time).

Each job runs a real Structured Streaming query.  Here the stored
``socket_lines`` table is replayed through the file source with an
``availableNow`` trigger; on a live socket the same pipelines run with a
five-second processing-time trigger.  Results are read back from the
query's sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import activity
from tallyflow.plans import stream_sql as q
from tallyflow.session import new_run_dir, table_path
from tallyflow.sources.schemas import SOCKET_LINES
from tallyflow.streaming import words
from tallyflow.streaming.pipelines import AppendOnly, LastSnapshot, LatestPerKey, LiveJob, MergedBatches, SummedPerKey
from tallyflow.streaming.sources import file_stream
from tallyflow.streaming.ttl import clock_totals

INTERVAL_S = 5
WINDOW = "10 seconds"
SLIDE = "5 seconds"
WATERMARK = "10 seconds"
TTL_S = 10

# Token occurrences with their arrival time in epoch microseconds.
_EVENTS = f"SELECT epoch_us(timestamp) AS us, unnest({q.tokens_sql('value')}) AS word FROM socket_lines"
_LATEST = "SELECT max(epoch_us(timestamp)) FROM socket_lines"

BATCH_WORD_COUNTS_SQL = q.interval_counts_sql(_EVENTS)
SLIDING_WORD_COUNTS_SQL = q.sliding_counts_sql(_EVENTS)
RUNNING_WORD_COUNTS_SQL = q.running_counts_sql(_EVENTS)
RUNNING_COUNTS_COMPLETE_SQL = q.running_counts_sql(_EVENTS, "value", "count")
WINDOW_DEDUP_SQL = q.window_dedup_sql(_EVENTS)
WORD_SESSIONS_SQL = q.sessions_sql(_EVENTS)
TTL_WORD_COUNTS_SQL = q.ttl_counts_sql(_EVENTS)
TTL_EXPIRY_NOTICES_SQL = q.expiry_notices_sql(_EVENTS, _LATEST)
SOCKET_ARCHIVE_SQL = "SELECT value, timestamp FROM socket_lines"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayed socket lines as a stream: ``line``, ``ts``."""
    src = file_stream(spark, path, SOCKET_LINES, max_files_per_trigger)
    return src.select(F.col("value").alias("line"), F.col("timestamp").alias("ts"))


def batch_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    """Per-interval token counts, each micro-batch counted alone and summed per interval."""
    job = SummedPerKey(run_dir, lambda df: words.interval_counts(words.token_events(df), INTERVAL_S),
                       ["batch_start", "word"], "cnt")
    return job.run(lines, trigger)


def sliding_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    counts = words.sliding_counts(words.token_events(lines), WINDOW, SLIDE, WATERMARK)
    return LatestPerKey(run_dir, ["window_start", "word"]).run(counts, trigger)


def running_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    totals = words.running_counts(words.token_events(lines))
    return LatestPerKey(run_dir, ["word"]).run(totals, trigger)


def running_counts_complete(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    totals = words.running_counts(words.token_events(lines), value="value", name="count")
    return LastSnapshot(run_dir).run(totals, trigger)


def word_activity(lines: DataFrame, run_dir: str, view: Callable[[DataFrame], DataFrame],
                  trigger: dict | None = None) -> DataFrame | LiveJob:
    """Occurrences per word and interval, merged over all batches; ``view`` makes the result of them."""
    job = MergedBatches(run_dir, lambda df: activity.summarize(words.token_events(df, keep_empty=True), "word", INTERVAL_S),
                        lambda rows: activity.merge_summaries(rows, "word"), view)
    return job.run(lines, trigger)


def ttl_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame | LiveJob:
    """Running totals per word and interval; a word idle for ``TTL_S`` starts again from zero."""
    return word_activity(lines, run_dir, lambda df: activity.run_totals(df, "word", TTL_S, INTERVAL_S), trigger)


def ttl_expiry_notices(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame | LiveJob:
    """Runs that have been idle for longer than ``TTL_S`` at the latest line."""
    return word_activity(lines, run_dir, lambda df: activity.expired_runs(df, "word", TTL_S), trigger)


def clock_ttl_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None,
                          ttl_seconds: float = TTL_S) -> DataFrame | LiveJob:
    """Running totals of words heard within the last seconds by the clock: word, total.

    Expired words leave the state by timers, which keep the query busy for good: without a
    processing-time trigger, everything available is counted as one batch.
    """
    job = LatestPerKey(run_dir, ["word"], view=lambda df: df.where("total is not null"))
    return job.run(clock_totals(words.token_events(lines), ttl_seconds), trigger or {"once": True})


def word_sessions(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame | LiveJob:
    """Sessions per word, open ones included."""
    return word_activity(lines, run_dir, lambda df: activity.sessions(df, "word", TTL_S), trigger)


def window_dedup(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    return AppendOnly(run_dir).run(words.window_dedup(words.token_events(lines), WINDOW, WATERMARK), trigger)


def approx_distinct_words(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    est = words.approx_distinct_per_window(words.token_events(lines), WINDOW, watermark=WATERMARK)
    return LatestPerKey(run_dir, ["window_start"]).run(est, trigger)


def archive(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    raw = lines.select(F.col("line").alias("value"), F.col("ts").alias("timestamp"))
    return AppendOnly(run_dir).run(raw, trigger)


# Jobs over a folder of tables ------------------------------------------------------


def _replay(spark: SparkSession, folder: str) -> DataFrame:
    return line_stream(spark, table_path(folder, "socket_lines"))


def stream_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per five-second interval: batch_start, word, cnt."""
    return batch_word_counts(_replay(spark, folder), new_run_dir(spark, "stream_batch_word_counts"))


def stream_sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per 10-second window sliding by 5 seconds."""
    return sliding_word_counts(_replay(spark, folder), new_run_dir(spark, "stream_sliding_word_counts"))


def stream_running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed running token totals: word, total."""
    return running_word_counts(_replay(spark, folder), new_run_dir(spark, "stream_running_word_counts"))


def stream_running_counts_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Running token counts re-emitted in full each trigger: value, count."""
    return running_counts_complete(_replay(spark, folder), new_run_dir(spark, "stream_running_counts_complete"))


def stream_ttl_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals that restart after ten idle seconds: batch_start, word, total."""
    return ttl_word_counts(_replay(spark, folder), new_run_dir(spark, "stream_ttl"))


def stream_ttl_expiry_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that expired after ten idle seconds: word, last_seen, total."""
    return ttl_expiry_notices(_replay(spark, folder), new_run_dir(spark, "stream_ttl"))


def stream_clock_ttl_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals where a word idle for ten seconds of clock time is dropped: word, total."""
    return clock_ttl_word_counts(_replay(spark, folder), new_run_dir(spark, "stream_clock_ttl"))


def stream_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First appearance of each word per 10-second window."""
    return window_dedup(_replay(spark, folder), new_run_dir(spark, "stream_window_dedup"))


def stream_word_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per word with a 10-second gap."""
    return word_sessions(_replay(spark, folder), new_run_dir(spark, "stream_word_sessions"))


def stream_approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens per 10-second window."""
    return approx_distinct_words(_replay(spark, folder), new_run_dir(spark, "stream_approx_distinct_words"))


def stream_socket_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every received line with its arrival time, written exactly once."""
    return archive(_replay(spark, folder), new_run_dir(spark, "stream_socket_archive"))
