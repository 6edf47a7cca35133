"""Jobs over message-broker records.

Messages are first ingested exactly once (decoded, deduplicated by topic,
partition and offset, and flagged when more than ten seconds behind their
partition's event time).  Word-stream queries then read the ingested table as
a stream.  Here the stored ``kafka_records`` table is replayed through the file
source; on a live broker the ingest reads ``streaming.sources.kafka_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import activity, counts, messages
from tallyflow.plans import stream_sql as q
from tallyflow.session import new_run_dir, table_path
from tallyflow.sinks.tables import write_table
from tallyflow.sources.schemas import KAFKA_RECORDS
from tallyflow.sources.tables import read_table
from tallyflow.streaming import words
from tallyflow.streaming.ingest import MessageIngest
from tallyflow.streaming.pipelines import LastSnapshot, LatestPerKey, LiveJob, MergedBatches, SummedPerKey, View
from tallyflow.streaming.sources import file_stream

LATE_US = 10_000_000
TOP_K = 10

# Distinct messages with their text (null when null or not UTF-8) and lateness.
_MESSAGES = """
SELECT *, max(epoch_us(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(timestamp) AS behind_us
FROM (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM kafka_records)
"""
_ON_TIME = f"SELECT * FROM ({_MESSAGES}) WHERE coalesce(behind_us, 0) <= {LATE_US}"
_EVENTS_ALL = f"SELECT epoch_us(timestamp) AS us, unnest({q.tokens_sql('try(decode(value))')}) AS word FROM ({_MESSAGES})"
_EVENTS_ON_TIME = f"SELECT epoch_us(timestamp) AS us, unnest({q.tokens_sql('try(decode(value))')}) AS word FROM ({_ON_TIME})"
_LATEST_ON_TIME = f"SELECT max(epoch_us(timestamp)) FROM ({_ON_TIME})"

MESSAGE_INGEST_SQL = f"""
SELECT topic, partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value,
       value IS NOT NULL AND try(decode(value)) IS NULL AS bad_value, timestamp
FROM ({_MESSAGES})
"""

RECORDS_REJECTED_SQL = f"""
SELECT topic, partition, "offset", CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_utf8' END AS reason
FROM ({_MESSAGES}) WHERE value IS NULL OR try(decode(value)) IS NULL
"""

LATE_RECORDS_SQL = f"""
SELECT topic, partition, "offset", timestamp, behind_us::BIGINT AS behind_us
FROM ({_MESSAGES}) WHERE behind_us > {LATE_US}
"""

LATEST_BY_KEY_SQL = """
SELECT key, try(decode(value)) AS value, timestamp, topic, partition, "offset" FROM (
    SELECT try(decode(key)) AS key, value, timestamp, topic, partition, "offset",
           row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) AS place
    FROM kafka_records WHERE try(decode(key)) IS NOT NULL)
WHERE place = 1 AND value IS NOT NULL
"""

BATCH_WORD_COUNTS_SQL = q.interval_counts_sql(_EVENTS_ALL)
RUNNING_WORD_COUNTS_SQL = q.running_counts_sql(_EVENTS_ALL)
TOP_WORDS_SQL = q.top_words_sql(_EVENTS_ALL, TOP_K)
SLIDING_WORD_COUNTS_SQL = q.sliding_counts_sql(_EVENTS_ON_TIME)
WINDOW_DEDUP_SQL = q.window_dedup_sql(_EVENTS_ON_TIME)
TTL_WORD_COUNTS_SQL = q.ttl_counts_sql(_EVENTS_ON_TIME)
TTL_EXPIRY_NOTICES_SQL = q.expiry_notices_sql(_EVENTS_ON_TIME, _LATEST_ON_TIME)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayed broker records as a stream with the broker's columns."""
    return file_stream(spark, path, KAFKA_RECORDS, max_files_per_trigger)


def ingest(spark: SparkSession, folder: str, run_dir: str) -> MessageIngest:
    """Run the exactly-once ingest over the records of ``folder``."""
    job = MessageIngest(f"{run_dir}/ingest", LATE_US)
    job.run(record_stream(spark, table_path(folder, "kafka_records")))
    return job


def _lines(job: MessageIngest, spark: SparkSession, on_time: bool) -> DataFrame:
    m = job.stream(spark)
    if on_time:
        m = m.where(~F.col("late"))
    return m.select(F.col("value").alias("line"), F.col("timestamp").alias("ts"))


def kafka_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message once, with decoded key and value."""
    run = new_run_dir(spark, "kafka_message_ingest")
    return ingest(spark, folder, run).table(spark).select(*messages.MESSAGE_COLUMNS)


def kafka_records_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a null or non-UTF-8 value, written to a quarantine table."""
    bad = messages.rejected(read_table(spark, folder, "kafka_records"))
    return write_table(bad, new_run_dir(spark, "kafka_records_rejected"))


def latest_by_key(records: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame | LiveJob:
    """Keep a table of each key's latest message; a message without value deletes its key.

    Batches may arrive in any order: deleted keys stay in the stored table, unseen, so that an older
    message cannot bring them back.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.max("message").alias("message"))

    job = MergedBatches(run_dir, lambda df: latest(messages.keyed_messages(df)), latest,
                        lambda rows: rows.where("not message.deleted").select(
                            "key", "message.value", "message.timestamp", "message.topic", "message.partition", "message.offset"))
    return job.run(records, trigger)


def kafka_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest message of every key that has not been deleted."""
    records = record_stream(spark, table_path(folder, "kafka_records"))
    return latest_by_key(records, new_run_dir(spark, "kafka_latest_by_key"))


def kafka_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than ten seconds behind their partition's event time."""
    return messages.late_records(read_table(spark, folder, "kafka_records"), LATE_US)


def stream_kafka_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per five-second interval of message time, late messages included."""
    run = new_run_dir(spark, "stream_kafka_batch_word_counts")
    job = ingest(spark, folder, run)
    pipe = SummedPerKey(f"{run}/counts", lambda df: words.interval_counts(words.token_events(df), 5),
                        ["batch_start", "word"], "cnt")
    return pipe.run(_lines(job, spark, on_time=False))


def stream_kafka_running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed running token totals over all messages."""
    run = new_run_dir(spark, "stream_kafka_running_word_counts")
    job = ingest(spark, folder, run)
    totals = words.running_counts(words.token_events(_lines(job, spark, on_time=False)))
    return LatestPerKey(f"{run}/totals", ["word"]).run(totals)


def stream_kafka_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words, the full ranking re-emitted at each trigger."""
    run = new_run_dir(spark, "stream_kafka_top_words")
    job = ingest(spark, folder, run)
    totals = words.running_counts(words.token_events(_lines(job, spark, on_time=False)))
    pipe = LastSnapshot(f"{run}/top", finish=lambda df: counts.top_k(df, "word", TOP_K, cnt="total"))
    return pipe.run(totals)


def _windowed(spark: SparkSession, folder: str, name: str, summarize: View, merge: View, view: View | None = None) -> DataFrame:
    """Merge summaries of the words of on-time messages.

    Late messages were flagged at ingest, each by the messages of its own partition.  No other
    watermark applies, so a partition that lags behind the others by any time loses nothing.
    """
    run = new_run_dir(spark, name)
    lines = _lines(ingest(spark, folder, run), spark, on_time=True)
    return MergedBatches(f"{run}/words", summarize, merge, view).run(lines)


def stream_kafka_sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per 10-second window sliding by 5 seconds, late messages left out."""
    keys = ["window_start", "window_end", "word"]
    return _windowed(spark, folder, "stream_kafka_sliding_word_counts",
                     lambda df: words.sliding_counts(words.token_events(df), "10 seconds", "5 seconds", None),
                     lambda rows: rows.groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt")))


def stream_kafka_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First appearance of each word per 10-second window, late messages left out."""
    return _windowed(spark, folder, "stream_kafka_window_dedup",
                     lambda df: words.window_words(words.token_events(df), "10 seconds"), lambda rows: rows.distinct())


def _activity(spark: SparkSession, folder: str, view: View) -> DataFrame:
    return _windowed(spark, folder, "stream_kafka_ttl",
                     lambda df: activity.summarize(words.token_events(df, keep_empty=True), "word", 5),
                     lambda rows: activity.merge_summaries(rows, "word"), view)


def stream_kafka_ttl_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals over on-time messages that restart after ten idle seconds."""
    return _activity(spark, folder, lambda df: activity.run_totals(df, "word", 10, 5))


def stream_kafka_ttl_expiry_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Word runs over on-time messages that expired after ten idle seconds."""
    return _activity(spark, folder, lambda df: activity.expired_runs(df, "word", 10))
