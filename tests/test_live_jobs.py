"""Jobs that keep running: results so far, stop and resume, expiry by the clock, and what the state holds."""

import time

from pyspark.sql import types as T

from tallyflow.plans import socket_stream as ss
from tallyflow.sinks.count_table import CountTable
from tallyflow.sources.schemas import SOCKET_LINES
from tallyflow.streaming.runner import EVERY_5_SECONDS
from tests.test_stream_replay import as_dict, lines_stream, socket_rows, ts, write_batch


def wait_for(check, seconds=60):
    """The first true value of ``check``, which is called until then."""
    for _ in range(seconds * 4):
        if found := check():
            return found
        time.sleep(0.25)
    raise AssertionError("nothing happened in time")


def test_read_stop_and_resume_every_five_seconds(spark, tmp_dir):
    src, batches = f"{tmp_dir}/in", socket_rows([("a a b", 101), ("a c", 106)])
    write_batch(spark, src, 0, batches[0], SOCKET_LINES)
    job = ss.batch_word_counts(lines_stream(spark, src), f"{tmp_dir}/run", EVERY_5_SECONDS)
    first = wait_for(lambda: as_dict(job.result(), ["batch_start", "word"], "cnt"))
    assert first == {(ts(100), "a"): 2, (ts(100), "b"): 1} and job.query.isActive
    job.query.stop()
    write_batch(spark, src, 1, batches[1], SOCKET_LINES)
    job = ss.batch_word_counts(lines_stream(spark, src), f"{tmp_dir}/run", EVERY_5_SECONDS)
    both = wait_for(lambda: (found := as_dict(job.result(), ["batch_start", "word"], "cnt")) != first and found)
    job.query.stop()
    assert both == first | {(ts(105), "a"): 1, (ts(105), "c"): 1}


def test_word_idle_by_the_clock_restarts_from_zero(spark, tmp_dir):
    src, batches = f"{tmp_dir}/in", socket_rows([("a a b", 1), ("b", 1), ("a", 1)])
    write_batch(spark, src, 0, batches[0], SOCKET_LINES)
    job = ss.clock_ttl_word_counts(lines_stream(spark, src), f"{tmp_dir}/run", {"processingTime": "500 milliseconds"}, ttl_seconds=15)
    try:
        assert wait_for(lambda: as_dict(job.result(), ["word"], "total")) == {("a",): 2, ("b",): 1}
        write_batch(spark, src, 1, batches[1], SOCKET_LINES)
        wait_for(lambda: as_dict(job.result(), ["word"], "total").get(("b",)) == 2)
        wait_for(lambda: as_dict(job.result(), ["word"], "total") == {})
        write_batch(spark, src, 2, batches[2], SOCKET_LINES)
        assert wait_for(lambda: as_dict(job.result(), ["word"], "total")) == {("a",): 1}
    finally:
        job.query.stop()


def test_closed_windows_leave_the_state(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    for i, rows in enumerate(socket_rows([("a b", 101), ("c", 200), ("d", 300)])):
        write_batch(spark, src, i, rows, SOCKET_LINES)
    ss.sliding_word_counts(lines_stream(spark, src), f"{tmp_dir}/sliding")
    ss.window_dedup(lines_stream(spark, src), f"{tmp_dir}/dedup")
    for job in ("sliding", "dedup"):
        state = spark.read.format("statestore").load(f"{tmp_dir}/{job}/checkpoint")
        assert {row.key.word for row in state.select("key").collect()} == {"d"}


def test_result_table_stays_in_few_folders(spark, tmp_dir):
    table = CountTable(f"{tmp_dir}/counts", ["word"], [T.StringType()], source="file", position="line", fold_after=4)
    for batch_id in range(26):
        rows = spark.createDataFrame([("f", batch_id), ("f", max(batch_id - 1, 0))], "file string, line long").distinct()
        fresh = table.unmerged(rows, batch_id)
        table.merge(fresh.selectExpr("'w' || line % 2 AS word", "1L AS cnt"), batch_id, fresh)
    assert as_dict(table.current(spark), ["word"], "cnt") == {("w0",): 13, ("w1",): 13}
    for part in (table._data, table._sources):
        assert len(part.base.committed(spark)) <= 2 and len(part.changes.committed(spark)) <= 9
    # A batch that is merged already changes nothing.
    table.merge(spark.createDataFrame([("w0", 5)], "word string, cnt long"), 3, rows)
    assert as_dict(table.current(spark), ["word"], "cnt") == {("w0",): 13, ("w1",): 13}
