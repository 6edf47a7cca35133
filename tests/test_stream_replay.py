"""Multi-batch replays and restarts from a checkpoint, on small made-up streams."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import corpus, kafka, socket_stream as ss
from tallyflow.sources.schemas import CORPUS_LINES, KAFKA_RECORDS, SOCKET_LINES
from tallyflow.streaming.ingest import MessageIngest
from tallyflow.streaming.pipelines import LatestPerKey

UTC = dt.timezone.utc


def ts(sec):
    """Naive UTC time, as Spark returns timestamps in a UTC session."""
    return dt.datetime.fromtimestamp(sec, UTC).replace(tzinfo=None)


def write_batch(spark, folder, i, rows, schema):
    """Write one batch as a single Parquet file ``part-<i>.parquet`` in ``folder``."""
    stage = f"{folder}_stage/{i}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(stage)
    part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{i:04d}.parquet"
    os.replace(f"{stage}/{part}", path)
    time.sleep(0.05)
    return path


def socket_rows(batches):
    seq = 0
    out = []
    for line, sec in batches:
        seq += 1
        out.append([(seq, line, ts(sec))])
    return out


def lines_stream(spark, folder):
    return ss.line_stream(spark, folder, max_files_per_trigger=1)


def as_dict(df, key, val):
    return {tuple(r[k] for k in key): r[val] for r in df.collect()}


def test_interval_sliding_and_running_counts(spark, tmp_dir):
    # Three batches: "a a b" at 101 s, "a c" at 106 s, "b" at 111 s.
    src = f"{tmp_dir}/in"
    for i, rows in enumerate(socket_rows([("a a b", 101), ("a c", 106), ("b", 111)])):
        write_batch(spark, src, i, rows, SOCKET_LINES)
    per = as_dict(ss.batch_word_counts(lines_stream(spark, src), f"{tmp_dir}/per"), ["batch_start", "word"], "cnt")
    assert per == {(ts(100), "a"): 2, (ts(100), "b"): 1, (ts(105), "a"): 1, (ts(105), "c"): 1, (ts(110), "b"): 1}
    slide = as_dict(ss.sliding_word_counts(lines_stream(spark, src), f"{tmp_dir}/slide"), ["window_start", "word"], "cnt")
    assert slide == {
        (ts(95), "a"): 2, (ts(95), "b"): 1, (ts(100), "a"): 3, (ts(100), "b"): 1, (ts(100), "c"): 1,
        (ts(105), "a"): 1, (ts(105), "b"): 1, (ts(105), "c"): 1, (ts(110), "b"): 1}
    run = as_dict(ss.running_word_counts(lines_stream(spark, src), f"{tmp_dir}/run"), ["word"], "total")
    assert run == {("a",): 3, ("b",): 2, ("c",): 1}


def test_running_counts_restart_continue(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    batches = socket_rows([("a a b", 101), ("a c", 106), ("b", 111)])
    write_batch(spark, src, 0, batches[0], SOCKET_LINES)
    write_batch(spark, src, 1, batches[1], SOCKET_LINES)
    first = as_dict(ss.running_word_counts(lines_stream(spark, src), f"{tmp_dir}/run"), ["word"], "total")
    assert first == {("a",): 3, ("b",): 1, ("c",): 1}
    write_batch(spark, src, 2, batches[2], SOCKET_LINES)
    second = as_dict(ss.running_word_counts(lines_stream(spark, src), f"{tmp_dir}/run"), ["word"], "total")
    assert second == {("a",): 3, ("b",): 2, ("c",): 1}
    complete = ss.running_counts_complete(lines_stream(spark, src), f"{tmp_dir}/complete")
    assert as_dict(complete, ["value"], "count") == {("a",): 3, ("b",): 2, ("c",): 1}


def test_window_dedup_drops_late_and_evicts(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    data = [("a a b", 101), ("a c", 105), ("a", 112), ("d", 140), ("d", 141), ("z", 102)]
    for i, rows in enumerate(socket_rows(data)):
        write_batch(spark, src, i, rows, SOCKET_LINES)
    got = sorted((r.window_start, r.word) for r in ss.window_dedup(lines_stream(spark, src), f"{tmp_dir}/d").collect())
    assert got == [(ts(100), "a"), (ts(100), "b"), (ts(100), "c"), (ts(110), "a"), (ts(140), "d")]


def test_event_time_ttl(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    data = [("a a b", 100), ("a", 105), ("c", 130), ("a", 131)]
    for i, rows in enumerate(socket_rows(data)):
        write_batch(spark, src, i, rows, SOCKET_LINES)
    counts = as_dict(ss.ttl_word_counts(lines_stream(spark, src), f"{tmp_dir}/ttl"), ["batch_start", "word"], "total")
    assert counts == {(ts(100), "a"): 2, (ts(100), "b"): 1, (ts(105), "a"): 3, (ts(130), "c"): 1,
                      (ts(130), "a"): 1}
    notices = sorted((r.word, r.last_seen, r.total) for r in ss.ttl_expiry_notices(lines_stream(spark, src), f"{tmp_dir}/e").collect())
    # b expired (last 100, next line at 130); a's first run closed by its own return at 131;
    # c (130) and a (131) are still open when the stream ends.
    assert notices == [("a", ts(105), 3), ("b", ts(100), 1)]
    sessions = sorted(tuple(r) for r in ss.word_sessions(lines_stream(spark, src), f"{tmp_dir}/s").collect())
    assert sessions == [("a", ts(100), ts(115), 3), ("a", ts(131), ts(141), 1), ("b", ts(100), ts(110), 1),
                        ("c", ts(130), ts(140), 1)]


def test_archive_restart_has_no_duplicates(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    batches = socket_rows([("x", 1), ("", 2), ("  ", 3)])
    write_batch(spark, src, 0, batches[0], SOCKET_LINES)
    ss.archive(lines_stream(spark, src), f"{tmp_dir}/arch")
    write_batch(spark, src, 1, batches[1], SOCKET_LINES)
    write_batch(spark, src, 2, batches[2], SOCKET_LINES)
    ss.archive(lines_stream(spark, src), f"{tmp_dir}/arch")
    out = sorted((r.value, r.timestamp) for r in ss.archive(lines_stream(spark, src), f"{tmp_dir}/arch").collect())
    assert out == [("", ts(2)), ("  ", ts(3)), ("x", ts(1))]


def test_word_merge_skips_files_seen_before(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    write_batch(spark, src, 0, [(1, "f1", 1, "a b"), (2, "f2", 1, "a")], CORPUS_LINES)
    stream = lambda: corpus.file_stream(spark, src, CORPUS_LINES, 1)
    corpus.merge_word_counts(stream(), f"{tmp_dir}/wc")
    # The same file f2 delivered again, plus a new file f3.
    write_batch(spark, src, 1, [(2, "f2", 1, "a"), (3, "f3", 1, "b  ")], CORPUS_LINES)
    got = as_dict(corpus.merge_word_counts(stream(), f"{tmp_dir}/wc"), ["word"], "cnt")
    assert got == {("a",): 2, ("b",): 2}


def test_ingest_dedups_across_batches_and_flags_late(spark, tmp_dir):
    src = f"{tmp_dir}/in"

    def msg(offset, sec, value=b"w", part=0):
        return (b"k", value, "lines", part, offset, ts(sec), 0)

    write_batch(spark, src, 0, [msg(0, 100), msg(1, 130), msg(1, 130)], KAFKA_RECORDS)
    write_batch(spark, src, 1, [msg(1, 130), msg(2, 115), msg(3, 125, None), msg(4, 118, b"\xff")], KAFKA_RECORDS)
    job = MessageIngest(f"{tmp_dir}/ing")
    job.run(kafka.record_stream(spark, src, max_files_per_trigger=1))
    rows = sorted((r.offset, r.late, r.behind_us, r.value, r.bad_value) for r in job.table(spark).collect())
    assert rows == [(0, False, None, "w", False), (1, False, -30_000_000, "w", False),
                    (2, True, 15_000_000, "w", False), (3, False, 5_000_000, None, False),
                    (4, True, 12_000_000, None, True)]


def test_word_totals_over_many_batches_of_one_time(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    for i, rows in enumerate(socket_rows([("a", 100), ("a", 100), ("a", 100), ("a b", 100)])):
        write_batch(spark, src, i, rows, SOCKET_LINES)
    totals = ss.ttl_word_counts(lines_stream(spark, src), f"{tmp_dir}/ttl")
    assert as_dict(totals, ["word"], "total") == {("a",): 4, ("b",): 1}


def test_word_merge_counts_files_that_arrive_in_parts(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    write_batch(spark, src, 0, [(1, "f1", 1, "a"), (4, "f1", 4, "c")], CORPUS_LINES)
    write_batch(spark, src, 1, [(2, "f1", 2, "a b"), (4, "f1", 4, "c")], CORPUS_LINES)
    got = as_dict(corpus.merge_word_counts(corpus.file_stream(spark, src, CORPUS_LINES, 1), f"{tmp_dir}/wc"), ["word"], "cnt")
    assert got == {("a",): 2, ("b",): 1, ("c",): 1}


def test_ingest_keeps_offsets_that_arrive_out_of_order(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    batches = [[5], [6, 2], [2, 3, 5], [4]]
    for i, offsets in enumerate(batches):
        write_batch(spark, src, i, [(b"k", b"w", "lines", 0, offset, ts(100), 0) for offset in offsets], KAFKA_RECORDS)
    job = MessageIngest(f"{tmp_dir}/ing")
    job.run(kafka.record_stream(spark, src, max_files_per_trigger=1))
    assert sorted(r.offset for r in job.table(spark).collect()) == [2, 3, 4, 5, 6]
    last = job.offsets.committed(spark)[-1]
    assert [(r["first"], r["last"]) for r in spark.read.parquet(job.offsets.folder(last)).collect()] == [(2, 6)]


def test_ingest_retried_after_a_failure_between_its_writes(spark, tmp_dir):
    rows = [(b"k", b"w", "lines", 0, offset, ts(100), 0) for offset in (0, 1)]
    batch = spark.createDataFrame(rows, KAFKA_RECORDS)
    job = MessageIngest(f"{tmp_dir}/ing")
    write_marks = job.marks.write

    def fail(*args):
        raise OSError("disk full")

    job.marks.write = fail
    with pytest.raises(OSError):
        job._handle(batch, 0)
    job.marks.write = write_marks
    job._handle(batch, 0)
    job._handle(batch, 1)
    assert sorted(r.offset for r in job.table(spark).collect()) == [0, 1]
