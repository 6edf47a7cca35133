"""Word runs and windows when lines arrive in any order, over several batches, on small made-up streams."""

import random

import pytest

from tallyflow.plans import kafka, socket_stream as ss
from tallyflow.session import table_path
from tallyflow.sources.schemas import KAFKA_RECORDS, SOCKET_LINES
from tests.test_stream_replay import as_dict, lines_stream, socket_rows, ts, write_batch


def message(text: str, second: float, partition: int, offset: int) -> tuple:
    return None, text.encode(), "lines", partition, offset, ts(second), 0


@pytest.fixture
def messages(spark, tmp_dir, monkeypatch):
    """Stores batches of messages, each read by a micro-batch of its own."""
    stream = kafka.record_stream
    monkeypatch.setattr(kafka, "record_stream", lambda spark, path: stream(spark, path, max_files_per_trigger=1))

    def store(*batches: list[tuple]) -> str:
        for i, rows in enumerate(batches):
            write_batch(spark, table_path(tmp_dir, "kafka_records"), i, rows, KAFKA_RECORDS)
        return tmp_dir

    return store


def test_earlier_message_changes_running_total(spark, messages):
    folder = messages([message("x", 110, 0, 0)], [message("x", 106, 0, 1)])
    totals = as_dict(kafka.stream_kafka_ttl_word_counts(spark, folder), ["batch_start", "word"], "total")
    assert totals == {(ts(105), "x"): 1, (ts(110), "x"): 2}


def test_partition_behind_the_others_continues_a_run(spark, messages):
    folder = messages([message("x", 100, 0, 0), message("z", 130, 0, 1), message("z", 131, 0, 2)], [message("x", 105, 1, 0)])
    notices = [tuple(row) for row in kafka.stream_kafka_ttl_expiry_notices(spark, folder).collect()]
    assert notices == [("x", ts(105), 2)]


def test_partition_hours_behind_loses_nothing(spark, messages):
    folder = messages([message("z", 20_000, 0, 0)], [message("x", 100, 1, 0)], [message("x", 95, 1, 1), message("x", 80, 1, 2)])
    counts = as_dict(kafka.stream_kafka_sliding_word_counts(spark, folder), ["window_start", "word"], "cnt")
    # The message of second 80 is late for its own partition.
    assert counts == {(ts(19_995), "z"): 1, (ts(20_000), "z"): 1, (ts(90), "x"): 1, (ts(95), "x"): 2, (ts(100), "x"): 1}
    words = sorted((row.window_start, row.word) for row in kafka.stream_kafka_window_dedup(spark, folder).collect())
    assert words == [(ts(90), "x"), (ts(100), "x"), (ts(20_000), "z")]


def test_session_is_returned_once_and_can_join_two(spark, tmp_dir):
    lines = [("x", 110), ("x", 106), ("y", 100), ("y", 120), ("y", 110)]
    for i, rows in enumerate(socket_rows(lines)):
        write_batch(spark, f"{tmp_dir}/in", i, rows, SOCKET_LINES)
    found = sorted(tuple(row) for row in ss.word_sessions(lines_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/s").collect())
    assert found == [("x", ts(106), ts(120), 2), ("y", ts(100), ts(130), 3)]
