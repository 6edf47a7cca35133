"""Reports against the same results stated in SQL, and the trip forecast against what happened."""

import pytest

from tallyflow.plans import corpus, kafka, records, trips
from tallyflow.session import table_path
from tallyflow.sources.schemas import KAFKA_RECORDS
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_stream_replay import ts, write_batch


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (corpus.file_keywords, corpus.FILE_KEYWORDS_SQL),
    (kafka.kafka_latest_by_key, kafka.LATEST_BY_KEY_SQL),
])
def test_matches_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hourly_series(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    _, expected = duckdb_rows(folder, records.PM_HOURLY_SQL)
    for row, (hour, n, pm) in zip(records.pm_hourly_series(spark, folder).orderBy("hour_start").collect(), sorted(expected), strict=True):
        assert (row.hour_start, row.n_readings) == (hour, n) and row.pm == pytest.approx(pm)


def test_late_message_brings_no_deleted_key_back(spark, tmp_dir):
    def message(key, value, second, offset):
        return key, value, "lines", 0, offset, ts(second), 0

    batches = [[message(b"a", b"1", 10, 0), message(b"b", b"1", 10, 1)], [message(b"a", None, 30, 2), message(b"b", b"2", 5, 3)],
               [message(b"a", b"3", 20, 4), message(None, b"x", 40, 5), message(b"\xff", b"x", 40, 6)]]
    for i, rows in enumerate(batches):
        write_batch(spark, f"{tmp_dir}/in", i, rows, KAFKA_RECORDS)
        # Each run resumes from the offsets of the one before.
        latest = kafka.latest_by_key(kafka.record_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/run")
    assert [tuple(row) for row in latest.collect()] == [("b", "1", ts(10), "lines", 0, 1)]


def test_forecast_is_close_for_half_of_the_trips(spark, data_root):
    rows = trips.metered_trip_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len({row.trip_id for row in rows}) == len(rows) and all(0 < row.predicted_ms < float("inf") for row in rows)
    known = [row for row in rows if (row.actual_ms or 0) > 0]
    close = sum(abs(row.predicted_ms - row.actual_ms) <= row.actual_ms / 4 for row in known)
    assert close > 0.6 * len(known)


def test_forecast_without_earlier_trips(spark, data_root, tmp_dir):
    source = spark.read.parquet(table_path(f"{data_root}/sf0.001", "metered_trips"))
    source.where("pickup_datetime >= '2013-10'").write.parquet(table_path(tmp_dir, "metered_trips"))
    assert {row.predicted_ms for row in trips.metered_trip_forecast(spark, tmp_dir).collect()} == {None}
