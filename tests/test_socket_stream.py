import pytest

from tallyflow.plans import socket_stream as ss
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (ss.stream_batch_word_counts, ss.BATCH_WORD_COUNTS_SQL),
    (ss.stream_sliding_word_counts, ss.SLIDING_WORD_COUNTS_SQL),
    (ss.stream_running_word_counts, ss.RUNNING_WORD_COUNTS_SQL),
    (ss.stream_running_counts_complete, ss.RUNNING_COUNTS_COMPLETE_SQL),
    (ss.stream_ttl_word_counts, ss.TTL_WORD_COUNTS_SQL),
    (ss.stream_ttl_expiry_notices, ss.TTL_EXPIRY_NOTICES_SQL),
    (ss.stream_window_dedup, ss.WINDOW_DEDUP_SQL),
    (ss.stream_word_sessions, ss.WORD_SESSIONS_SQL),
    (ss.stream_socket_archive, ss.SOCKET_ARCHIVE_SQL),
])
def test_matches_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_approx_distinct_per_window(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(folder, f"SELECT (us // 10000000) * 10000000, count(DISTINCT word) FROM ({ss._EVENTS}) GROUP BY 1")
    exact = dict(rows)
    got = {round(r.window_start.timestamp() * 1e6): r.n_words_est
           for r in ss.stream_approx_distinct_words(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
