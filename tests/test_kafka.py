import pytest

from tallyflow.plans import kafka
from tests.compare import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (kafka.kafka_message_ingest, kafka.MESSAGE_INGEST_SQL, False),
    (kafka.kafka_records_rejected, kafka.RECORDS_REJECTED_SQL, False),
    (kafka.kafka_late_records, kafka.LATE_RECORDS_SQL, False),
    (kafka.stream_kafka_batch_word_counts, kafka.BATCH_WORD_COUNTS_SQL, False),
    (kafka.stream_kafka_running_word_counts, kafka.RUNNING_WORD_COUNTS_SQL, False),
    (kafka.stream_kafka_top_words, kafka.TOP_WORDS_SQL, False),
    (kafka.stream_kafka_sliding_word_counts, kafka.SLIDING_WORD_COUNTS_SQL, False),
    (kafka.stream_kafka_window_dedup, kafka.WINDOW_DEDUP_SQL, False),
    (kafka.stream_kafka_ttl_word_counts, kafka.TTL_WORD_COUNTS_SQL, False),
    (kafka.stream_kafka_ttl_expiry_notices, kafka.TTL_EXPIRY_NOTICES_SQL, False),
])
def test_matches_sql(spark, data_root, sf, job, sql, ordered):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql, ordered)
