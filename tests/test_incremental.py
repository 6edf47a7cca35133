import pytest

from tallyflow.plans import corpus, trips, zones
from tests.compare import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (corpus.word_count_incremental_merge, corpus.WORD_COUNT_SQL, False),
    (trips.stream_trip_cleansing, trips.CLEAN_TRIPS_SQL, False),
])
def test_matches_sql(spark, data_root, sf, job, sql, ordered):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql, ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_trips_zoned_equals_batch(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    got = sorted(tuple(r) for r in zones.stream_trips_zoned(spark, folder).collect())
    want = sorted(tuple(r) for r in zones.trips_zoned(spark, folder).collect())
    assert got == want
