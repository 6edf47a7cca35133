import pytest

from tallyflow.plans import trips
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (trips.trips_clean, trips.CLEAN_TRIPS_SQL, False),
    (trips.trips_rejected, trips.REJECTED_TRIPS_SQL, False),
    (trips.trips_dedup, trips.DISTINCT_TRIPS_SQL, False),
    (trips.license_trip_stats, trips.LICENSE_TRIP_STATS_SQL, False),
    (trips.top_licenses, trips.TOP_LICENSES_SQL, True),
    (trips.trips_hourly_counts, trips.TRIPS_HOURLY_SQL, False),
    (trips.driver_gap_between_fares, trips.GAP_BETWEEN_FARES_SQL, False),
    (trips.zoned_trips_validate, trips.ZONED_TRIPS_VALID_SQL, False),
    (trips.zoned_trips_rejected, trips.ZONED_TRIPS_REJECTED_SQL, False),
    (trips.borough_trip_duration, trips.BOROUGH_TRIP_DURATION_SQL, False),
    (trips.license_borough_cost_time, trips.LICENSE_BOROUGH_COST_TIME_SQL, False),
])
def test_matches_sql(spark, data_root, sf, job, sql, ordered):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql, ordered)


def test_clean_plus_rejected_is_input(spark, data_root):
    folder = f"{data_root}/odd"
    total = spark.read.parquet(f"{folder}/raw_trips.parquet").count()
    assert trips.trips_clean(spark, folder).count() + trips.trips_rejected(spark, folder).count() == total


def test_cleansing_cases(spark, tmp_dir):
    # One valid made-up row, then one change at a time.
    base = dict(medallion="M", hack_license="L", vendor_id="V", rate_code="1", store_and_fwd_flag="",
                pickup_datetime="2013-03-15 10:00:00", dropoff_datetime="2013-03-15 10:10:00",
                passenger_count="1", trip_time_in_secs="600", trip_distance="1.0",
                pickup_longitude="-73.9", pickup_latitude="40.7", dropoff_longitude="-73.8",
                dropoff_latitude="40.6")
    changes = [
        ({}, None),
        ({"pickup_datetime": "2013-02-30 10:00:00"}, "pickup_datetime"),
        ({"pickup_datetime": "bad"}, "pickup_datetime"),
        ({"pickup_datetime": "2013-03-15 10:00:00\n"}, "pickup_datetime"),
        ({"pickup_latitude": "40.7\n"}, "pickup_latitude"),
        ({"pickup_datetime": "2013-3-5 7:04:00"}, "pickup_datetime"),
        ({"pickup_datetime": "2013-04-01T08:00:00"}, "pickup_datetime"),
        ({"dropoff_datetime": "2013-05-06 11:12:13 EST"}, "dropoff_datetime"),
        ({"dropoff_datetime": "2013-05-06 24:00:00"}, "dropoff_datetime"),
        ({"hack_license": None}, "hack_license"),
        ({"pickup_longitude": ""}, "pickup_longitude"),
        ({"pickup_latitude": "x"}, "pickup_latitude"),
        ({"dropoff_latitude": None}, "dropoff_latitude"),
        ({"hack_license": ""}, None),
        ({"pickup_longitude": "0"}, None),
        ({"pickup_longitude": "NaN"}, None),
        ({"dropoff_longitude": "-73.8 "}, None),
        ({"dropoff_datetime": "2013-03-15 09:00:00"}, None),
    ]
    from tallyflow.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIPS
    from tallyflow.operators.trips import typed_trips
    rows = [tuple({**base, **c}[k] for k in RAW_TRIP_COLUMNS) for c, _ in changes]
    got = typed_trips(spark.createDataFrame(rows, RAW_TRIPS)).collect()
    assert [r.reason for r in got] == [want for _, want in changes]
    assert got[0].pickup_ts == 1363341600000


def test_duration_quantiles_and_distinct(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(folder, f"SELECT (dropoff_ts - pickup_ts) / 1000.0 FROM ({trips.CLEAN_TRIPS_SQL}) ORDER BY 1")
    vals = [r[0] for r in rows]
    n = len(vals)
    got = trips.approx_trip_duration_quantiles(spark, folder).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert v in vals
        lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    _, (exact,) = duckdb_rows(folder, f"SELECT count(DISTINCT license) FROM ({trips.CLEAN_TRIPS_SQL})")
    est = trips.approx_distinct_licenses(spark, folder).first()[0]
    assert abs(est - exact[0]) <= 0.05 * exact[0]
