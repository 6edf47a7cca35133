"""Taxi-trip jobs: cleansing, quarantine, duplicates, licence and time statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tallyflow.operators import counts, forecast, heat_map, sketches, trips
from tallyflow.session import new_run_dir, table_path
from tallyflow.sinks.batches import BatchTable
from tallyflow.sinks.tables import write_table
from tallyflow.sources.schemas import RAW_TRIPS, TRIPS
from tallyflow.sources.tables import read_table
from tallyflow.streaming.runner import AVAILABLE_NOW, run_until_done, start
from tallyflow.streaming.sources import file_stream

TOP_K = 10

_DATETIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_millis(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_DATETIME_RE}') "
            f"THEN epoch_ms(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) END")


def _sql_double(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({t}, '{_DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END")


# Raw trips with typed columns and the first failing field as reason.
TYPED_TRIPS_SQL = f"""
SELECT *, CASE WHEN license IS NULL THEN 'hack_license'
               WHEN pickup_ts IS NULL THEN 'pickup_datetime'
               WHEN dropoff_ts IS NULL THEN 'dropoff_datetime'
               WHEN pickup_lon IS NULL THEN 'pickup_longitude'
               WHEN pickup_lat IS NULL THEN 'pickup_latitude'
               WHEN dropoff_lon IS NULL THEN 'dropoff_longitude'
               WHEN dropoff_lat IS NULL THEN 'dropoff_latitude' END AS reason
FROM (SELECT *, hack_license AS license,
             {_sql_millis('pickup_datetime')} AS pickup_ts,
             {_sql_millis('dropoff_datetime')} AS dropoff_ts,
             {_sql_double('pickup_longitude')} AS pickup_lon,
             {_sql_double('pickup_latitude')} AS pickup_lat,
             {_sql_double('dropoff_longitude')} AS dropoff_lon,
             {_sql_double('dropoff_latitude')} AS dropoff_lat
      FROM raw_trips)
"""

CLEAN_TRIPS_SQL = f"""
SELECT license, pickup_ts, dropoff_ts, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat
FROM ({TYPED_TRIPS_SQL}) WHERE reason IS NULL
"""

REJECTED_TRIPS_SQL = f"""
SELECT medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime,
       dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude, reason
FROM ({TYPED_TRIPS_SQL}) WHERE reason IS NOT NULL
"""

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_TRIPS_SQL})"

LICENSE_TRIP_STATS_SQL = f"""
SELECT license, count(*)::BIGINT AS n_trips, sum(dropoff_ts - pickup_ts)::BIGINT AS total_duration_ms,
       min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts
FROM ({CLEAN_TRIPS_SQL}) GROUP BY license
"""

TOP_LICENSES_SQL = f"""
SELECT license, n_trips, CAST(row_number() OVER (ORDER BY n_trips DESC, license) AS INTEGER) AS rank
FROM (SELECT license, count(*)::BIGINT AS n_trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY license)
ORDER BY n_trips DESC, license LIMIT {TOP_K}
"""

TRIPS_HOURLY_SQL = f"""
SELECT make_timestamp((pickup_ts - (pickup_ts % 3600000 + 3600000) % 3600000) * 1000) AS hour_start,
       count(*)::BIGINT AS n_trips
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""

GAP_BETWEEN_FARES_SQL = f"""
SELECT license, pickup_ts, dropoff_ts,
       pickup_ts - lag(dropoff_ts) OVER (PARTITION BY license ORDER BY pickup_ts, dropoff_ts) AS gap_ms
FROM (SELECT DISTINCT license, pickup_ts, dropoff_ts FROM ({CLEAN_TRIPS_SQL}) WHERE license <> '')
"""

# Already-zoned trip records ----------------------------------------------------------

_WHOLE_RE = "-?[0-9]+"


def _sql_long(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{_WHOLE_RE}') THEN TRY_CAST({t} AS BIGINT) END"


TYPED_ZONED_TRIPS_SQL = f"""
SELECT *, CASE WHEN license IS NULL THEN 'license'
               WHEN pickUpBorough IS NULL THEN 'pickUpBorough'
               WHEN dropBorough IS NULL THEN 'dropBorough'
               WHEN pickup_ts IS NULL THEN 'pickUpTs'
               WHEN dropoff_ts IS NULL THEN 'dropOffTs' END AS reason
FROM (SELECT *, {_sql_long('pickUpTs')} AS pickup_ts, {_sql_long('dropOffTs')} AS dropoff_ts
      FROM zoned_trips)
"""

ZONED_TRIPS_VALID_SQL = f"""
SELECT license, pickUpBorough AS pickup_borough, dropBorough AS drop_borough, pickup_ts, dropoff_ts
FROM ({TYPED_ZONED_TRIPS_SQL}) WHERE reason IS NULL
"""

ZONED_TRIPS_REJECTED_SQL = f"""
SELECT license, pickUpBorough, dropBorough, pickUpTs, dropOffTs, reason
FROM ({TYPED_ZONED_TRIPS_SQL}) WHERE reason IS NOT NULL
"""

BOROUGH_TRIP_DURATION_SQL = f"""
SELECT pickup_borough, count(*)::BIGINT AS n_trips,
       avg(dropoff_ts::DOUBLE - pickup_ts::DOUBLE) AS mean_duration_ms
FROM ({ZONED_TRIPS_VALID_SQL}) GROUP BY pickup_borough
"""

LICENSE_BOROUGH_COST_TIME_SQL = f"""
SELECT license, pickup_borough AS borough, sum(dropoff_ts - pickup_ts)::BIGINT AS cost_time_ms,
       count(*)::BIGINT AS n_trips, avg(dropoff_ts::DOUBLE - pickup_ts::DOUBLE) AS mean_cost_time_ms
FROM ({ZONED_TRIPS_VALID_SQL}) GROUP BY license, pickup_borough
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_trips")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed trips of the raw trip table (not written)."""
    return trips.clean_trips(_raw(spark, folder))


def trips_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse raw trips, quarantine rejected rows and write the clean trips as a table.

    Both outputs come from one typed projection that is written once, so the
    raw table is parsed a single time.
    """
    run = new_run_dir(spark, "trips_clean")
    typed = write_table(trips.typed_trips(_raw(spark, folder)), f"{run}/typed")
    typed.where(F.col("reason").isNotNull()).select(*trips.RAW_TRIP_COLUMNS, "reason") \
        .write.mode("overwrite").parquet(f"{run}/quarantine")
    return write_table(typed.where(F.col("reason").isNull()).select(*trips.TRIP_COLUMNS), f"{run}/clean")


def trips_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows failing cleansing, with the first failing field as reason."""
    return trips.rejected_trips(_raw(spark, folder))


def trips_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips without exact duplicates."""
    return trips.distinct_trips(clean(spark, folder))


def license_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, total duration and first and last pickup per licence."""
    return trips.license_stats(clean(spark, folder))


def top_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten licences with the most clean trips: license, n_trips, rank."""
    return counts.top_k(trips.license_counts(clean(spark, folder)), "license", TOP_K, cnt="n_trips")


def trips_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per UTC pickup hour."""
    return trips.hourly_counts(clean(spark, folder))


def pickup_heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and hot-spot score of each place and day of 2013."""
    return heat_map.hot_spots(clean(spark, folder))


def driver_gap_between_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip of a licence, the time since the licence's previous drop-off."""
    return trips.gaps_between_fares(clean(spark, folder))


def approx_trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of trip duration in seconds."""
    return sketches.approx_quantiles(trips.durations_seconds(clean(spark, folder)), "duration_s",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_distinct_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct licences among clean trips."""
    return sketches.approx_distinct(clean(spark, folder), "license", "n_licenses_est")


def zoned_trips_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed zoned trip records with a licence, both boroughs and integer times."""
    return trips.valid_zoned_trips(read_table(spark, folder, "zoned_trips"))


def zoned_trips_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Zoned trip records failing typing, written to a quarantine table."""
    rejected = trips.rejected_zoned_trips(read_table(spark, folder, "zoned_trips"))
    return write_table(rejected, new_run_dir(spark, "zoned_trips_rejected"))


def borough_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per pickup borough of the zoned trip records."""
    return trips.borough_durations(zoned_trips_validate(spark, folder))


def license_borough_cost_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time cost per licence and pickup borough of the zoned trip records."""
    return trips.license_borough_cost(zoned_trips_validate(spark, folder))


# Streaming cleansing ----------------------------------------------------------------


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files as a stream, every column read as text."""
    return file_stream(spark, path, RAW_TRIPS, max_files_per_trigger)


class TripCleansing:
    """Cleanse arriving raw trip files into a clean table and a quarantine.

    Each micro-batch is typed once, then split; both tables are written per
    batch id, so a retried batch overwrites its own rows.
    """

    def __init__(self, run_dir: str):
        self.run_dir = run_dir.rstrip("/")
        self.clean = BatchTable(f"{self.run_dir}/clean")
        self.quarantine = BatchTable(f"{self.run_dir}/quarantine")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        typed = trips.typed_trips(batch)
        self.quarantine.write(typed.where(F.col("reason").isNotNull()).select(*trips.RAW_TRIP_COLUMNS, "reason"),
                              batch_id)
        self.clean.write(typed.where(F.col("reason").isNull()).select(*trips.TRIP_COLUMNS), batch_id)

    def run(self, raw: DataFrame, trigger: dict | None = None) -> DataFrame:
        run_until_done(start(raw, self._handle, f"{self.run_dir}/checkpoint", "append", trigger or AVAILABLE_NOW))
        return self.clean_table(raw.sparkSession)

    def clean_table(self, spark: SparkSession) -> DataFrame:
        return self.clean.read(spark, TRIPS).drop("batch_id")

    def quarantine_table(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(list(RAW_TRIPS.fields) + [T.StructField("reason", T.StringType())])
        return self.quarantine.read(spark, schema).drop("batch_id")


def stream_trip_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips appended as raw trip files arrive; rejected rows go to a quarantine."""
    job = TripCleansing(new_run_dir(spark, "stream_trip_cleansing"))
    return job.run(trip_stream(spark, table_path(folder, "raw_trips")))


FORECAST_FROM_MS = 1_380_585_600_000  # 1 October 2013, UTC


def metered_trip_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Learn durations from earlier trips, save the model, and forecast every trip since October."""
    usable = forecast.timed_trips(read_table(spark, folder, "metered_trips"))
    model = forecast.learn_durations(usable.where(F.col("pickup_ts") < FORECAST_FROM_MS))
    if model is not None:
        model.write().save(f"{new_run_dir(spark, 'metered_trip_forecast')}/model")
    return forecast.forecast_durations(model, usable.where(F.col("pickup_ts") >= FORECAST_FROM_MS))
