"""Explicit schemas of every input and record type.

Readers always pass a schema, so nothing is inferred from data and a missing
column is one analysis error rather than silently wrong rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs
ACCESS_LINES = _struct(("line_id", L), ("line", S))
CORPUS_LINES = _struct(("line_id", L), ("file_name", S), ("line_no", I), ("line", S))
TEXT_LINES = _struct(("value", S))
SOCKET_LINES = _struct(("seq", L), ("value", S), ("timestamp", TS))
KAFKA_RECORDS = _struct(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS), ("timestampType", I),
)
RAW_TRIP_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude",
]
RAW_TRIPS = _struct(*[(c, S) for c in RAW_TRIP_COLUMNS])
ZONE_GEOJSON = _struct(("file_name", S), ("geojson", S))
ZONED_TRIP_COLUMNS = ["license", "pickUpBorough", "dropBorough", "pickUpTs", "dropOffTs"]
ZONED_TRIPS = _struct(*[(c, S) for c in ZONED_TRIP_COLUMNS])

# Records
STUDENTS = _struct(("name", S), ("age", I), ("gpa", D))
PERSONS = _struct(("name", S), ("age", I))
PEOPLE = _struct(("id", L), ("name", S), ("city_id", L))
CITIES = _struct(("id", L), ("name", S))
PRODUCTS = _struct(("name", S), ("category", S), ("price", I))
PM_READINGS = _struct(
    ("id", L), ("year", I), ("month", I), ("day", I), ("hour", I), ("season", I), ("pm", D)
)

METERED_TRIPS = _struct(
    ("trip_id", L), ("hack_license", S), ("pickup_datetime", S), ("dropoff_datetime", S), ("pickup_longitude", S),
    ("pickup_latitude", S), ("dropoff_longitude", S), ("dropoff_latitude", S),
)

# Typed trip records
TRIPS = _struct(
    ("license", S), ("pickup_ts", L), ("dropoff_ts", L), ("pickup_lon", D), ("pickup_lat", D),
    ("dropoff_lon", D), ("dropoff_lat", D),
)
BOROUGH_TRIPS = _struct(
    ("license", S), ("pickup_borough", S), ("drop_borough", S), ("pickup_ts", L), ("dropoff_ts", L)
)

# GeoJSON read schema: geometry coordinates stay raw JSON text until the type is known.
GEOJSON_FEATURE = T.StructType([
    T.StructField("type", S),
    T.StructField("id", I),
    T.StructField("properties", T.MapType(S, S)),
    T.StructField("geometry", T.StructType([
        T.StructField("type", S),
        T.StructField("coordinates", S),
    ])),
])
GEOJSON_COLLECTION = T.StructType([
    T.StructField("type", S),
    T.StructField("features", T.ArrayType(GEOJSON_FEATURE)),
])

TABLES: dict[str, T.StructType] = {
    "access_lines": ACCESS_LINES,
    "corpus_lines": CORPUS_LINES,
    "socket_lines": SOCKET_LINES,
    "kafka_records": KAFKA_RECORDS,
    "raw_trips": RAW_TRIPS,
    "zone_geojson": ZONE_GEOJSON,
    "zoned_trips": ZONED_TRIPS,
    "metered_trips": METERED_TRIPS,
    "students": STUDENTS,
    "people": PEOPLE,
    "cities": CITIES,
    "products": PRODUCTS,
    "pm_readings": PM_READINGS,
}
