"""Zone jobs: GeoJSON decoding, rejected features and zone tagging of clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import duration_model, trips, zones
from tallyflow.session import new_run_dir, table_path
from tallyflow.sinks.tables import write_table
from pyspark.sql import types as T

from tallyflow.sinks.batches import BatchTable
from tallyflow.sources.schemas import BOROUGH_TRIPS, RAW_TRIPS
from tallyflow.sources.tables import read_table
from tallyflow.streaming.runner import AVAILABLE_NOW, run_until_done, start
from tallyflow.streaming.sources import file_stream


def zone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded zones of the GeoJSON documents (not written)."""
    return zones.zones(zones.features(read_table(spark, folder, "zone_geojson")))


def zone_index(spark: SparkSession, folder: str) -> zones.ZoneIndex:
    """Zones and their grid index, decoded and stored once per job."""
    run = new_run_dir(spark, "zone_index")
    return zones.ZoneIndex(write_table(zone_table(spark, folder), f"{run}/zones"), f"{run}/cells")


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    clean = trips.clean_trips(read_table(spark, folder, "raw_trips"))
    return zones.tag_trips(clean, zone_index(spark, folder))


def zones_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone with borough, name, polygons and bounding box.

    Features that are not zones are written to a quarantine table alongside.
    """
    feats = zones.features(read_table(spark, folder, "zone_geojson"))
    run = new_run_dir(spark, "zones_load")
    zones.rejected_features(feats).write.mode("overwrite").parquet(f"{run}/rejected")
    return write_table(zones.zones(feats), f"{run}/zones")


def zones_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Features with a null or unsupported geometry, with the reason."""
    return zones.rejected_features(zones.features(read_table(spark, folder, "zone_geojson")))


def trips_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips whose both points are in a zone, written as a table."""
    return write_table(zones.zoned(_tagged(spark, folder)), new_run_dir(spark, "trips_zoned"))


def trips_unzoned(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with a point in no zone."""
    return zones.unzoned(_tagged(spark, folder))


def borough_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zoned trips per pickup and drop-off borough."""
    return zones.borough_pairs(zones.zoned(_tagged(spark, folder)))


def borough_fare_waits(spark: SparkSession, folder: str) -> DataFrame:
    """How long drivers wait for their next fare, by borough of the last drop-off.

    Raw trips that fail cleansing go to a quarantine table; the report is written as a table.
    """
    run = new_run_dir(spark, "borough_fare_waits")
    raw = read_table(spark, folder, "raw_trips")
    write_table(trips.rejected_trips(raw), f"{run}/quarantine")
    waits = trips.fare_waits(trips.clean_trips(raw))
    return write_table(zones.borough_waits(waits, zone_index(spark, folder)), f"{run}/report")


def zone_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips picked up in each zone, including zones with none."""
    clean = trips.clean_trips(read_table(spark, folder, "raw_trips"))
    return zones.zone_pickups(clean, zone_index(spark, folder))


def zone_dropoff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips dropped off in each zone, including zones with none."""
    clean = trips.clean_trips(read_table(spark, folder, "raw_trips"))
    return zones.zone_dropoffs(clean, zone_index(spark, folder))


def zone_trips_stream(raw: DataFrame, index: zones.ZoneIndex, run_dir: str,
                      trigger: dict | None = None) -> DataFrame:
    """Tag arriving raw trips with zones and write the zoned ones once per micro-batch.

    The zone index is a static table joined to every micro-batch; it is
    broadcast when its measured size allows, so trip rows are never shuffled.
    Each batch is written to its own folder keyed by batch id, so a retried
    batch replaces its rows.
    """
    out = BatchTable(f"{run_dir.rstrip('/')}/zoned")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(zones.zoned(zones.tag_trips(trips.clean_trips(batch), index)), batch_id)

    run_until_done(start(raw, handle, f"{run_dir.rstrip('/')}/checkpoint", "append", trigger or AVAILABLE_NOW))
    schema = T.StructType([f for f in BOROUGH_TRIPS.fields]
                          + [T.StructField("pickup_zone_id", T.IntegerType()),
                             T.StructField("dropoff_zone_id", T.IntegerType())])
    return out.read(raw.sparkSession, schema).select(*zones.ZONED_COLUMNS)


def stream_trips_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """Zoned trips appended as raw trip files arrive."""
    raw = file_stream(spark, table_path(folder, "raw_trips"), RAW_TRIPS)
    return zone_trips_stream(raw, zone_index(spark, folder), new_run_dir(spark, "stream_trips_zoned"))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a duration model on zoned clean trips; return held-out metrics.

    The model is saved in the run folder for later scoring.
    """
    run = new_run_dir(spark, "trip_duration_model")
    zoned = write_table(zones.zoned(_tagged(spark, folder)), f"{run}/zoned")
    rows = duration_model.feature_rows(zoned)
    train, test = rows.randomSplit([0.8, 0.2], seed=42)
    model = duration_model.fit(train)
    model.write().overwrite().save(f"{run}/model")
    return duration_model.evaluate(model, train, test)
