"""GeoJSON zones and zone tagging of points.

Zones are decoded once into a small table (one row per zone with its
polygons and bounding box).  Tagging a point uses a grid index: every zone
is listed under the grid cells its bounding box touches, a point looks up its
own cell with an equi-join, and the exact polygon test runs only on that
cell's candidates.  Candidates are kept as one array per cell, and the lowest
id among those that contain the point wins, so no aggregation (and no shuffle
of the trip side) is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.geometry import polygons_contain
from tallyflow.sinks.tables import write_table
from tallyflow.sources.schemas import GEOJSON_COLLECTION

UNKNOWN_BOROUGH = "Unknown Borough"
ZONE_TYPES = ("Polygon", "MultiPolygon")
# Broadcast the cell index only below this estimated size.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# A zone is listed in a grid where it spans at most so many cells, and one more, each way.
MOST_CELLS_ACROSS = 8


def features(docs: DataFrame, doc: str = "geojson") -> DataFrame:
    """One row per feature of every FeatureCollection document.

    Columns: file_name, feature_id, properties, geometry_type, coordinates
    (raw JSON text), has_geometry.
    """
    fc = docs.select("file_name", F.from_json(F.col(doc), GEOJSON_COLLECTION).alias("fc"))
    f = fc.select("file_name", F.explode("fc.features").alias("f"))
    return f.select(
        "file_name",
        F.col("f.id").alias("feature_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
        F.col("f.geometry").isNotNull().alias("has_geometry"),
    )


def rejected_features(feats: DataFrame) -> DataFrame:
    """Features that cannot be zones: null geometry or a type other than (Multi)Polygon."""
    reason = (F.when(~F.col("has_geometry"), F.lit("null_geometry"))
              .when(~F.coalesce(F.col("geometry_type").isin(*ZONE_TYPES), F.lit(False)),
                    F.lit("unsupported_type")))
    return (feats.select("file_name", "feature_id", "geometry_type", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _decode_polygons(geometry_type: Column, coordinates: Column) -> Column:
    return (F.when(geometry_type == "Polygon",
                   F.array(F.from_json(coordinates, "array<array<array<double>>>")))
            .when(geometry_type == "MultiPolygon",
                  F.from_json(coordinates, "array<array<array<array<double>>>>")))


def zones(feats: DataFrame) -> DataFrame:
    """One row per zone id: zone_id, borough, zone, geometry_type, polygons and bounding box."""
    z = feats.where(F.col("has_geometry") & F.col("geometry_type").isin(*ZONE_TYPES)).select(
        "file_name",
        F.col("feature_id").alias("zone_id"),
        F.coalesce(F.try_element_at("properties", F.lit("borough")), F.lit(UNKNOWN_BOROUGH)).alias("borough"),
        F.try_element_at("properties", F.lit("zone")).alias("zone"),
        "geometry_type",
        _decode_polygons(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    )
    # A feature repeated across files counts once: keep the copy from the first file name.
    cols = ["borough", "zone", "geometry_type", "polygons"]
    z = (z.groupBy("zone_id")
         .agg(F.min_by(F.struct(*cols), F.col("file_name")).alias("z"))
         .select("zone_id", *[F.col(f"z.{c}").alias(c) for c in cols]))
    points = F.flatten(F.flatten(F.col("polygons")))
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    return z.select(
        "zone_id", "borough", "zone", "geometry_type", "polygons",
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
    )


class ZoneIndex:
    """Grid index over a zone table, ready to tag points.

    Zones lie in grids of different cell sizes, by their own size: each is listed under a bounded
    number of cells, and a zone that spans the city does not crowd the cells of small ones.  A point
    looks up its cell in every grid in use.  With ``folder``, the index is stored there once, so no
    later plan decodes zones or builds it again.  It is broadcast only if its measured size allows;
    otherwise points are shuffled to their cells, and Spark splits busy ones.
    """

    def __init__(self, zone_table: DataFrame, folder: str | None = None, cell_size: float | None = None):
        self.zones = zone_table
        z = zone_table.where(F.col("polygons").isNotNull() & F.col("min_lon").isNotNull())
        extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
        self.bounds = z.agg(F.percentile_approx(extent, 0.5).alias("typical"), F.min("min_lon").alias("west"),
                            F.max("max_lon").alias("east"), F.min("min_lat").alias("south"), F.max("max_lat").alias("north")).first()
        # Half the typical zone size: a cell overlaps few zones, a zone spans few cells.
        self.cell_size = float(cell_size or max((self.bounds["typical"] or 1.0) / 2, 1e-9))
        grid = F.greatest(F.lit(0), F.ceil(F.log2(extent / (self.cell_size * MOST_CELLS_ACROSS)))).cast("int")
        z = z.withColumn("grid", F.when(extent > 0, grid).otherwise(0))
        cx = F.sequence(self._cell(F.col("min_lon"), F.col("grid")), self._cell(F.col("max_lon"), F.col("grid")))
        cy = F.sequence(self._cell(F.col("min_lat"), F.col("grid")), self._cell(F.col("max_lat"), F.col("grid")))
        cand = F.struct("zone_id", "borough", "min_lon", "min_lat", "max_lon", "max_lat", "polygons")
        cells = (z.select("grid", F.explode(cx).alias("_cx"), cy.alias("cy"), cand.alias("zone"))
                 .select("grid", "_cx", F.explode("cy").alias("_cy"), "zone")
                 .groupBy("grid", "_cx", "_cy").agg(F.collect_list("zone").alias("_cands")))
        if folder:
            cells = write_table(cells, folder)
        points = F.aggregate("_cands", F.lit(0), lambda acc, c: acc + F.size(F.flatten(F.flatten(c["polygons"]))))
        # Every grid doubles the cell size, so there are few.
        sizes = cells.groupBy("grid").agg(F.count(F.lit(1)).alias("rows"), F.sum(points).alias("points"),
                                          F.max(F.size("_cands")).alias("candidates")).orderBy("grid").collect()
        self.most_candidates = max((size["candidates"] for size in sizes), default=0)
        self.index_bytes = sum(64 * size["rows"] + 40 * size["points"] for size in sizes)
        self.broadcastable = self.index_bytes <= MAX_BROADCAST_BYTES
        self.grids = {size["grid"]: cells.where(F.col("grid") == size["grid"]).drop("grid") for size in sizes}

    def _cell(self, v: Column, grid: Column) -> Column:
        return F.floor(v / (self.cell_size * F.pow(F.lit(2.0), grid))).cast("bigint")

    def tag(self, df: DataFrame, lon: str, lat: str, zone_id: str, borough: str | None = None) -> DataFrame:
        """Add the id (and borough) of the lowest-id zone containing (lon, lat), or null."""
        x, y, b, hits = F.col(lon), F.col(lat), self.bounds, []
        # Points outside the bounds of all zones, and those that are no numbers, have no cell.
        usable = x.between(F.lit(b["west"]), F.lit(b["east"])) & y.between(F.lit(b["south"]), F.lit(b["north"]))
        for grid, cells in self.grids.items():
            df = (df.withColumn("_cx", F.when(usable, self._cell(x, F.lit(grid))))
                  .withColumn("_cy", F.when(usable, self._cell(y, F.lit(grid)))))
            df = df.join(F.broadcast(cells) if self.broadcastable else cells, ["_cx", "_cy"], "left")
            # Cheap bounding-box test first; the ray cast runs only on zones whose box holds the point.
            boxed = F.filter("_cands", lambda c: (x >= c["min_lon"]) & (x <= c["max_lon"])
                             & (y >= c["min_lat"]) & (y <= c["max_lat"]))
            inside = F.filter(boxed, lambda c: polygons_contain(c["polygons"], x, y))
            found = F.array_min(F.transform(inside, lambda c: F.struct(c["zone_id"].alias("zone_id"), c["borough"].alias("borough"))))
            df = df.withColumn(f"_hit{grid}", found).drop("_cx", "_cy", "_cands")
            hits.append(f"_hit{grid}")
        if not hits:
            hit = F.lit(None).cast("struct<zone_id: int, borough: string>")
        else:
            hit = F.least(*hits) if len(hits) > 1 else F.col(hits[0])
        # Generated, so that a filter on the zone is not pushed below, where it would search the polygons again.
        out = df.withColumn("_hit", F.explode(F.array(hit))).withColumn(zone_id, F.col("_hit.zone_id"))
        if borough:
            out = out.withColumn(borough, F.col("_hit.borough"))
        return out.drop("_hit", *hits)


def tag_trips(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Clean trips with pickup and drop-off zone ids and boroughs (null when in no zone)."""
    t = index.tag(trips, "pickup_lon", "pickup_lat", "pickup_zone_id", "pickup_borough")
    return index.tag(t, "dropoff_lon", "dropoff_lat", "dropoff_zone_id", "drop_borough")


ZONED_COLUMNS = ["license", "pickup_borough", "drop_borough", "pickup_ts", "dropoff_ts",
                 "pickup_zone_id", "dropoff_zone_id"]
UNZONED_COLUMNS = ["license", "pickup_ts", "dropoff_ts", "pickup_zone_id", "dropoff_zone_id"]


def zoned(tagged: DataFrame) -> DataFrame:
    """Tagged trips whose both points are in a zone."""
    both = F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull()
    return tagged.where(both).select(*ZONED_COLUMNS)


def unzoned(tagged: DataFrame) -> DataFrame:
    """Tagged trips with at least one point in no zone."""
    either = F.col("pickup_zone_id").isNull() | F.col("dropoff_zone_id").isNull()
    return tagged.where(either).select(*UNZONED_COLUMNS)


def borough_waits(waits: DataFrame, index: ZoneIndex) -> DataFrame:
    """Waits per borough in which they begin: ``borough``, ``n_waits``, ``mean_wait_ms``."""
    return (index.tag(waits, "dropoff_lon", "dropoff_lat", "zone_id", "borough").where(F.col("zone_id").isNotNull())
            .groupBy("borough").agg(F.count(F.lit(1)).alias("n_waits"), F.avg("wait_ms").alias("mean_wait_ms")))


def borough_pairs(zoned_trips: DataFrame) -> DataFrame:
    """Zoned trips per (pickup borough, drop-off borough)."""
    return zoned_trips.groupBy("pickup_borough", "drop_borough").agg(F.count(F.lit(1)).alias("n_trips"))


def zone_pickups(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Clean trips picked up in each zone, zero for zones without pickups.

    Pickups are counted per zone id before the join, so the join sees one row
    per zone.
    """
    return _trips_per_zone(trips, index, "pickup", "n_pickups")


def zone_dropoffs(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Clean trips dropped off in each zone, zero for zones without drop-offs."""
    return _trips_per_zone(trips, index, "dropoff", "n_dropoffs")


def _trips_per_zone(trips: DataFrame, index: ZoneIndex, end: str, name: str) -> DataFrame:
    lon, lat = f"{end}_lon", f"{end}_lat"
    counts = (index.tag(trips.select(lon, lat), lon, lat, "zone_id").where(F.col("zone_id").isNotNull())
              .groupBy("zone_id").agg(F.count(F.lit(1)).alias(name)))
    return (index.zones.select("zone_id", "borough").join(counts, "zone_id", "left")
            .select("zone_id", "borough", F.coalesce(name, F.lit(0)).cast("bigint").alias(name)))
