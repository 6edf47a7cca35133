import json
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from tallyflow.operators import trips as trip_ops, zones as zone_ops
from tallyflow.plans import trips, zones
from tests.brute_zones import load_zones, on_boundary, zone_of
from tests.compare import duckdb_rows


def _docs(folder):
    _, rows = duckdb_rows(folder, "SELECT file_name, geojson FROM zone_geojson")
    return rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_zones_load_and_rejected(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    ref, rejected = load_zones(_docs(folder))
    got = {r.zone_id: r for r in zones.zones_load(spark, folder).collect()}
    assert set(got) == set(ref)
    for zid, z in ref.items():
        r = got[zid]
        assert r.borough == z["borough"] and r.zone == z["zone"]
        assert [[[list(p) for p in ring] for ring in poly] for poly in r.polygons] == z["polygons"]
        pts = [p for poly in z["polygons"] for ring in poly for p in ring]
        assert (r.min_lon, r.max_lat) == (min(p[0] for p in pts), max(p[1] for p in pts))
    rej = sorted((r.file_name, r.feature_id, r.geometry_type, r.reason)
                 for r in zones.zones_rejected(spark, folder).collect())
    assert rej == sorted(rejected, key=lambda t: (t[0], t[1]))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tagging_matches_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    ref, _ = load_zones(_docs(folder))
    cols, clean = duckdb_rows(folder, trips.CLEAN_TRIPS_SQL)
    expected_zoned, expected_unzoned, free = Counter(), Counter(), 0
    for lic, pu, do, plon, plat, dlon, dlat in clean:
        if on_boundary(ref, plon, plat) or on_boundary(ref, dlon, dlat):
            free += 1
            continue
        a, b = zone_of(ref, plon, plat), zone_of(ref, dlon, dlat)
        if a is not None and b is not None:
            expected_zoned[(lic, ref[a]["borough"], ref[b]["borough"], pu, do, a, b)] += 1
        else:
            expected_unzoned[(lic, pu, do, a, b)] += 1
    got_zoned = Counter(tuple(r) for r in zones.trips_zoned(spark, folder).collect())
    got_unzoned = Counter(tuple(r) for r in zones.trips_unzoned(spark, folder).collect())
    assert sum(got_zoned.values()) + sum(got_unzoned.values()) == len(clean)
    assert free <= 0.01 * len(clean) + 5
    # Trips with a point exactly on a border may go either way; all others must match.
    assert expected_zoned - got_zoned == Counter()
    assert expected_unzoned - got_unzoned == Counter()
    pairs = Counter()
    for k, n in got_zoned.items():
        pairs[(k[1], k[2])] += n
    assert {(r.pickup_borough, r.drop_borough): r.n_trips
            for r in zones.borough_pair_counts(spark, folder).collect()} == dict(pairs)
    pickups = {r.zone_id: r.n_pickups for r in zones.zone_pickup_counts(spark, folder).collect()}
    assert set(pickups) == set(ref)
    assert sum(pickups.values()) == sum(n for k, n in got_zoned.items()) + sum(
        n for k, n in got_unzoned.items() if k[3] is not None)


def test_holes_borders_and_islands(spark):
    # Zone 1 'A': square (0,0)-(4,4) with a hole (1,1)-(2,2); zone 2 (no name):
    # two rectangles.  Zone 3 overlaps zone 2's island; lower id wins. Made-up shapes.
    sq = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    r1 = [[4, 0], [6, 0], [6, 4], [4, 4], [4, 0]]
    r2 = [[8, 0], [9, 0], [9, 1], [8, 1], [8, 0]]
    r3 = [[8.2, 0.2], [9.5, 0.2], [9.5, 0.8], [8.2, 0.8], [8.2, 0.2]]
    tri = [[10, 0], [14, 0], [10, 4], [10, 0]]
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 1, "properties": {"zone": "z1", "borough": "A"},
         "geometry": {"type": "Polygon", "coordinates": [sq, hole]}},
        {"type": "Feature", "id": 2, "properties": None,
         "geometry": {"type": "MultiPolygon", "coordinates": [[r1], [r2]]}},
        {"type": "Feature", "id": 3, "properties": {"borough": None},
         "geometry": {"type": "Polygon", "coordinates": [r3]}},
        {"type": "Feature", "id": 4, "properties": {"borough": "T"},
         "geometry": {"type": "Polygon", "coordinates": [tri]}},
        {"type": "Feature", "id": 5, "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
        {"type": "Feature", "id": 6, "properties": {}, "geometry": None},
    ]}
    docs = spark.createDataFrame([("a.geojson", json.dumps(fc))], "file_name string, geojson string")
    feats = zone_ops.features(docs)
    zt = zone_ops.zones(feats)
    assert {r.zone_id: r.borough for r in zt.collect()} == {
        1: "A", 2: "Unknown Borough", 3: "Unknown Borough", 4: "T"}
    assert sorted((r.feature_id, r.reason) for r in zone_ops.rejected_features(feats).collect()) == [
        (5, "unsupported_type"), (6, "null_geometry")]
    index = zone_ops.ZoneIndex(zt, cell_size=1.0)
    pts = [(3.0, 3.0, 1), (1.5, 1.5, None), (8.5, 0.5, 2), (9.2, 0.5, 3), (0.5, 8.5, None),
           (11.0, 1.0, 4), (13.0, 3.0, None), (float("nan"), 1.0, None), (None, 1.0, None),
           (1e300, 1.0, None)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y, _) in enumerate(pts)], "i int, x double, y double")
    got = {r.i: r.z for r in index.tag(df, "x", "y", "z").collect()}
    assert [got[i] for i in range(len(pts))] == [p[2] for p in pts]
    border = spark.createDataFrame([(0, 4.0, 2.0)], "i int, x double, y double")
    assert index.tag(border, "x", "y", "z").collect()[0].z in (1, 2)


def test_dropoffs_and_pickups_list_the_same_zones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pickups = {r.zone_id: r.borough for r in zones.zone_pickup_counts(spark, folder).collect()}
    dropoffs = zones.zone_dropoff_counts(spark, folder).collect()
    assert {r.zone_id: r.borough for r in dropoffs} == pickups
    tagged = zones._tagged(spark, folder)
    assert sum(r.n_dropoffs for r in dropoffs) == tagged.where("dropoff_zone_id is not null").count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fare_waits_match_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    ref, _ = load_zones(_docs(folder))
    _, clean = duckdb_rows(folder, trips.CLEAN_TRIPS_SQL)
    fares = {(lic, pu, do, x, y) for lic, pu, do, _, _, x, y in clean if lic and do >= pu}
    pickups = defaultdict(list)
    for lic, pu, *_ in fares:
        pickups[lic].append(pu)
    for times in pickups.values():
        times.sort()
    waits, free = defaultdict(list), 0
    for lic, _, do, x, y in fares:
        later = bisect_right(pickups[lic], do)
        if later < len(pickups[lic]) and (wait := pickups[lic][later] - do) <= 4 * 3_600_000:
            free += on_boundary(ref, x, y)
            if (zone := zone_of(ref, x, y)) is not None:
                waits[ref[zone]["borough"]].append(wait)
    got = {r.borough: (r.n_waits, r.mean_wait_ms) for r in zones.borough_fare_waits(spark, folder).collect()}
    assert set(got) == set(waits) and sum(map(len, waits.values())) > 20
    # Drop-offs exactly on a border may belong to either side.
    assert sum(abs(got[b][0] - len(waits[b])) for b in waits) <= 2 * free
    assert free or all(got[b][1] == pytest.approx(sum(waits[b]) / len(waits[b])) for b in waits)


def test_next_fare_across_blocks_and_ties(spark):
    hour = 3_600_000
    # Licence, pickup and drop-off in hours; one driver's fares, and rows that count for nothing.
    rows = [("a", 0, 3.5), ("a", 3.5, 3.9), ("a", 4.1, 5), ("a", 9, 9), ("a", 9, 9), ("a", 13.5, 14), ("a", 5.5, 5.2), ("", 5.1, 6)]
    clean = spark.createDataFrame([(lic, int(p * hour), int(d * hour), 0.0, 0.0, float(i), 0.0) for i, (lic, p, d) in enumerate(rows)],
                                  "license string, pickup_ts long, dropoff_ts long, pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double")
    got = sorted((r.dropoff_lon, round(r.wait_ms / hour, 3)) for r in trip_ops.fare_waits(clean).collect())
    assert got == [(0.0, 0.6), (1.0, 0.2), (2.0, 4.0)]


def test_city_wide_zone_does_not_crowd_small_cells(spark, tmp_dir):
    def box(i, x, y, size):
        ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
        return {"type": "Feature", "id": i, "properties": {"borough": f"b{i}"}, "geometry": {"type": "Polygon", "coordinates": [ring]}}

    features = [box(10 * i + j, i * 0.01, j * 0.01, 0.01) for i in range(10) for j in range(10)] + [box(500, -50, -50, 100)]
    docs = spark.createDataFrame([("a", json.dumps({"type": "FeatureCollection", "features": features}))], "file_name string, geojson string")
    index = zone_ops.ZoneIndex(zone_ops.zones(zone_ops.features(docs)), f"{tmp_dir}/cells")
    assert index.most_candidates <= 9 and len(index.grids) == 2
    points = spark.createDataFrame([(0.015, 0.025), (-20.0, 3.0), (60.0, 0.0)], "x double, y double")
    tagged = index.tag(points, "x", "y", "zone", "borough")
    assert [(r.zone, r.borough) for r in tagged.orderBy("x").collect()] == [(500, "b500"), (12, "b12"), (None, None)]


def test_tagging_decodes_no_zones(spark, data_root):
    plan = zones.trips_unzoned(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "from_json" not in plan and "geojson" not in plan
