"""Trip jobs against a step-by-step Python rebuild, plus the producer's round trip."""

import json
import math
from datetime import datetime

import pandas as pd
import pytest


from roadlake.catalog import standard_feeds
from roadlake.operators import tracks as tr
from roadlake.plans import tracks
from tests import brute
from tests.compare import assert_keyed_equal, assert_multiset_equal, frame_rows, spark_rows


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ref(base):
    t = brute.tracks(base)
    t["latitude"] = t["lat_e6"].map(lambda v: None if v is None or pd.isna(v) else v / 1e6)
    t["longitude"] = t["lon_e6"].map(lambda v: None if v is None or pd.isna(v) else v / 1e6)
    return t


def test_event_times_and_positions(spark, base, ref):
    got = spark_rows(tracks.track_event_times(spark, base))
    assert_keyed_equal(got, frame_rows(ref, ["step_id", "trip_id", "seq", "event_ts"]), "step_id")
    got = spark_rows(tracks.track_positions(spark, base))
    assert_keyed_equal(got, frame_rows(ref, ["step_id", "trip_id", "seq", "lat_e6", "lon_e6", "latitude", "longitude"]), "step_id")


def test_until_arrival(spark, base, ref):
    got = spark_rows(tracks.track_until_arrival(spark, base))
    kept = ref[ref.kept]
    assert_keyed_equal(got, frame_rows(kept, ["step_id", "trip_id", "seq", "event_ts", "latitude", "longitude"]), "step_id")


def test_trip_summary(spark, base, ref):
    got = spark_rows(tracks.trip_summary(spark, base))
    trips = brute.read(base, "trips")
    steps = brute.read(base, "trip_steps")
    exp = []
    for t in trips.itertuples():
        g = ref[ref.trip_id == t.trip_id]
        k = g[g.kept].sort_values(["seq", "step_id"])
        ts = [x for x in k["event_ts"] if x is not None and not pd.isna(x)]
        last = k.iloc[-1] if len(k) else None
        last_ts = max(ts) if ts else None
        exp.append({
            "trip_id": t.trip_id, "device_id": t.device_id, "steps_total": int((steps.trip_id == t.trip_id).sum()),
            "steps_kept": len(k), "arrived": bool(g["arrived"].any()) if len(g) else False,
            "first_ts": min(ts) if ts else None, "last_ts": last_ts,
            "end_lat": None if last is None else last["latitude"], "end_lon": None if last is None else last["longitude"],
            "duration_s": None if last_ts is None else math.floor((last_ts - brute.naive_utc(t.start_ts)).total_seconds()),
        })
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), "trip_id")


def test_trip_distance(spark, base, ref):
    got = spark_rows(tracks.trip_distance(spark, base))
    trips = brute.read(base, "trips")
    exp = []
    for t in trips.itertuples():
        k = ref[(ref.trip_id == t.trip_id) & ref.kept].sort_values(["seq", "step_id"])
        pts = [(t.origin_lat_e6 / 1e6, t.origin_lon_e6 / 1e6)]
        pts += [(r["latitude"], r["longitude"]) for r in k.to_dict("records") if r["latitude"] is not None and not pd.isna(r["latitude"]) and r["longitude"] is not None and not pd.isna(r["longitude"])]
        dist = sum(brute.haversine(a[0], a[1], b[0], b[1], 6371.0088) for a, b in zip(pts, pts[1:]))
        ts = [x for x in k["event_ts"] if x is not None and not pd.isna(x)]
        hours = None if not ts else (max(ts) - brute.naive_utc(t.start_ts)).total_seconds() / 3600
        exp.append({"trip_id": t.trip_id, "distance_km": dist, "avg_speed_kmh": dist / hours if hours else None})
    assert_keyed_equal(got, exp, "trip_id", tol=1e-7)


def test_nearest_camera(spark, base, ref):
    got = spark_rows(tracks.nearest_camera(spark, base))
    cams = brute.read(base, "cameras")
    cams = cams[cams.active].sort_values("camera_id")
    exp = []
    for r in ref[ref.kept].to_dict("records"):
        if r["latitude"] is None or pd.isna(r["latitude"]) or r["longitude"] is None or pd.isna(r["longitude"]):
            exp.append({"step_id": r["step_id"], "camera_id": None, "distance_m": None})
            continue
        best = min(((brute.haversine(r["latitude"], r["longitude"], c.latitude, c.longitude, 6371008.8), c.camera_id) for c in cams.itertuples()))
        exp.append({"step_id": r["step_id"], "camera_id": best[1], "distance_m": best[0]})
    assert_keyed_equal(got, exp, "step_id", tol=1e-7)


def test_track_grid_density(spark, base, ref):
    got = spark_rows(tracks.track_grid_density(spark, base))
    k = ref[ref.kept & ref.lat_e6.notna() & ref.lon_e6.notna() & ref.event_ts.notna()]
    groups = {}
    for r in k.to_dict("records"):
        key = (int(r["lat_e6"]) // 10000, int(r["lon_e6"]) // 10000, r["event_ts"].replace(minute=0, second=0, microsecond=0))
        n, devs = groups.get(key, (0, set()))
        devs.add(r["device_id"])
        groups[key] = (n + 1, devs)
    exp = [{"cell_lat": a, "cell_lon": b, "hour": h, "steps": n, "devices": len(d)} for (a, b, h), (n, d) in groups.items()]
    assert_keyed_equal(got, exp, ["cell_lat", "cell_lon", "hour"])


def test_split_observations_five_records_per_kept_step(spark, base, ref):
    got = tracks.split_observations_query(spark, base)
    rows = spark_rows(got)
    kept = ref[ref.kept]
    assert len(rows) == 5 * len(kept)
    assert len({r["id"] for r in rows}) == len(rows)
    assert {r["feed"] for r in rows} == {"vehicle", "gps", "traffic", "weather", "emergency"}
    gps = [r for r in rows if r["feed"] == "gps"]
    assert all(r["location"] is None and r["vehicleType"] is not None for r in gps)


def test_encode_messages_round_trip(spark, base):
    feeds = standard_feeds()
    recs = spark_rows(tracks.split_observations_query(spark, base))
    msgs = spark_rows(tracks.encode_messages(spark, base))
    by_key = {m["key"]: m for m in msgs}
    assert len(by_key) == len(recs)
    for r in recs:
        m = by_key[r["id"].encode()]
        topic = r["feed"] + "_data"
        assert m["topic"] == topic
        obj = json.loads(m["value"])
        assert list(obj) == list(feeds[topic].columns)
        for c in feeds[topic].columns:
            v = obj[c]
            if c == "timestamp":
                v = None if v is None else datetime.fromisoformat(v)
            assert v == r[c] or (isinstance(v, list) and r[c] is not None and list(r[c]) == v), (c, v, r[c])


def test_publish_reads_back_every_message(spark, base):
    got = spark_rows(tracks.publish_to_topics(spark, base))
    exp = spark_rows(tracks.encode_messages(spark, base))
    assert_multiset_equal(got, exp)


def test_edge_cases_from_small_rows(spark):
    # made-up trips and steps for the test
    trips = spark.createDataFrame(
        [(1, "d1", datetime(2024, 1, 1, 10, 0, 0), 0, 0, 5, 5), (2, "d2", datetime(2024, 1, 1, 10, 0), 0, 0, 100, 100),
         (3, "d3", datetime(2024, 1, 1, 10, 0), 7, 7, 5, 5), (4, "d4", datetime(2024, 1, 1, 10, 0), 0, 0, 0, 0)],
        "trip_id long, device_id string, start_ts timestamp, origin_lat_e6 long, origin_lon_e6 long, dest_lat_e6 long, dest_lon_e6 long",
    )
    steps = spark.createDataFrame(
        [
            (11, 1, 1, 30, 1, 1), (12, 1, 2, 45, 5, 3), (13, 1, 3, 10, -1, 1), (14, 1, 4, 10, -3, -3),
            (21, 2, 1, 30, 1, 2), (22, 2, 2, 30, 3, 4), (23, 2, 2, None, None, None),
            (31, 3, 1, 5, 0, 0),
            (41, 4, 1, None, None, None), (42, 4, 2, 20, 0, 0),
            (91, 9, 1, 5, 1, 1),
        ],
        "step_id long, trip_id long, seq int, gap_s int, dlat_e6 int, dlon_e6 int",
    )
    rows = {r["step_id"]: r for r in tr.mark_arrival(tr.rebuild_tracks(steps, trips)).collect()}
    assert 91 not in rows
    assert rows[11]["event_ts"] == datetime(2024, 1, 1, 10, 0, 30)
    assert rows[12]["event_ts"] == datetime(2024, 1, 1, 10, 1, 15)
    assert (rows[21]["lat_e6"], rows[21]["lon_e6"]) == (1, 2) and (rows[22]["lat_e6"], rows[22]["lon_e6"]) == (4, 6)
    assert [s for s in (11, 12, 13, 14) if rows[s]["kept"]] == [11, 12]
    assert all(rows[s]["kept"] for s in (21, 22, 23)) and rows[23]["lat_e6"] == 4
    assert not rows[31]["kept"]
    assert rows[41]["kept"] and rows[41]["event_ts"] is None and rows[41]["lat_e6"] is None
    assert not rows[42]["kept"]


def test_plan_rebuilds_tracks_without_python(spark, sf):
    plan = tracks.track_until_arrival(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_running_sums_across_chunk_boundaries(spark, base, ref):
    rebuilt = tr.mark_arrival(tr.rebuild_tracks(brute_steps(spark, base), brute_trips(spark, base), chunk=7))
    got = spark_rows(rebuilt.select("step_id", "trip_id", "seq", "event_ts", "lat_e6", "lon_e6", "kept"))
    exp = frame_rows(ref, ["step_id", "trip_id", "seq", "event_ts", "lat_e6", "lon_e6", "kept"])
    assert_keyed_equal(got, exp, "step_id")


def brute_steps(spark, base):
    return spark.read.parquet(f"{base}/trip_steps.parquet")


def brute_trips(spark, base):
    return spark.read.parquet(f"{base}/trips.parquet")


def test_nearest_points_anywhere_on_the_sphere(spark):
    import random

    from roadlake.operators.spatial import nearest_points

    rng = random.Random(3)
    # made-up points and positions: one city, both sides of the 180th meridian, the poles and far away
    around = [(21.0, 79.0), (10.0, 180.0), (-45.0, -180.0), (89.9, 10.0), (-90.0, 0.0)]
    near = lambda spread: (lambda la, lo: (max(-90.0, min(90.0, la + spread * (rng.random() - 0.5))), (lo + spread * (rng.random() - 0.5) + 180) % 360 - 180))(*rng.choice(around))
    pts = [(f"C{i:03d}", *near(1.0)) for i in range(60)] + [("C900", 10.0, -179.99), ("C901", 10.0, 179.94), ("C001x", 10.0, -179.99)]
    rows = [(i, *near(1.5)) for i in range(80)] + [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(80, 160)]
    rows += [(900, 10.0, 179.99), (901, None, 79.0), (902, 90.0, 180.0), (903, 10.0, -180.0)]
    df = spark.createDataFrame(rows, "k int, latitude double, longitude double")
    points = spark.createDataFrame(pts, "pid string, latitude double, longitude double")
    got = {r["k"]: r for r in nearest_points(df, "k", points, "pid", 6371008.8).collect()}
    assert len(got) == len(rows) and got[901]["pid"] is None
    for k, la, lo in rows:
        if la is not None:
            d, pid = min((brute.haversine(la, lo, pa, po, 6371008.8), p) for p, pa, po in pts)
            assert abs(got[k]["distance"] - d) < 1e-3, (k, la, lo, pid, got[k])
    assert got[900]["pid"] == "C001x"
    none = nearest_points(df, "k", points.limit(0), "pid", 6371008.8).collect()
    assert len(none) == len(rows) and all(r["pid"] is None for r in none)


def _cross_track(lat, lon, lat1, lon1, lat2, lon2, r=6371008.8):
    if (lat1, lon1) == (lat2, lon2):
        return brute.haversine(lat1, lon1, lat, lon, r)
    p1, l1, p2, l2, p3, l3 = map(math.radians, (lat1, lon1, lat2, lon2, lat, lon))

    def bearing(pa, la, pb, lb):
        return math.atan2(math.sin(lb - la) * math.cos(pb), math.cos(pa) * math.sin(pb) - math.sin(pa) * math.cos(pb) * math.cos(lb - la))

    d13 = brute.haversine(lat1, lon1, lat, lon, r) / r
    return abs(math.asin(math.sin(d13) * math.sin(bearing(p1, l1, p3, l3) - bearing(p1, l1, p2, l2)))) * r


def test_trip_route_deviation(spark, base, ref):
    got = spark_rows(tracks.trip_route_deviation(spark, base))
    trips = brute.read(base, "trips")
    exp = []
    for t in trips.itertuples():
        k = ref[(ref.trip_id == t.trip_id) & ref.kept & ref.lat_e6.notna() & ref.lon_e6.notna()]
        devs = [_cross_track(r.lat_e6 / 1e6, r.lon_e6 / 1e6, t.origin_lat_e6 / 1e6, t.origin_lon_e6 / 1e6, t.dest_lat_e6 / 1e6, t.dest_lon_e6 / 1e6) for r in k.itertuples()]
        exp.append({"trip_id": t.trip_id, "positioned_steps": len(devs), "max_deviation_m": max(devs) if devs else None})
    assert_keyed_equal(got, exp, "trip_id", tol=1e-6)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_trip_demand(spark, request, which):
    base = request.getfixturevalue(which)
    ends, zones = {}, {}
    for s in brute.tracks(base).to_dict("records"):
        if s["arrived"]:
            ends.setdefault(s["trip_id"], brute.norm_ts(s["event_ts"]))
    for t in brute.read(base, "trips").itertuples():
        key = tuple(int(x) // 100_000 for x in (t.origin_lat_e6, t.origin_lon_e6, t.dest_lat_e6, t.dest_lon_e6))
        zones.setdefault(key, []).append(t)
    expected = []
    for key, trips in zones.items():
        known = sorted((ends[t.trip_id] - brute.naive_utc(t.start_ts)).total_seconds() // 1 for t in trips if ends.get(t.trip_id))
        expected.append(
            dict(zip(("from_lat", "from_lon", "to_lat", "to_lon"), key))
            | {"trips": len(trips), "devices": len({t.device_id for t in trips}), "arrived": sum(t.trip_id in ends for t in trips)}
            | {"median_travel_s": int(known[(len(known) - 1) // 2]) if known else None}
        )
    assert_keyed_equal(spark_rows(tracks.trip_demand_matrix(spark, base)), expected, ["from_lat", "from_lon", "to_lat", "to_lon"])
