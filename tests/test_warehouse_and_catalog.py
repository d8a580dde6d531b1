"""Star warehouse, evolving and discovered lake datasets, travel times between cameras."""

import math
from collections import defaultdict
from datetime import datetime

import pytest

from roadlake.plans import analytics, warehouse
from roadlake.session import work_dir
from tests import brute
from tests.compare import assert_keyed_equal, assert_multiset_equal, spark_rows

CHANGE = datetime(2026, 3, 16)


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_star_load_keeps_keys_and_adds_nothing_twice(spark, base):
    root = work_dir(spark, "star")
    first = spark_rows(warehouse.warehouse_star_load(spark, base, root=root))
    observations = spark_rows(analytics.feeds_joined_by_observation(spark, base))
    known = {c: set(brute.read(base, t)[i]) for c, t, i in (("deviceID", "devices", "device_id"), ("cameraID", "cameras", "camera_id"))}
    expected = [
        {
            "date_key": int(o["timestamp"].strftime("%Y%m%d")), "event_ts": o["timestamp"], "deviceID": o["deviceID"], "cameraID": o["cameraID"],
            "device_known": o["deviceID"] in known["deviceID"], "camera_known": o["cameraID"] is not None and o["cameraID"] in known["cameraID"],
            **{m: o[m] for m in warehouse.MEASURES},
        }
        for o in observations
    ]
    assert_keyed_equal(first, expected, ["deviceID", "event_ts"])
    for column, key in (("deviceID", "device_key"), ("cameraID", "camera_key")):
        pairs = {(r[column], r[key]) for r in first}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
        assert (None in {p[0] for p in pairs}) == (None in {p[1] for p in pairs})
    star = warehouse.StarWarehouse(spark, root)
    members = {r["id"]: r["key"] for r in star.devices.read().collect()}
    assert sorted(members.values()) == list(range(1, len(members) + 1)) and known["deviceID"] - {None} <= set(members)
    assert_multiset_equal(spark_rows(warehouse.warehouse_star_load(spark, base, root=root)), first)


def test_later_members_get_new_keys(spark, tmp_path):
    star = warehouse.StarWarehouse(spark, str(tmp_path))
    registry = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "device_id string, make string")
    schema = "deviceID string, cameraID string, timestamp timestamp, vehicle_speed double, temperature double, airQualityIndex double, incident_type string"
    seen = lambda *ids: spark.createDataFrame([(i, None, CHANGE, None, None, None, None) for i in ids], schema)
    keys = lambda: {r["id"]: (r["key"], r["known"]) for r in star.devices.read().collect()}
    assert star.load("1", seen("c", "x"), registry("a", "c"), registry())
    assert keys() == {"a": (1, True), "c": (2, True), "x": (3, False)}
    assert star.load("2", seen("b", "a"), registry("a", "x", "0"), registry("k"))
    assert keys() == {"a": (1, True), "c": (2, False), "x": (3, True), "0": (4, True), "b": (5, False)}
    assert not star.load("2", seen("new"), registry("new"), registry()) and "new" not in keys() and star.facts().count() == 4


def test_travel_times_between_cameras(spark, base):
    recs = brute.dedup(brute.records(base))
    by_device, passages = defaultdict(list), defaultdict(list)
    for r in recs[recs.topic == "traffic_data"].to_dict("records"):
        if isinstance(r["deviceID"], str) and isinstance(r["cameraID"], str) and brute.norm_ts(r["timestamp"]):
            by_device[r["deviceID"]].append((brute.norm_ts(r["timestamp"]), r["id"], r["cameraID"]))
    for device, seen in by_device.items():
        seen.sort()
        for a, b in zip(seen, seen[1:]):
            if a[2] != b[2] and (b[0] - a[0]).total_seconds() <= 600:
                passages[a[2], b[2]].append(((b[0] - a[0]).total_seconds(), device))
    expected = [
        {
            "from_camera": pair[0], "to_camera": pair[1], "passages": len(p), "devices": len({d for _, d in p}),
            "min_s": min(p)[0], "median_s": sorted(s for s, _ in p)[math.ceil(len(p) / 2) - 1],
        }
        for pair, p in passages.items()
    ]
    assert_keyed_equal(spark_rows(analytics.camera_travel_times(spark, base)), expected, ["from_camera", "to_camera"])
