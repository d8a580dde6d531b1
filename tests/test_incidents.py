"""Incident events compared with links between all pairs of reports."""

import math
import random
from datetime import datetime, timedelta

import pytest

from roadlake.operators.events import group_events
from roadlake.plans.incidents import incident_alert_feed, incident_event_groups
from roadlake.session import work_dir
from roadlake.sources.topics import TopicLog
from tests import brute
from tests.compare import assert_keyed_equal, spark_rows

START = datetime(2026, 3, 1)


def groups(reports):
    """{id: smallest id reachable} by comparing all pairs of (id, kind, lat, lon, time)."""
    root = {r[0]: r[0] for r in reports}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, a in enumerate(reports):
        for b in reports[:i]:
            if a[1] == b[1] and abs((a[4] - b[4]).total_seconds()) <= 600 and brute.haversine(*a[2:4], *b[2:4], 6371008.8) <= 500:
                x, y = sorted((find(a[0]), find(b[0])))
                root[y] = x
    return {i: find(i) for i in root}


@pytest.mark.parametrize("place", [(48.1, 11.5), (0.0, 179.999), (89.998, 0.0), (-60.0, -180.0)])
def test_groups_equal_all_pairs(spark, place):
    """Made up for the test: a dense spot, chains, ties at the limits, both sides of the date line, a pole."""
    rng = random.Random(7)
    wide = 0.03 / max(math.cos(math.radians(place[0])), 0.0002)
    rows = []
    for i in range(500):
        spread = rng.choice([0.02, 1, 1])
        lat = min(90.0, place[0] + rng.uniform(-0.03, 0.03) * spread)
        lon = (place[1] + rng.uniform(-wide, wide) * spread + 180) % 360 - 180
        rows.append((f"r{rng.getrandbits(40):x}-{i}", rng.choice("ab"), lat, lon, START + timedelta(seconds=rng.choice([0, 600, 1200, 1801, rng.uniform(0, 9000)]))))
    reports = spark.createDataFrame(rows, "id string, type string, latitude double, longitude double, timestamp timestamp")
    assert {r["id"]: r["event_id"] for r in group_events(reports, "type").collect()} == groups(rows)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_incident_events(spark, request, folder):
    base = request.getfixturevalue(folder)
    recs = brute.dedup(brute.records(base))
    rows = []
    for r in recs[recs.topic == "emergency_data"].to_dict("records"):
        pair, time = brute.location_pair(r["location"]), brute.norm_ts(r["timestamp"])
        if pair and time and brute.is_incident(r["type"]):
            rows.append((r["id"], brute.title(r["type"]), *pair, time))
    found, expected = groups(rows), []
    for r in rows:
        times = [x[4] for x in rows if found[x[0]] == found[r[0]]]
        expected.append({"id": r[0], "event_id": found[r[0]], "type": r[1], "event_start": min(times), "event_end": max(times), "reports": len(times)})
    assert_keyed_equal(spark_rows(incident_event_groups(spark, base)), expected, "id")


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_one_alert_per_active_report(spark, request, folder):
    """Half of the messages arrive first, then all of them again."""
    base = request.getfixturevalue(folder)
    source, root = TopicLog(path=work_dir(spark, "arriving")), work_dir(spark, "alerts")
    messages = spark.read.parquet(f"{base}/feed_messages.parquet")
    messages.where("offset % 2 = 0").write.parquet(source.path)
    incident_alert_feed(spark, base, source, root)
    messages.write.mode("append").parquet(source.path)
    alerts = spark_rows(incident_alert_feed(spark, base, source, root))
    cameras = [c for c in brute.read(base, "cameras").drop_duplicates("camera_id").itertuples() if c.active]
    due = {}
    for r in brute.records(base).to_dict("records"):
        if r["topic"] == "emergency_data" and isinstance(r["id"], str) and r["status"] == "Active" and brute.is_incident(r["type"]):
            pair = brute.location_pair(r["location"])
            near = min((brute.haversine(*pair, c.latitude, c.longitude, 6371008.8), c.camera_id) for c in cameras) if pair else (None, None)
            text = lambda c: r[c] if isinstance(r[c], str) else None
            row = (text("incidentID"), text("deviceID"), brute.title(r["type"]), brute.norm_ts(r["timestamp"]), text("location"), text("description"), near[1])
            due.setdefault(r["id"], {})[row] = near[0]
    assert sorted(a["id"] for a in alerts) == sorted(due)
    for a in alerts:
        row = tuple(a[c] for c in ("incidentID", "deviceID", "type", "timestamp", "location", "description", "camera_id"))
        distance = due[a["id"]][row]
        assert a["distance_m"] == distance or math.isclose(a["distance_m"], distance, rel_tol=1e-9)
