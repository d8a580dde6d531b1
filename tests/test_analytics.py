"""Analysis jobs against pandas brute-force versions of their definitions."""

import math
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from roadlake.plans import analytics
from tests import brute
from tests.compare import assert_keyed_equal, frame_rows, spark_rows


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def recs(base):
    return brute.records(base)


@pytest.fixture(scope="module")
def clean(recs):
    return brute.dedup(recs)


def _keyed(df):
    return df[df["deviceID"].notna() & df["timestamp"].notna()]


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_feeds_joined_by_observation_and_completeness(spark, base, clean):
    got = spark_rows(analytics.feeds_joined_by_observation(spark, base))
    rows = {}
    for r in _keyed(clean).sort_values("id").to_dict("records"):
        k = (r["deviceID"], brute.norm_ts(r["timestamp"]))
        rows.setdefault(k, {}).setdefault(r["topic"], r)
    exp = []
    for (dev, ts), by in rows.items():
        def v(t, c):
            return by[t][c] if t in by else None
        loc = next((by[t]["location"] for t in ("vehicle_data", "traffic_data", "weather_data", "emergency_data") if t in by and by[t]["location"] is not None), None)
        exp.append({
            "deviceID": dev, "timestamp": ts, "vehicle_speed": v("vehicle_data", "speed"), "gps_speed": v("gps_data", "speed"),
            "cameraID": v("traffic_data", "cameraID"), "temperature": v("weather_data", "temperature"),
            "weatherCondition": v("weather_data", "weatherCondition"), "airQualityIndex": v("weather_data", "airQualityIndex"),
            "incident_type": v("emergency_data", "type"), "incident_status": v("emergency_data", "status"),
            "location": loc, "feeds": len(by),
        })
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["deviceID", "timestamp"])
    comp = spark_rows(analytics.observation_completeness(spark, base))
    per = {}
    for e in exp:
        o, c = per.get(e["deviceID"], (0, 0))
        per[e["deviceID"]] = (o + 1, c + (e["feeds"] == 5))
    assert_keyed_equal(comp, [{"deviceID": d, "observations": o, "complete": c, "completeness": c / o} for d, (o, c) in per.items()], "deviceID")


def test_device_latest_state(spark, base, clean):
    got = spark_rows(analytics.device_latest_state(spark, base))
    v = _keyed(clean[clean.topic == "vehicle_data"]).copy()
    v["ts"] = v["timestamp"].map(brute.norm_ts)
    best = v.sort_values(["ts", "broker_ts", "id"]).groupby("deviceID").tail(1)
    exp = frame_rows(best, ["deviceID", "id", "timestamp", "location", "speed"])
    assert_keyed_equal(got, exp, "deviceID")


def test_incident_status_upsert(spark, base, clean):
    got = spark_rows(analytics.incident_status_upsert(spark, base))
    e = clean[(clean.topic == "emergency_data") & clean["incidentID"].notna()].copy()
    e = e[e["type"].map(brute.is_incident)]
    exp = []
    for inc, g in e.groupby("incidentID"):
        g = g.copy()
        g["tsk"] = g["timestamp"].map(lambda t: (0, None) if brute.norm_ts(t) is None else (1, brute.norm_ts(t)))
        g["order"] = list(zip(g["tsk"], g["broker_ts"], g["id"]))
        last = g.loc[max(g.index, key=lambda i: (g.at[i, "tsk"][0], g.at[i, "tsk"][1] or 0, g.at[i, "broker_ts"], g.at[i, "id"]) if g.at[i, "tsk"][0] else (0, 0, g.at[i, "broker_ts"], g.at[i, "id"]))]
        ts = [brute.norm_ts(t) for t in g["timestamp"] if brute.norm_ts(t) is not None]
        exp.append({"incidentID": inc, "deviceID": last["deviceID"], "type": brute.title(last["type"]), "status": last["status"],
                    "first_reported": min(ts) if ts else None, "last_reported": max(ts) if ts else None, "reports": len(g)})
    assert_keyed_equal(got, exp, "incidentID")


def test_vehicle_speed_hourly(spark, base, clean):
    got = spark_rows(analytics.vehicle_speed_hourly(spark, base))
    v = _keyed(clean[clean.topic == "vehicle_data"])
    v = v[v["speed"].notna()].copy()
    v["hour"] = v["timestamp"].map(lambda t: _hour(brute.norm_ts(t)))
    agg = v.groupby(["deviceID", "hour"])["speed"].agg(["count", "mean", "min", "max"]).reset_index()
    exp = [{"deviceID": r.deviceID, "hour": r.hour, "readings": r["count"], "avg_speed": r["mean"], "min_speed": r["min"], "max_speed": r["max"]} for _, r in agg.iterrows()]
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["deviceID", "hour"])


def test_weather_hourly_by_condition(spark, base, clean):
    got = spark_rows(analytics.weather_hourly_by_condition(spark, base))
    w = clean[(clean.topic == "weather_data") & clean["timestamp"].notna()].copy()
    w["hour"] = w["timestamp"].map(lambda t: _hour(brute.norm_ts(t)))
    w["cond"] = w["weatherCondition"].fillna("\x00")
    exp = []
    for (h, c), g in w.groupby(["hour", "cond"]):
        def avg(col):
            s = g[col].dropna()
            return float(s.mean()) if len(s) else None
        mw = g["windSpeed"].dropna()
        exp.append({"hour": h, "weatherCondition": None if c == "\x00" else c, "readings": len(g), "avg_temperature": avg("temperature"),
                    "avg_precipitation": avg("precipitation"), "max_wind_speed": float(mw.max()) if len(mw) else None,
                    "avg_humidity": avg("humidity"), "avg_aqi": avg("airQualityIndex")})
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["hour", "weatherCondition"])


def test_incidents_daily_by_type(spark, base, clean):
    got = spark_rows(analytics.incidents_daily_by_type(spark, base))
    e = clean[(clean.topic == "emergency_data") & clean["timestamp"].notna()]
    groups = {}
    for r in e.to_dict("records"):
        k = (brute.norm_ts(r["timestamp"]).date(), brute.title(r["type"]), r["status"])
        recs_, incs = groups.get(k, (0, set()))
        if r["incidentID"] is not None:
            incs.add(r["incidentID"])
        groups[k] = (recs_ + 1, incs)
    exp = [{"day": d, "type": t, "status": s, "records": n, "incidents": len(i)} for (d, t, s), (n, i) in groups.items()]
    assert_keyed_equal(got, exp, ["day", "type", "status"])


def test_device_daily_rollup(spark, base, clean):
    got = spark_rows(analytics.device_daily_rollup(spark, base))
    groups = {}
    for r in _keyed(clean).to_dict("records"):
        ts = brute.norm_ts(r["timestamp"])
        k = (r["deviceID"], ts.date())
        g = groups.setdefault(k, {"c": Counter(), "ts": []})
        g["c"][r["topic"]] += 1
        g["ts"].append(ts)
    exp = [{"deviceID": d, "day": day, "vehicle": g["c"]["vehicle_data"], "gps": g["c"]["gps_data"], "traffic": g["c"]["traffic_data"],
            "weather": g["c"]["weather_data"], "emergency": g["c"]["emergency_data"], "first_ts": min(g["ts"]), "last_ts": max(g["ts"])}
           for (d, day), g in groups.items()]
    assert_keyed_equal(got, exp, ["deviceID", "day"])


def test_camera_enrichment(spark, base, recs):
    got = spark_rows(analytics.camera_enrichment(spark, base))
    cams = brute.read(base, "cameras").set_index("camera_id")
    exp = []
    for r in recs[recs.topic == "traffic_data"].to_dict("records"):
        c = cams.loc[r["cameraID"]] if r["cameraID"] in cams.index else None
        exp.append({"partition": r["partition"], "offset": r["offset"], "id": r["id"], "cameraID": r["cameraID"], "known": c is not None,
                    "road_name": None if c is None else c["road_name"], "camera_lat": None if c is None else c["latitude"],
                    "camera_lon": None if c is None else c["longitude"], "active": None if c is None else bool(c["active"])})
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["partition", "offset"])


def test_vehicle_registry_check(spark, base, clean):
    got = spark_rows(analytics.vehicle_registry_check(spark, base))
    reg = brute.read(base, "devices").set_index("device_id")
    v = clean[(clean.topic == "vehicle_data") & clean["deviceID"].notna()]
    exp = []
    for dev, g in v.groupby("deviceID"):
        known = dev in reg.index
        mism = None
        if known:
            d = reg.loc[dev]
            mism = 0
            for r in g.to_dict("records"):
                bad = False
                if r["make"] is not None and d["make"] is not None and r["make"].strip(" ").lower() != d["make"].strip(" ").lower():
                    bad = True
                if r["model"] is not None and d["model"] is not None and r["model"] != d["model"]:
                    bad = True
                if r["year"] is not None and not pd.isna(r["year"]) and not pd.isna(d["model_year"]) and int(r["year"]) != int(d["model_year"]):
                    bad = True
                mism += bad
        exp.append({"deviceID": dev, "records": len(g), "in_registry": known, "mismatched": mism})
    assert_keyed_equal(got, exp, "deviceID")


def test_weather_asof_vehicle(spark, base, clean):
    got = spark_rows(analytics.weather_asof_vehicle(spark, base))
    k = _keyed(clean).copy()
    k["ts"] = k["timestamp"].map(brute.norm_ts)
    weather = k[k.topic == "weather_data"]
    by_dev = {d: g for d, g in weather.groupby("deviceID")}
    exp = []
    for r in k[k.topic == "vehicle_data"].to_dict("records"):
        g = by_dev.get(r["deviceID"])
        m = None
        if g is not None:
            c = g[(g.ts <= r["ts"]) & (g.ts >= r["ts"] - timedelta(seconds=600))]
            if len(c):
                c = c.sort_values(["ts", "id"], ascending=[False, True])
                m = c.iloc[0]
        exp.append({"vehicle_id": r["id"], "weather_id": None if m is None else m["id"], "temperature": None if m is None else m["temperature"],
                    "weatherCondition": None if m is None else m["weatherCondition"],
                    "lag_s": None if m is None else (r["ts"] - m["ts"]).total_seconds()})
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), "vehicle_id")


def test_top_devices_per_topic(spark, base, clean):
    got = spark_rows(analytics.top_devices_per_topic(spark, base))
    c = clean[clean["deviceID"].notna()].groupby(["topic", "deviceID"]).size().reset_index(name="records")
    exp = []
    for t, g in c.groupby("topic"):
        g = sorted(g.to_dict("records"), key=lambda r: (-r["records"], r["deviceID"].encode("utf-8")))[:10]
        exp += [{"topic": t, "rank": i + 1, "deviceID": r["deviceID"], "records": r["records"]} for i, r in enumerate(g)]
    assert_keyed_equal(got, exp, ["topic", "rank"])


def test_approx_distinct_devices_hourly_within_error(spark, base, recs):
    got = {r["hour"]: r["devices"] for r in spark_rows(analytics.approx_distinct_devices_hourly(spark, base))}
    k = _keyed(recs).copy()
    k["hour"] = k["timestamp"].map(lambda t: _hour(brute.norm_ts(t)))
    exact = k.groupby("hour")["deviceID"].nunique().to_dict()
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= max(1, 0.05 * n)


def test_approx_speed_percentiles_rank_law(spark, base, clean):
    got = {r["deviceID"]: r for r in spark_rows(analytics.approx_speed_percentiles(spark, base))}
    v = clean[(clean.topic == "vehicle_data") & clean["deviceID"].notna() & clean["speed"].notna()]
    assert set(got) == set(v["deviceID"])
    for dev, g in v.groupby("deviceID"):
        s = sorted(g["speed"])
        n = len(s)
        assert got[dev]["readings"] == n
        for p in (50, 90, 99):
            val = got[dev][f"p{p}"]
            ranks = [i + 1 for i, x in enumerate(s) if x == val]
            target = math.ceil(p / 100 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitter_devices_law(spark, base, recs):
    got = {r["deviceID"]: r["est_records"] for r in spark_rows(analytics.heavy_hitter_devices(spark, base))}
    d = recs[recs["deviceID"].notna()]
    total = len(d)
    exact = d.groupby("deviceID").size().to_dict()
    for dev, n in exact.items():
        if n >= 0.05 * total:
            assert dev in got
    for dev, est in got.items():
        assert exact[dev] >= 0.04 * total
        assert abs(est - exact[dev]) <= 0.005 * total


def test_stratified_message_sample_law(spark, base):
    a = spark_rows(analytics.stratified_message_sample(spark, base), ["topic", "partition", "offset"])
    b = spark_rows(analytics.stratified_message_sample(spark, base), ["topic", "partition", "offset"])
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert len({(r["topic"], r["partition"], r["offset"]) for r in a}) == len(a)
    msgs = brute.read(base, "feed_messages")
    got = Counter(r["topic"] for r in a)
    for t, m in msgs.groupby("topic").size().items():
        assert abs(got[t] - 0.01 * m) <= 4 * math.sqrt(0.01 * 0.99 * m) + 1


def test_device_clock_skew(spark, base, recs):
    got = spark_rows(analytics.device_clock_skew(spark, base))
    exp = []
    for dev, g in _keyed(recs).groupby("deviceID"):
        leads = [(brute.norm_ts(t) - b).total_seconds() for t, b in zip(g["timestamp"], g["broker_ts"])]
        exp.append({"deviceID": dev, "records": len(g), "future_dated": sum(x > 0 for x in leads), "max_lead_s": max(leads)})
    assert_keyed_equal(got, exp, "deviceID")


def test_incident_response_times(spark, base, clean):
    got = spark_rows(analytics.incident_response_times(spark, base))
    e = clean[(clean.topic == "emergency_data") & clean["incidentID"].notna() & clean["timestamp"].notna()].copy()
    e = e[e["type"].map(brute.is_incident)]
    e["ts"] = e["timestamp"].map(brute.norm_ts)
    exp = []
    for inc, g in e.groupby("incidentID"):
        act = g[g.status == "Active"].sort_values(["ts", "id"])
        if not len(act):
            continue
        fa = act.iloc[0]
        res = g[(g.status == "Resolved") & (g.ts >= fa.ts)]
        if not len(res):
            continue
        ra = res.ts.min()
        exp.append({"incidentID": inc, "deviceID": fa.deviceID, "type": brute.title(fa.type), "first_active": fa.ts, "resolved_at": ra,
                    "response_s": (ra - fa.ts).total_seconds()})
    assert_keyed_equal(got, exp, "incidentID")


def test_message_lag_stats(spark, base, recs):
    got = spark_rows(analytics.message_lag_stats(spark, base))
    exp = []
    for t, g in recs.groupby("topic"):
        lags = sorted((b - brute.norm_ts(ts)).total_seconds() for ts, b in zip(g["timestamp"], g["broker_ts"]) if brute.norm_ts(ts) is not None)
        n = len(lags)

        def rank(p):
            return lags[max(1, math.ceil(p * n / 100)) - 1] if n else None
        exp.append({"topic": t, "records": len(g), "null_time": len(g) - n, "p50_lag_s": rank(50), "p99_lag_s": rank(99),
                    "max_lag_s": max(lags) if lags else None, "over_2min": sum(x > 120 for x in lags), "negative": sum(x < 0 for x in lags)})
    assert_keyed_equal(got, exp, "topic", tol=1e-6)


def test_late_rows_side_output(spark, base, recs):
    got = spark_rows(analytics.late_rows_side_output(spark, base))
    exp = []
    for t, g in recs.groupby("topic"):
        seen = None
        for r in g.sort_values(["broker_ts", "partition", "offset"]).to_dict("records"):
            ts = brute.norm_ts(r["timestamp"])
            wm = None if seen is None else seen - timedelta(minutes=2)
            if ts is not None and wm is not None and ts < wm:
                exp.append({"topic": t, "partition": r["partition"], "offset": r["offset"], "id": r["id"], "timestamp": ts, "watermark": wm,
                            "behind_s": (wm - ts).total_seconds()})
            if ts is not None:
                seen = ts if seen is None else max(seen, ts)
    assert exp
    assert_keyed_equal(got, exp, ["topic", "partition", "offset"])


def test_device_sessions(spark, base, clean):
    got = spark_rows(analytics.device_sessions(spark, base))
    v = _keyed(clean[clean.topic == "vehicle_data"]).copy()
    v["ts"] = v["timestamp"].map(brute.norm_ts)
    exp = []
    for dev, g in v.groupby("deviceID"):
        g = g.sort_values("ts")
        cur = None
        for r in g.to_dict("records"):
            if cur is None or (r["ts"] - cur["session_end"]).total_seconds() > 600:
                if cur:
                    exp.append(cur)
                cur = {"deviceID": dev, "session_start": r["ts"], "session_end": r["ts"], "records": 0, "speeds": []}
            cur["session_end"] = r["ts"]
            cur["records"] += 1
            if r["speed"] is not None and not pd.isna(r["speed"]):
                cur["speeds"].append(r["speed"])
        exp.append(cur)
    for e in exp:
        s = e.pop("speeds")
        e["avg_speed"] = sum(s) / len(s) if s else None
    assert_keyed_equal(got, exp, ["deviceID", "session_start"])


def test_speed_outlier_report(spark, base, clean):
    got = spark_rows(analytics.speed_outlier_report(spark, base))
    r = clean[clean.topic.isin(["vehicle_data", "gps_data"]) & clean["deviceID"].notna() & clean["speed"].notna()]
    exp = []
    for (dev, topic), g in r.groupby(["deviceID", "topic"]):
        s = list(g["speed"])
        exp.append({"deviceID": dev, "topic": topic, "readings": len(s), "outliers": sum(x < 0 or x > 200 for x in s), "max_speed": max(s)})
    assert_keyed_equal(got, exp, ["deviceID", "topic"])


def test_silent_devices(spark, base, clean):
    got = {r["device_id"] for r in spark_rows(analytics.silent_devices(spark, base))}
    seen = set(clean["deviceID"].dropna())
    reg = brute.read(base, "devices")
    assert got == {d for d in reg["device_id"] if d not in seen}


def test_camera_passes_per_hour(spark, base, clean):
    got = spark_rows(analytics.camera_passes_per_hour(spark, base))
    cams = brute.read(base, "cameras").set_index("camera_id")
    t = clean[(clean.topic == "traffic_data") & clean["cameraID"].notna() & clean["deviceID"].notna() & clean["timestamp"].notna()]
    groups = {}
    for r in t.to_dict("records"):
        if r["cameraID"] not in cams.index:
            continue
        k = (r["cameraID"], _hour(brute.norm_ts(r["timestamp"])))
        n, devs = groups.get(k, (0, set()))
        devs.add(r["deviceID"])
        groups[k] = (n + 1, devs)
    exp = [{"cameraID": c, "road_name": cams.loc[c]["road_name"], "hour": h, "passes": n, "devices": len(d)} for (c, h), (n, d) in groups.items()]
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["cameraID", "hour"])
