"""Brute-force versions of the jobs, in plain Python and pandas.

They follow the documented rules one record at a time, with no Spark, so
the Spark jobs can be checked against an independent computation.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)


def read(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def naive_utc(ts):
    if ts is None or (isinstance(ts, float) and math.isnan(ts)) or ts is pd.NaT:
        return None
    if isinstance(ts, pd.Timestamp):
        ts = ts.to_pydatetime()
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def catalog(base: str) -> dict[str, list[tuple[str, str]]]:
    cat = read(base, "feed_catalog").drop_duplicates(["topic", "ordinal"]).sort_values(["topic", "ordinal"])
    out: dict[str, list[tuple[str, str]]] = {}
    for r in cat.itertuples():
        out.setdefault(r.topic, []).append((r.column_name, r.data_type))
    return out


def text_of(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def parse_object(text):
    """The JSON object of a payload, None for empty text, False for non-objects."""
    if not text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return False
    return obj if isinstance(obj, dict) else False


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def parse_ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return EPOCH + timedelta(seconds=v)
    if isinstance(v, str) and ISO.match(v.strip()):
        s = v.strip().replace("Z", "+00:00")
        m = re.search(r"\.(\d+)", s)
        if m and len(m.group(1)) > 6:
            s = s.replace(m.group(0), "." + m.group(1)[:6])
        try:
            d = datetime.fromisoformat(s)
        except ValueError:
            return None
        if d.tzinfo is not None:
            d = d.astimezone(timezone.utc).replace(tzinfo=None)
        return d
    return None


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def convert(v, dtype):
    if v is None:
        return None
    if dtype == "string":
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return compact(v)
    if dtype == "double":
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return float(v)
    if dtype in ("int", "integer"):
        if isinstance(v, bool) or not isinstance(v, int) or not (-(2**31) <= v < 2**31):
            return None
        return v
    if dtype == "timestamp":
        return parse_ts(v)
    raise ValueError(dtype)


def decode(text, columns):
    """``(fields or None, is_object)`` under declared ``columns``."""
    obj = parse_object(text)
    if obj is None:
        return None, False
    if obj is False:
        return {c: None for c, _ in columns}, False
    return {c: convert(obj.get(c), t) for c, t in columns}, True


def records(base: str, messages: pd.DataFrame | None = None) -> pd.DataFrame:
    """Every message of a catalog topic decoded; one row per message."""
    cat = catalog(base)
    msgs = read(base, "feed_messages") if messages is None else messages
    rows = []
    for m in msgs.itertuples(index=False):
        if m.topic not in cat:
            continue
        fields, _ = decode(text_of(m.value), cat[m.topic])
        fields = fields or {c: None for c, _ in cat[m.topic]}
        rows.append({"topic": m.topic, "partition": m.partition, "offset": m.offset, "broker_ts": naive_utc(m.timestamp), **fields})
    return pd.DataFrame(rows)


def dedup(recs: pd.DataFrame) -> pd.DataFrame:
    r = recs[recs["id"].notna()].copy()
    r["copies"] = r.groupby(["topic", "id"])["id"].transform("size")
    r = r.sort_values(["topic", "id", "broker_ts", "partition", "offset"])
    return r.drop_duplicates(["topic", "id"], keep="first")


def title(t):
    if not isinstance(t, str):
        return None
    t = t.strip(" ")
    return t[:1].upper() + t[1:].lower()


def is_incident(t):
    return isinstance(t, str) and t.strip(" ").lower() != "none"


def location_pair(loc):
    if not isinstance(loc, str):
        return None
    try:
        v = json.loads(loc)
    except ValueError:
        return None
    if (
        isinstance(v, list)
        and len(v) == 2
        and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in v)
        and loc.lstrip().startswith("[")
    ):
        return float(v[0]), float(v[1])
    return None


def haversine(lat1, lon1, lat2, lon2, radius):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(1.0, a)))


def tracks(base: str) -> pd.DataFrame:
    """Steps of known trips with event times, positions and the arrival cut, one trip at a time."""
    trips = read(base, "trips").set_index("trip_id")
    steps = read(base, "trip_steps")
    out = []
    for trip_id, g in steps.groupby("trip_id"):
        if trip_id not in trips.index:
            continue
        t = trips.loc[trip_id]
        gap = lat = lon = None
        reached = False
        for s in g.sort_values(["seq", "step_id"]).itertuples():
            if not pd.isna(s.gap_s):
                gap = (gap or 0) + int(s.gap_s)
            if not pd.isna(s.dlat_e6):
                lat = (lat or 0) + int(s.dlat_e6)
            if not pd.isna(s.dlon_e6):
                lon = (lon or 0) + int(s.dlon_e6)
            lat_e6 = None if lat is None else int(t.origin_lat_e6) + lat
            lon_e6 = None if lon is None else int(t.origin_lon_e6) + lon
            arrived = lat_e6 is not None and lon_e6 is not None and lat_e6 >= t.dest_lat_e6 and lon_e6 >= t.dest_lon_e6
            reached = reached or arrived
            out.append(
                {
                    "step_id": s.step_id, "trip_id": trip_id, "seq": s.seq, "device_id": t.device_id,
                    "event_ts": None if gap is None else naive_utc(t.start_ts) + timedelta(seconds=gap),
                    "lat_e6": lat_e6, "lon_e6": lon_e6, "arrived": arrived, "kept": not reached,
                    "dlat_e6": s.dlat_e6, "dlon_e6": s.dlon_e6,
                }
            )
    return pd.DataFrame(out)


def norm_ts(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return naive_utc(v)
