"""Decoding jobs against a record-at-a-time Python decoder."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.payload import decode_json, unread_payload
from roadlake.plans import feeds
from tests import brute
from tests.compare import assert_keyed_equal, assert_multiset_equal, frame_rows, spark_rows

WEATHER_COLS = ["id", "deviceID", "timestamp", "location", "temperature", "weatherCondition", "precipitation", "windSpeed", "humidity", "airQualityIndex"]


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def recs(base):
    return brute.records(base)


def test_json_flatten_matches_python_decoder(spark, base, recs):
    got = spark_rows(feeds.json_flatten(spark, base))
    exp = frame_rows(recs[recs.topic == "weather_data"], ["partition", "offset", *WEATHER_COLS])
    assert_keyed_equal(got, exp, ["partition", "offset"])


def test_json_decode_keeps_every_message_and_nulls_blank_payloads(spark, base):
    df = feeds.json_decode(spark, base)
    msgs = brute.read(base, "feed_messages")
    weather = msgs[msgs.topic == "weather_data"]
    assert df.count() == len(weather)
    blank = {
        (r.partition, r.offset)
        for r in weather.itertuples()
        if r.value is None or bytes(r.value).decode("utf-8", "replace").strip() == ""
    }
    null_data = {(r["partition"], r["offset"]) for r in df.where("data IS NULL").collect()}
    assert null_data == blank


def test_feed_streams_land_every_message(spark, base, recs):
    got = spark_rows(feeds.feed_emergency(spark, base))
    cols = ["id", "deviceID", "incidentID", "type", "timestamp", "location", "status", "description"]
    exp = frame_rows(recs[recs.topic == "emergency_data"], cols)
    assert_multiset_equal(got, exp)
    assert any(r["type"] == "None" for r in got)


def test_event_time_watermark_drops_nothing(spark, base, recs):
    got = spark_rows(feeds.event_time_watermark(spark, base))
    exp = frame_rows(recs[recs.topic == "vehicle_data"], ["id", "deviceID", "timestamp", "speed"])
    assert_multiset_equal(got, exp)


def test_location_coordinates(spark, base, recs):
    got = spark_rows(feeds.location_coordinates(spark, base))
    positioned = recs[recs.topic.isin(["vehicle_data", "traffic_data", "weather_data", "emergency_data"])]
    exp = []
    for r in positioned.to_dict("records"):
        pair = brute.location_pair(r["location"])
        exp.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                    "latitude": pair and pair[0], "longitude": pair and pair[1]})
    assert_keyed_equal(got, frame_rows(pd.DataFrame(exp), list(exp[0])), ["topic", "partition", "offset"])


def test_payload_text(spark, base):
    got = spark_rows(feeds.payload_text_query(spark, base))
    msgs = brute.read(base, "feed_messages")
    exp = [{"topic": m.topic, "partition": m.partition, "offset": m.offset, "value_text": brute.text_of(m.value)} for m in msgs.itertuples()]
    assert_keyed_equal(got, exp, ["topic", "partition", "offset"])


def test_message_dedup(spark, base):
    got = spark_rows(feeds.message_dedup(spark, base))
    msgs = brute.read(base, "feed_messages")
    msgs["vkey"] = msgs["value"].map(lambda v: b"\x00null" if v is None else b"v" + bytes(v))
    msgs["kkey"] = msgs["key"].map(bytes)
    msgs["deliveries"] = msgs.groupby(["topic", "kkey", "vkey"])["offset"].transform("size")
    first = msgs.sort_values(["timestamp", "partition", "offset"]).drop_duplicates(["topic", "kkey", "vkey"])
    exp = frame_rows(first, ["topic", "partition", "offset", "key", "value", "timestamp", "deliveries"])
    assert_keyed_equal(got, exp, ["topic", "partition", "offset"])


def test_record_dedup(spark, base, recs):
    got = spark_rows(feeds.record_dedup(spark, base))
    exp = frame_rows(brute.dedup(recs), ["topic", "id", "partition", "offset", "deviceID", "timestamp", "copies"])
    assert_keyed_equal(got, exp, ["topic", "id"])


def test_corrupt_record_column(spark, base):
    got = {(r["partition"], r["offset"]): r["corrupt_record"] for r in feeds.decode_with_corrupt_record(spark, base).collect()}
    cols = brute.catalog(base)["emergency_data"]
    msgs = brute.read(base, "feed_messages")
    for m in msgs[msgs.topic == "emergency_data"].itertuples():
        text = brute.text_of(m.value)
        obj = brute.parse_object(text)
        if obj is None:
            expected = None
        elif obj is False:
            expected = text
        else:
            bad = any(obj.get(c) is not None and brute.convert(obj.get(c), t) is None for c, t in cols)
            expected = text if bad else None
        assert got[(m.partition, m.offset)] == expected, (m.partition, m.offset, text)


@pytest.mark.parametrize(
    "text, fields, unread",
    [
        (None, None, False),
        ("", None, False),
        ("  ", (None, None, None), True),
        ("{}", (None, None, None), False),
        ('{"id": null, "extra": 1}', (None, None, None), False),
        ('{"id": "a"} junk', (None, None, None), True),
        ('{"id": "a", "speed": NaN}', (None, None, None), True),
        ('{"id": "a", "speed": "NaN"}', ("a", None, None), True),
        ('{"id": "a", "timestamp": "12:30"}', ("a", None, None), True),
        ('{"id": "a", "timestamp": 1772000000.5, "speed": 1}', ("a", 1.0, 1772000000.5), False),
    ],
)
def test_payloads_made_up_for_the_test(spark, text, fields, unread):
    schema = T.StructType.fromDDL("id string, speed double, timestamp timestamp")
    rows = spark.createDataFrame([(text,)], "text string").select("text", decode_json("text", schema).alias("data"))
    row = rows.select("data", F.unix_micros("data.timestamp").alias("t"), unread_payload("text", F.col("data"), schema).alias("unread")).first()
    assert (row["data"] and (*row["data"][:2], row["t"] and row["t"] / 1e6)) == fields
    assert row["unread"] == (text if unread else None)


def _reason(text):
    if text is None:
        return "null_value"
    if text.strip(" \t\r\n") == "":
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "invalid_json"
    return None if isinstance(obj, dict) else "not_object"
