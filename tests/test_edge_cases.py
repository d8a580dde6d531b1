"""Edge cases on small hand-built rows: decoding, watermarks, restarts, encoding."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import Feed, standard_feeds
from roadlake.functions.payload import decode_json, location_pair, payload_problem, payload_text, title_type
from roadlake.operators.produce import JSON_OPTIONS, encode_records
from roadlake.session import work_dir
from roadlake.sources.topics import MESSAGE_SCHEMA, TopicLog
from roadlake.streaming.ingest import Lake, ingest, read_landed

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("aqi", T.DoubleType()),
    ]
)

# made-up payloads for the test, including deliberately broken ones
PAYLOADS = [
    ('{"id":"a","timestamp":"2024-01-01T10:00:00.123456","location":[26.5, 73.10],"humidity":55.7,"aqi":1.5}',
     ("a", datetime(2024, 1, 1, 10, 0, 0, 123456), "[26.5,73.1]", None, 1.5)),
    ('{"id":"b","timestamp":"2024-01-01T10:00:00","location":[26.5,73.1],"humidity":55.0,"aqi":2}',
     ("b", datetime(2024, 1, 1, 10), "[26.5,73.1]", None, 2.0)),
    ('{"id":"c","timestamp":"2024-01-01T10:00:00+05:30","humidity":55,"extra":1}', ("c", datetime(2024, 1, 1, 4, 30), None, 55, None)),
    ('{"id":"d","timestamp":"nope","humidity":"55","aqi":"3.5"}', ("d", None, None, None, None)),
    ('{"id":7,"timestamp":1704103200}', ("7", datetime(2024, 1, 1, 10), None, None, None)),
    ('{"ID":"e"}', (None, None, None, None, None)),
    ("{}", (None, None, None, None, None)),
    ('{"id":"f","aqi":', (None, None, None, None, None)),
    ("not json", (None, None, None, None, None)),
    ('[{"id":"g"}]', (None, None, None, None, None)),
]


def test_permissive_decode(spark):
    df = spark.createDataFrame([(p.encode(),) for p, _ in PAYLOADS], "value binary")
    got = [tuple(r["d"]) for r in df.select(decode_json(payload_text("value"), SCHEMA).alias("d")).collect()]
    assert got == [e for _, e in PAYLOADS]
    blank = spark.createDataFrame([(b"",), (None,)], "value binary")
    assert [r["d"] for r in blank.select(decode_json(payload_text("value"), SCHEMA).alias("d")).collect()] == [None, None]


def test_payload_problems(spark):
    # made-up payloads for the test
    rows = [(None,), (b"",), (b"  \n",), (b"not json",), (b'{"a":',), (b"[1,2]",), (b"42",), (b'"s"',), (b"{}",), (b'{"a":1}',), (b"\xff\xfe",)]
    got = [r[0] for r in spark.createDataFrame(rows, "value binary").select(payload_problem(payload_text("value"))).collect()]
    assert got == ["null_value", "empty", "empty", "invalid_json", "invalid_json", "not_object", "not_object", "not_object", None, None, "invalid_json"]


def test_invalid_utf8_becomes_replacement_character(spark):
    got = spark.createDataFrame([(b"ab\xffc",)], "value binary").select(payload_text("value")).first()[0]
    assert got == "ab�c"


def test_location_pairs(spark):
    rows = [("[21.3,79.2]",), ("21.3,79.2",), ("[1,2,3]",), ("[1]",), (None,), ('["1","2"]',), ("[21,79]",), ("[[1,2],[3,4]]",)]
    got = [r[0] for r in spark.createDataFrame(rows, "loc string").select(location_pair("loc")).collect()]
    assert got[0] == (21.3, 79.2) and got[6] == (21.0, 79.0)
    assert all(g is None for i, g in enumerate(got) if i not in (0, 6))


def test_incident_type_normalisation(spark):
    rows = [(" fire ",), ("POLICE",), ("None",), (None,), ("medical",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(title_type("t")).collect()]
    assert got == ["Fire", "Police", "None", None, "Medical"]


def _messages(spark, rows):
    return spark.createDataFrame(
        [(m["id"].encode(), json.dumps(m).encode(), "vehicle_data", 0, i, datetime(2024, 1, 1, 12), 0) for i, m in rows], MESSAGE_SCHEMA
    )


def test_watermark_keeps_late_rows_and_restart_adds_nothing(spark):
    root = work_dir(spark, "edge")
    log = TopicLog(path=f"{root}/log")
    feed = standard_feeds()["vehicle_data"]
    lake_root = Lake(f"{root}/lake")
    # two batches of made-up vehicle records; the second holds a row hours behind the first
    first = [(0, {"id": "a", "timestamp": "2024-01-01T10:00:00"}), (1, {"id": "a", "timestamp": "2024-01-01T10:00:00"}),
             (2, {"id": "b", "timestamp": "2024-01-01T11:00:00"})]
    second = [(3, {"id": "late", "timestamp": "2024-01-01T09:00:00"}), (4, {"id": "c", "timestamp": "2024-01-01T11:01:00"})]
    _messages(spark, first).write.parquet(f"{root}/log/batch1")
    feeds = {"vehicle_data": feed}
    ingest(spark, TopicLog(path=f"{root}/log", options={"recursiveFileLookup": "true"}), feeds, lake_root, trigger={"availableNow": True})
    _messages(spark, second).write.parquet(f"{root}/log/batch2")
    for _ in range(2):
        ingest(spark, TopicLog(path=f"{root}/log", options={"recursiveFileLookup": "true"}), feeds, lake_root, trigger={"availableNow": True})
    ids = sorted(r["id"] for r in read_landed(spark, lake_root, feed).collect())
    assert ids == ["a", "a", "b", "c", "late"]
    assert log.path.endswith("/log")


def test_encoded_values_decode_back_exactly(spark):
    feeds = standard_feeds()
    gps = feeds["gps_data"]
    rows = spark.createDataFrame(
        [("x1", "dev", datetime(2024, 1, 1, 10, 0, 0, 123456), 1e-05, None, "private"), ("x2", None, None, None, "N", None)],
        "id string, deviceID string, timestamp timestamp, speed double, direction string, vehicleType string",
    ).withColumn("topic", F.lit("gps_data"))
    msgs = encode_records(rows, {"gps_data": gps})
    back = msgs.select(decode_json(payload_text("value"), gps.schema).alias("d")).select("d.*").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, rows.drop("topic").collect()), key=repr)
    text = msgs.first()["value"].decode()
    assert '"timestamp":"2024-01-01T10:00:00.123456"' in text and '"direction":null' in text
    assert JSON_OPTIONS["ignoreNullFields"] == "false"
    assert isinstance(Feed("t", "t", gps.schema).columns, tuple)


def test_failed_commit_keeps_previous_version(spark):
    from roadlake.streaming.tables import KeyedTable, VersionedDataset

    ds = VersionedDataset(spark, work_dir(spark, "versions"))
    ds.commit(spark.createDataFrame([(1,), (2,)], "x int"))
    # ANSI division by zero makes the write fail half way
    bad = spark.range(100).select((F.col("id") / F.when(F.col("id") == 57, 0).otherwise(1)).cast("int").alias("x"))
    with pytest.raises(Exception):
        ds.commit(bad)
    assert sorted(r["x"] for r in ds.read().collect()) == [1, 2]
    ds.commit(spark.createDataFrame([(3,)], "x int"))
    assert [r["x"] for r in ds.read().collect()] == [3]

    table = KeyedTable(spark, work_dir(spark, "keyed"), lambda df: df.groupBy("k").agg(F.sum("n").alias("n")))
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    assert table.merge(batch, "b0") and not table.merge(batch, "b0")
    table.merge(batch, "b1")
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 4)]


def test_decode_plan_has_no_exchange_and_no_python(spark, sf):
    from roadlake.catalog import read_feeds
    from roadlake.operators.records import decode_feed

    feed = read_feeds(spark, sf)["vehicle_data"]
    plan = decode_feed(spark.read.parquet(f"{sf}/feed_messages.parquet"), feed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle_data)]" in plan


def test_asof_join_edges(spark):
    from roadlake.operators.asof import asof_join

    t0 = datetime(2024, 1, 1, 10, 0, 0)
    # made-up readings for the test
    right = spark.createDataFrame(
        [("d", t0, "w2", 1.0), ("d", t0, "w1", 2.0), ("d", datetime(2024, 1, 1, 10, 30), "w3", 3.0), ("e", t0, "x1", 4.0)],
        "k string, ts timestamp, rid string, v double",
    )
    left = spark.createDataFrame(
        [
            ("d", t0, "same-time"),
            ("d", datetime(2024, 1, 1, 10, 10), "exactly-600s"),
            ("d", datetime(2024, 1, 1, 10, 10, 0, 1), "just-over"),
            ("d", datetime(2024, 1, 1, 10, 35), "after-w3"),
            ("d", datetime(2024, 1, 1, 9, 59), "before-all"),
            ("f", t0, "other-key"),
        ],
        "k string, ts timestamp, lid string",
    )
    got = {r["lid"]: (r["rid"], r["lag_s"]) for r in asof_join(left, right, "k", "ts", 600, "rid", ["v"], "lid").collect()}
    assert got["same-time"] == ("w1", 0.0)
    assert got["exactly-600s"] == ("w1", 600.0)
    assert got["just-over"] == (None, None)
    assert got["after-w3"] == ("w3", 300.0)
    assert got["before-all"] == (None, None)
    assert got["other-key"] == (None, None)


def test_conflicting_column_types_across_topics(spark):
    from roadlake.catalog import feeds_from_rows
    from roadlake.operators.records import decode_records

    # a made-up catalog in which two topics declare speed with different types
    feeds = feeds_from_rows(
        [
            {"topic": "a", "feed": "a", "ordinal": 1, "column_name": "id", "data_type": "string", "event_time": False},
            {"topic": "a", "feed": "a", "ordinal": 2, "column_name": "speed", "data_type": "double", "event_time": False},
            {"topic": "b", "feed": "b", "ordinal": 1, "column_name": "id", "data_type": "string", "event_time": False},
            {"topic": "b", "feed": "b", "ordinal": 2, "column_name": "speed", "data_type": "string", "event_time": False},
            {"topic": "b", "feed": "b", "ordinal": 3, "column_name": "note", "data_type": "int", "event_time": False},
        ]
    )
    rows = [("a", '{"id":"1","speed":1.5}'), ("b", '{"id":"2","speed":"fast","note":3}'), ("a", '{"id":"3","speed":"1.5"}'), ("b", '{"id":"4","speed":2}')]
    msgs = spark.createDataFrame(
        [(None, v.encode(), t, 0, i, datetime(2024, 1, 1), 0) for i, (t, v) in enumerate(rows)], MESSAGE_SCHEMA
    )
    out = decode_records(msgs, feeds)
    assert dict(out.dtypes)["speed"] == "string" and dict(out.dtypes)["note"] == "int"
    got = {r["id"]: (r["speed"], r["note"]) for r in out.collect()}
    assert got == {"1": ("1.5", None), "2": ("fast", 3), "3": (None, None), "4": ("2", None)}


def test_readers_always_find_a_version_during_swaps(spark):
    import threading

    from roadlake.streaming.tables import VersionedDataset

    ds = VersionedDataset(spark, work_dir(spark, "swaps"))
    ds.commit(spark.createDataFrame([(0,)], "x int"))
    seen, stop = [], threading.Event()

    def poll():
        while not stop.is_set():
            seen.append(ds.version)

    reader = threading.Thread(target=poll)
    reader.start()
    for i in range(1, 12):
        ds.commit(spark.createDataFrame([(i,)], "x int"))
    stop.set()
    reader.join()
    assert seen and min(seen) >= 1 and seen == sorted(seen)
    assert [r["x"] for r in ds.read().collect()] == [11]


def test_text_after_an_object_is_a_problem(spark):
    # made-up payloads, some deliberately broken
    cases = {'{"id":"a"}': None, '{"id":"a"} junk': "invalid_json", '{"a":1,"a":2}': None, "[1]": "not_object", "": "empty", "nope": "invalid_json", '{"a":1},{"a":2}': "invalid_json", "7": "not_object"}
    df = spark.createDataFrame([(x,) for x in cases], "t string")
    assert {r["t"]: r["p"] for r in df.select("t", payload_problem("t").alias("p")).collect()} == cases


def test_dominant_trip_and_device_without_broadcasts(spark):
    from roadlake.operators.tracks import rebuild_tracks

    # made-up steps, nearly all of one trip
    steps = spark.range(20_000).selectExpr(
        "id AS step_id", "if(id % 100 = 0, id, 1) AS trip_id", "int(id) AS seq", "1 AS gap_s", "1 AS dlat_e6", "0 AS dlon_e6"
    )
    trips = spark.range(20_000).selectExpr(
        "id AS trip_id", "'d' AS device_id", "timestamp'2026-03-01 00:00:00' AS start_ts", "0L AS origin_lat_e6", "0L AS origin_lon_e6", "9L AS dest_lat_e6", "9L AS dest_lon_e6"
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = rebuild_tracks(steps, trips, chunk=1000)
        assert rows.count() == 20_000
        assert rows.where("trip_id = 1").agg(F.max("lat_e6")).first()[0] == 19_800
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_decoders_agree_on_what_an_object_is(spark):
    """One object and nothing after it; times need a date; epoch seconds keep their fraction."""
    # made-up payloads, some deliberately broken
    from roadlake.operators.quality import schema_drift, type_mismatches

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType())])
    none = (None, None)
    cases = {
        '{"id":"a"} junk': none,
        '{"id":"a"},{"id":"b"}': none,
        "{'id':'a'}": none,
        "null": none,
        '{"id":"a","id":"b"}': ("b", None),
        '{"id":"a","timestamp":"T10:00"}': ("a", None),
        '{"id":"a","timestamp":"10:00"}': ("a", None),
        '{"id":"a","timestamp":"1772841600"}': ("a", None),
        '{"id":"a","timestamp":1772841600.25}': ("a", "2026-03-07 00:00:00.25"),
        '{"id":"a","timestamp":"2026-03-07T05:30:00+05:30"}': ("a", "2026-03-07 00:00:00"),
    }
    df = spark.createDataFrame([("t", x.encode()) for x in cases], "topic string, value binary")
    decoded = df.select(payload_text("value").alias("x"), decode_json(payload_text("value"), schema).alias("d"))
    assert {r["x"]: (r["id"], r["time"]) for r in decoded.selectExpr("x", "d.id", "string(d.timestamp) AS time").collect()} == cases
    feeds = {"t": Feed("t", "test", schema)}
    drift = {tuple(r) for r in schema_drift(df, feeds).collect()}
    assert drift == {("t", "timestamp", "missing", 1)}
    catalog = spark.createDataFrame([("t", "id"), ("t", "timestamp")], "topic string, column_name string")
    assert {tuple(r) for r in type_mismatches(df, feeds, catalog).collect()} == {("t", "id", 6, 0), ("t", "timestamp", 5, 3)}
