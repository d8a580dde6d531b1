"""Decoding jobs: from message bytes to typed feed records.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
the ``feed_messages`` log and the ``feed_catalog`` table, and returns a
DataFrame.  The feed jobs run the real streaming path (topic stream, decode,
watermark, checkpointed Parquet sink) until the log is consumed, and return
the landed dataset read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.catalog import read_feeds
from roadlake.functions.payload import decode_json, location_pair, payload_text, unread_payload
from roadlake.operators.dedup import dedup_messages, dedup_records
from roadlake.operators.records import decode_feed, decode_records
from roadlake.session import use_utc, work_dir
from roadlake.sources import tables
from roadlake.sources.topics import TopicLog, read_topics_stream
from roadlake.streaming.ingest import Lake, read_landed, start_feed
from roadlake.streaming.sinks import run_until_done, to_parquet

AVAILABLE_NOW = {"availableNow": True}


def message_log(base: str) -> TopicLog:
    """The recorded topics of ``base`` as a topic log."""
    return TopicLog(path=tables.table_path(base, "feed_messages"))


def land_feed(spark: SparkSession, base: str, topic: str, schema=None, name: str | None = None) -> DataFrame:
    """Stream one topic into a fresh lake dataset until the log is consumed; read it back."""
    use_utc(spark)
    feed = read_feeds(spark, base)[topic]
    if schema is not None:
        feed = feed.with_schema(schema)
    lake = Lake(work_dir(spark, name or topic))
    run_until_done(start_feed(spark, message_log(base), feed, lake, trigger=AVAILABLE_NOW))
    return read_landed(spark, lake, feed)


def feed_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """The vehicle topic as its typed 10-column feed."""
    return land_feed(spark, base, "vehicle_data")


def feed_gps(spark: SparkSession, base: str) -> DataFrame:
    """The GPS topic as its typed 6-column feed (no position)."""
    return land_feed(spark, base, "gps_data")


def feed_traffic(spark: SparkSession, base: str) -> DataFrame:
    """The traffic-camera topic; the snapshot stays opaque text of any length."""
    return land_feed(spark, base, "traffic_data")


def feed_weather(spark: SparkSession, base: str) -> DataFrame:
    """The weather topic, humidity declared as a double so its float values survive."""
    return land_feed(spark, base, "weather_data")


def feed_emergency(spark: SparkSession, base: str) -> DataFrame:
    """The emergency topic; the string None stays a type, never NULL."""
    return land_feed(spark, base, "emergency_data")


def event_time_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle records with a 2-minute event-time watermark in front of a plain sink.

    The watermark drops nothing here: rows hours late, future-dated rows,
    repeats and NULL-time rows are all stored.
    """
    use_utc(spark)
    feed = read_feeds(spark, base)["vehicle_data"]
    msgs = read_topics_stream(spark, message_log(base), feed.topic)
    stream = decode_feed(msgs, feed).withWatermark(feed.time_col, feed.delay).select("id", "deviceID", "timestamp", "speed")
    root = work_dir(spark, "event_time_watermark")
    run_until_done(to_parquet(stream, f"{root}/data", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(stream.schema).parquet(f"{root}/data")


def topic_stream_source(spark: SparkSession, base: str, topic: str = "emergency_data") -> DataFrame:
    """Every message of one topic, read as a stream from the earliest offset, columns unchanged."""
    use_utc(spark)
    stream = read_topics_stream(spark, message_log(base), topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    root = work_dir(spark, "topic_stream_source")
    run_until_done(to_parquet(stream, f"{root}/data", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(stream.schema).parquet(f"{root}/data")


def payload_text_query(spark: SparkSession, base: str) -> DataFrame:
    """Message values as UTF-8 text, identified by topic, partition and offset."""
    return tables.messages(spark, base, spread_rows=True).select("topic", "partition", "offset", payload_text("value").alias("value_text"))


def json_decode(spark: SparkSession, base: str, topic: str = "weather_data") -> DataFrame:
    """Weather payloads parsed permissively into one struct under the declared schema."""
    use_utc(spark)
    feed = read_feeds(spark, base)[topic]
    return (
        tables.messages(spark, base, spread_rows=True)
        .where(F.col("topic") == topic)
        .select("partition", "offset", decode_json(payload_text("value"), feed.schema).alias("data"))
    )


def json_flatten(spark: SparkSession, base: str, topic: str = "weather_data") -> DataFrame:
    """Decoded weather payloads with every declared field lifted to its own column."""
    decoded = json_decode(spark, base, topic)
    feed = read_feeds(spark, base)[topic]
    return decoded.select("partition", "offset", *[F.col("data")[c].alias(c) for c in feed.columns])


CORRUPT_COLUMN = "corrupt_record"


def decode_with_corrupt_record(spark: SparkSession, base: str, topic: str = "emergency_data") -> DataFrame:
    """Emergency records plus the raw text of every payload that does not fit the schema."""
    use_utc(spark)
    feed = read_feeds(spark, base)[topic]
    rows = tables.messages(spark, base, spread_rows=True).where(F.col("topic") == topic)
    text = rows.select("partition", "offset", payload_text("value").alias("text"))
    decoded = text.select("*", decode_json("text", feed.schema).alias("data"))
    unread = unread_payload("text", F.col("data"), feed.schema).alias(CORRUPT_COLUMN)
    return decoded.select("partition", "offset", *[F.col("data")[c].alias(c) for c in feed.columns], unread)


def location_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Latitude and longitude of every positioned record, from its location text."""
    use_utc(spark)
    feeds = {t: f for t, f in read_feeds(spark, base).items() if f.has_location}
    recs = decode_records(tables.messages(spark, base, spread_rows=True), feeds, columns=["location"])
    pair = location_pair("location")
    return recs.select("topic", "partition", "offset", pair["latitude"].alias("latitude"), pair["longitude"].alias("longitude"))


def message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The first delivery of each distinct message, with how often it was delivered."""
    return dedup_messages(tables.messages(spark, base, spread_rows=True))


def all_records(spark: SparkSession, base: str, columns=None, topics=None) -> DataFrame:
    """Every message of every catalog topic (or of ``topics``) decoded under its topic's schema."""
    use_utc(spark)
    return decode_records(tables.messages(spark, base, spread_rows=True), read_feeds(spark, base), columns, topics)


def clean_records(spark: SparkSession, base: str, columns=None, topics=None) -> DataFrame:
    """One record per (topic, id), the earliest delivered: the clean input for analysis."""
    cols = None if columns is None else sorted(set(columns) | {"id"})
    return dedup_records(all_records(spark, base, cols, topics))


def record_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One decoded record per feed and record id, with the number of copies seen."""
    return clean_records(spark, base, ["id", "deviceID", "timestamp"]).select(
        "topic", "id", "partition", "offset", "deviceID", "timestamp", "copies"
    )


TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages, min("timestamp") AS first_broker_ts, max("timestamp") AS last_broker_ts
FROM feed_messages
GROUP BY topic, "partition"
"""


def topic_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, message count and broker-time span."""
    return (
        tables.messages(spark, base, spread_rows=True)
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_broker_ts"),
            F.max("timestamp").alias("last_broker_ts"),
        )
    )


MESSAGE_DEDUP_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY topic, key, value) AS deliveries,
         row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM feed_messages) WHERE rn = 1
"""

TOPIC_STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM feed_messages WHERE topic = 'emergency_data'
"""

PAYLOAD_TEXT_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value_text FROM feed_messages
"""
