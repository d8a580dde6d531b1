"""Jobs that turn emergency reports into events and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import read_feeds
from roadlake.functions.payload import decode_json, is_incident, location_pair, payload_text, title_type
from roadlake.operators.events import group_events
from roadlake.operators.nearby import readings_near
from roadlake.operators.observations import EMERGENCY, VEHICLE
from roadlake.operators.produce import JSON_OPTIONS
from roadlake.operators.records import decode_feed
from roadlake.operators.scans import nearest_rank
from roadlake.operators.spatial import nearest_points
from roadlake.operators.tracks import EARTH_RADIUS_M
from roadlake.plans.feeds import AVAILABLE_NOW, clean_records, message_log
from roadlake.session import materialize, use_utc, work_dir
from roadlake.sources import tables
from roadlake.sources.topics import TopicLog, publish_batch, read_topics_batch, read_topics_stream
from roadlake.streaming.sinks import run_until_done

ALERTS = "incident_alerts"
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("incidentID", T.StringType()),
        T.StructField("deviceID", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)


def incident_event_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per emergency report: the event that it describes, with the event's time span and number of reports.

    Reports of one type within 500 m and ten minutes of each other describe the
    same event, and so do those that others connect.
    """
    records = clean_records(spark, base, ["type", "timestamp", "location"], topics=[EMERGENCY])
    place = location_pair("location")
    reports = records.where(is_incident("type") & F.col("timestamp").isNotNull()).select("id", title_type("type").alias("type"), "timestamp", place.alias("place"))
    reports = materialize(reports.where("place IS NOT NULL").select("id", "type", "timestamp", "place.latitude", "place.longitude"))
    known = materialize(group_events(reports, "type").join(reports, "id").select("id", "event_id", "type", "timestamp"))
    events = known.groupBy("event_id").agg(F.min("timestamp").alias("event_start"), F.max("timestamp").alias("event_end"), F.count("*").alias("reports"))
    return known.join(events, "event_id").select("id", "event_id", "type", "event_start", "event_end", "reports")


def start_alerts(reports: DataFrame, cameras: DataFrame, log: TopicLog, checkpoint: str, trigger: dict | None = None):
    """Start a stream that sends one alert per active incident report to the topic ``incident_alerts``.

    ``reports`` is the stream of decoded emergency records.  Which ids have been
    alerted is kept with the stream's state for good, so a report that is
    delivered again, however late, raises no second alert.  On a large stream
    let Spark keep that state in RocksDB.
    """
    due = reports.where(F.col("id").isNotNull() & (F.col("status") == "Active") & is_incident("type")).dropDuplicates(["id"])
    active = cameras.where("active").select("camera_id", "latitude", "longitude")

    def send(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.withColumns({"type": title_type("type"), "place": location_pair("location")}))
        near = nearest_points(rows.select("id", "place.latitude", "place.longitude"), "id", active, "camera_id", EARTH_RADIUS_M)
        alerts = rows.join(near.withColumnRenamed("distance", "distance_m"), "id")
        value = F.to_json(F.struct(*ALERT_SCHEMA.names), JSON_OPTIONS).cast("binary").alias("value")
        publish_batch(alerts.select(F.lit(ALERTS).alias("topic"), F.col("id").cast("binary").alias("key"), value), log, batch_id)

    writer = due.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def incident_alert_feed(spark: SparkSession, base: str, source: TopicLog | None = None, root: str | None = None) -> DataFrame:
    """One alert per active incident report, with the nearest traffic camera, read back from the alerts' topic.

    The stream is stopped and started again once; it neither repeats nor loses
    an alert.  ``root`` is the folder of an alert feed to continue.
    """
    use_utc(spark)
    root = root or work_dir(spark, "alerts")
    log, feed = TopicLog(path=f"{root}/topics"), read_feeds(spark, base)[EMERGENCY]
    for _ in range(2):
        reports = decode_feed(read_topics_stream(spark, source or message_log(base), EMERGENCY), feed)
        run_until_done(start_alerts(reports, tables.cameras(spark, base), log, f"{root}/checkpoint", AVAILABLE_NOW))
    sent = read_topics_batch(spark, log, ALERTS).select(decode_json(payload_text("value"), ALERT_SCHEMA).alias("alert"))
    return sent.select("alert.*")


def incident_traffic_impact(spark: SparkSession, base: str, metres: float = 1000, seconds: float = 1800) -> DataFrame:
    """Per incident: how many vehicle speeds were read near it, and their median, before and after its first report."""
    records = clean_records(spark, base, ["timestamp", "location", "incidentID", "type", "status", "speed"], topics=[EMERGENCY, VEHICLE])
    records = records.withColumn("place", location_pair("location")).where("timestamp IS NOT NULL AND place IS NOT NULL")
    records = materialize(records.select("topic", "id", "timestamp", "place.*", "incidentID", "type", "status", "speed"))
    active = records.where((F.col("topic") == EMERGENCY) & F.col("incidentID").isNotNull() & (F.col("status") == "Active") & is_incident("type"))
    first = F.min(F.struct("timestamp", "id", "latitude", "longitude", title_type("type").alias("type"))).alias("first")
    incidents = materialize(active.groupBy("incidentID").agg(first).select("incidentID", "first.*"))
    speeds = records.where((F.col("topic") == VEHICLE) & F.col("speed").isNotNull())
    near = materialize(readings_near(incidents, "incidentID", speeds, "speed", metres, seconds))
    side = ["incidentID", "after"]
    found = near.groupBy(*side).agg(F.count("*").alias("readings")).join(nearest_rank(near, side, "speed", [50], width=1), side)
    sides, columns = {"before": ~F.col("after"), "after": F.col("after")}, []
    for name, chosen in sides.items():
        columns += [F.max(F.when(chosen, F.col("readings"))).alias(f"readings_{name}"), F.max(F.when(chosen, F.col("value"))).alias(f"median_{name}")]
    out = incidents.join(found.groupBy("incidentID").agg(*columns), "incidentID", "left").fillna(0, ["readings_before", "readings_after"])
    return out.select("incidentID", "type", F.col("timestamp").alias("reported_at"), *[f"{what}_{name}" for what in ("readings", "median") for name in sides])
