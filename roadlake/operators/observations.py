"""Observations: the five feed records of one device at one instant, joined.

Records of the five feeds share ``(deviceID, timestamp)`` but nothing else
(each has its own id), so the wide observation row is built with one grouped
aggregation over the union of clean records, not with four joins: each feed's
values come from a conditional ``min`` over ``struct(id, values...)``, which
picks the record with the smallest id.  One shuffle on the observation key;
the key is (device, instant), so a device that sends a large share of all
records spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VEHICLE = "vehicle_data"
GPS = "gps_data"
TRAFFIC = "traffic_data"
WEATHER = "weather_data"
EMERGENCY = "emergency_data"
FEED_TOPICS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)

# Values taken from each feed into the observation row.
OBSERVATION_FIELDS = {
    VEHICLE: ["speed", "location"],
    GPS: ["speed"],
    TRAFFIC: ["cameraID", "location"],
    WEATHER: ["temperature", "weatherCondition", "airQualityIndex", "location"],
    EMERGENCY: ["type", "status", "location"],
}


def _pick(topic: str, fields: list[str]):
    return F.min(F.when(F.col("topic") == topic, F.struct(F.col("id"), *[F.col(f) for f in fields]))).alias(topic)


def join_observations(records: DataFrame) -> DataFrame:
    """One row per (deviceID, timestamp) found in any feed, from clean (deduplicated) records."""
    keyed = records.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
    wide = keyed.groupBy("deviceID", "timestamp").agg(*[_pick(t, f) for t, f in OBSERVATION_FIELDS.items()])
    feeds = sum(F.col(t).isNotNull().cast("int") for t in FEED_TOPICS)
    return wide.select(
        "deviceID",
        "timestamp",
        F.col(VEHICLE)["speed"].alias("vehicle_speed"),
        F.col(GPS)["speed"].alias("gps_speed"),
        F.col(TRAFFIC)["cameraID"].alias("cameraID"),
        F.col(WEATHER)["temperature"].alias("temperature"),
        F.col(WEATHER)["weatherCondition"].alias("weatherCondition"),
        F.col(WEATHER)["airQualityIndex"].alias("airQualityIndex"),
        F.col(EMERGENCY)["type"].alias("incident_type"),
        F.col(EMERGENCY)["status"].alias("incident_status"),
        F.coalesce(
            F.col(VEHICLE)["location"],
            F.col(TRAFFIC)["location"],
            F.col(WEATHER)["location"],
            F.col(EMERGENCY)["location"],
        ).alias("location"),
        feeds.cast("int").alias("feeds"),
    )


def completeness(observations: DataFrame, feed_count: int = len(FEED_TOPICS)) -> DataFrame:
    """Per device: observations, those complete in every feed, and their share."""
    return (
        observations.groupBy("deviceID")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count(F.when(F.col("feeds") == feed_count, True)).alias("complete"),
        )
        .withColumn("completeness", F.col("complete") / F.col("observations"))
    )
