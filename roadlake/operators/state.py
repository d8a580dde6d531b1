"""Current-state tables: latest vehicle state per device, incident status per incident.

Both reduce records to one row per key with associative combiners (``max`` of
an ordering struct, ``min``/``max`` of times, sums of counts), so the same
function folds a new batch into the stored table and builds it from scratch.
The grouped aggregations run partially on the map side, so a device or
incident with a large share of all records is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.payload import is_incident, title_type


def latest_vehicle_state(vehicle: DataFrame) -> DataFrame:
    """Per device, the record with the greatest timestamp (ties: later broker time, larger id).

    Input columns: deviceID, timestamp, broker_ts, id, location, speed.
    """
    best = F.max(F.struct("timestamp", "broker_ts", "id", "location", "speed")).alias("s")
    return (
        vehicle.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("deviceID")
        .agg(best)
        .select(
            "deviceID",
            F.col("s.id").alias("id"),
            F.col("s.timestamp").alias("timestamp"),
            F.col("s.location").alias("location"),
            F.col("s.speed").alias("speed"),
            F.col("s.broker_ts").alias("broker_ts"),
        )
    )


def combine_latest_state(rows: DataFrame) -> DataFrame:
    """Merge stored and new latest-state rows: keep the later record per device."""
    return latest_vehicle_state(rows)


def incident_partials(emergency: DataFrame) -> DataFrame:
    """Per incident: its latest report and first/last report times and report count.

    Reports without incident id, or whose type is NULL or the string None in
    any case or padding, are not incidents.
    """
    rows = emergency.where(F.col("incidentID").isNotNull() & is_incident("type"))
    return rows.groupBy("incidentID").agg(
        F.max(F.struct("timestamp", "broker_ts", "id", "deviceID", title_type("type").alias("type"), "status")).alias("latest"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_reported"),
        F.count(F.lit(1)).alias("reports"),
    )


def combine_incidents(partials: DataFrame) -> DataFrame:
    """Merge stored and new per-incident partial aggregates."""
    return partials.groupBy("incidentID").agg(
        F.max("latest").alias("latest"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
        F.sum("reports").alias("reports"),
    )


def incident_rows(partials: DataFrame) -> DataFrame:
    return partials.select(
        "incidentID",
        F.col("latest.deviceID").alias("deviceID"),
        F.col("latest.type").alias("type"),
        F.col("latest.status").alias("status"),
        "first_reported",
        "last_reported",
        F.col("reports").cast("bigint").alias("reports"),
    )
