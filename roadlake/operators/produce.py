"""From rebuilt trip steps to feed records and keyed JSON messages.

``split_observations`` turns each kept step (one observation) into the five
feed records in one projection: the five record structs are built side by
side and ``inline`` emits them, so the step is computed once, not once per
feed.  Record ids are MD5 of ``'<topic>:<step_id>'``, stable across reruns
where a random UUID would not be.

``encode_records`` renders each record as a message: key = id as UTF-8,
value = the record's declared columns, in declared order, as UTF-8 JSON with
NULLs written out and timestamps to the microsecond without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import Feed

# Constant values the producer puts in every record of a feed.
DIRECTION = "North-East"
SNAPSHOT = "Base64EncodedString"
DESCRIPTION = "Description of the incident"
DEFAULT_VEHICLE_TYPE = "private"

# Columns of a split record, the union of the five feeds.
RECORD_COLUMNS = [
    ("feed", T.StringType()), ("id", T.StringType()), ("deviceID", T.StringType()), ("timestamp", T.TimestampType()),
    ("location", T.ArrayType(T.DoubleType())), ("speed", T.DoubleType()), ("direction", T.StringType()),
    ("make", T.StringType()), ("model", T.StringType()), ("year", T.IntegerType()), ("fuelType", T.StringType()),
    ("vehicleType", T.StringType()), ("cameraID", T.StringType()), ("snapshot", T.StringType()),
    ("temperature", T.DoubleType()), ("weatherCondition", T.StringType()), ("precipitation", T.DoubleType()),
    ("windSpeed", T.DoubleType()), ("humidity", T.DoubleType()), ("airQualityIndex", T.DoubleType()),
    ("incidentID", T.StringType()), ("type", T.StringType()), ("status", T.StringType()), ("description", T.StringType()),
]

# JSON rendering of records: NULL fields kept, timestamps to the microsecond, no zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def record_id(topic: str, key: str = "step_id"):
    return F.md5(F.concat(F.lit(f"{topic}:"), F.col(key).cast("string")))


def _record(feed: str, values: dict) -> F.Column:
    fields = []
    for name, dtype in RECORD_COLUMNS:
        if name == "feed":
            v = F.lit(feed)
        else:
            v = values.get(name, F.lit(None))
        fields.append(v.cast(dtype).alias(name))
    return F.struct(*fields)


def split_observations(steps: DataFrame, devices: DataFrame) -> DataFrame:
    """Five feed records per observation.

    ``steps``: step_id, device_id, event_ts, latitude, longitude and the step
    readings.  ``devices``: the registry (make, model, model_year, fuel_type,
    vehicle_type per device_id).
    """
    reg = devices.select(
        "device_id",
        F.col("make").alias("_make"),
        F.col("model").alias("_model"),
        F.col("model_year").alias("_year"),
        F.col("fuel_type").alias("_fuel"),
        F.col("vehicle_type").alias("_vtype"),
    )
    rows = steps.join(reg, "device_id", "left")
    location = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.array("latitude", "longitude"))
    common = {"deviceID": F.col("device_id"), "timestamp": F.col("event_ts")}
    located = {**common, "location": location}
    records = F.array(
        _record("vehicle", {
            **located, "id": record_id("vehicle_data"), "speed": F.col("vehicle_speed"), "direction": F.lit(DIRECTION),
            "make": F.col("_make"), "model": F.col("_model"), "year": F.col("_year"), "fuelType": F.col("_fuel"),
        }),
        _record("gps", {
            **common, "id": record_id("gps_data"), "speed": F.col("gps_speed"), "direction": F.lit(DIRECTION),
            "vehicleType": F.coalesce(F.col("_vtype"), F.lit(DEFAULT_VEHICLE_TYPE)),
        }),
        _record("traffic", {
            **located, "id": record_id("traffic_data"), "cameraID": F.col("camera_id"), "snapshot": F.lit(SNAPSHOT),
        }),
        _record("weather", {
            **located, "id": record_id("weather_data"), "temperature": F.col("temperature"),
            "weatherCondition": F.col("weather_condition"), "precipitation": F.col("precipitation"),
            "windSpeed": F.col("wind_speed"), "humidity": F.col("humidity"), "airQualityIndex": F.col("air_quality_index"),
        }),
        _record("emergency", {
            **located, "id": record_id("emergency_data"), "incidentID": record_id("incident"),
            "type": F.col("incident_type"), "status": F.col("incident_status"), "description": F.lit(DESCRIPTION),
        }),
    )
    return rows.select(F.inline(records))


def encode_records(records: DataFrame, feeds: dict[str, Feed], topic_col: str = "topic") -> DataFrame:
    """``topic, key, value`` messages: key = id bytes, value = the feed's columns as JSON."""
    value = None
    for topic in sorted(feeds):
        cols = feeds[topic].columns
        js = F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)
        value = F.when(F.col(topic_col) == topic, js) if value is None else value.when(F.col(topic_col) == topic, js)
    return records.select(
        F.col(topic_col).alias("topic"),
        F.col("id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
