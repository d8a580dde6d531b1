"""Analysis jobs over decoded feed records.

Every function takes ``(spark, base)`` and returns a DataFrame.  Most start
from the clean records (one per feed and record id, the earliest delivered);
the ones that measure delivery itself (throughput, lag, skew, heavy hitters)
count every delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.catalog import read_feeds
from roadlake.functions.payload import is_incident, location_pair, title_type, vehicle_name
from roadlake.operators import observations as obs
from roadlake.operators import rollups, sketches, state
from roadlake.operators.asof import asof_join
from roadlake.operators.graph import shortest_routes
from roadlake.operators.quality import lag_summary
from roadlake.operators.records import decode_feed
from roadlake.operators.scans import gap_sessions, late_against_watermark, nearest_rank, next_within
from roadlake.operators.squares import shared_squares
from roadlake.plans.feeds import all_records, clean_records
from roadlake.session import materialize, use_utc, work_dir
from roadlake.sources import fs, tables
from roadlake.streaming.tables import KeyedTable, VersionedDataset


def _clean_topic(spark, base, topic, columns):
    return clean_records(spark, base, ["id", *columns], topics=[topic])


def feeds_joined_by_observation(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per (device, event time) across the five feeds."""
    fields = {"id", "deviceID", "timestamp"} | {f for fs in obs.OBSERVATION_FIELDS.values() for f in fs}
    return obs.join_observations(clean_records(spark, base, sorted(fields)))


def observation_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per device: observations, those complete in all five feeds, and the share."""
    return obs.completeness(feeds_joined_by_observation(spark, base))


def _input_key(spark: SparkSession, base: str) -> str:
    """Names one state of the message log: its path, newest change, size and number of files."""
    path = tables.table_path(base, "feed_messages")
    return "@".join(map(str, (path, *fs.signature(spark, path))))


def device_latest_state(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Current vehicle state per device, kept in a table merged by device.

    The table is folded with ``max`` of (timestamp, broker time, id), so a
    rerun or a replayed batch leaves it unchanged and a new batch replaces a
    device's row only with a later record.  ``table`` is the folder of the
    table to maintain; without one, a new table is built.
    """
    vehicle = _clean_topic(spark, base, obs.VEHICLE, ["deviceID", "timestamp", "location", "speed"])
    updates = state.latest_vehicle_state(vehicle)
    current = KeyedTable(spark, table or work_dir(spark, "device_latest_state"), state.combine_latest_state)
    current.merge(updates, batch_key=_input_key(spark, base))
    return current.read().select("deviceID", "id", "timestamp", "location", "speed")


def incident_status_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """One row per incident with its latest status and type, merged by incident id.

    ``table`` is the folder of the table to maintain; without one, a new table
    is built.  Each state of the message log is merged once, and must hold
    only messages that earlier ones did not, since reports are counted.
    """
    emergency = _clean_topic(spark, base, obs.EMERGENCY, ["deviceID", "incidentID", "type", "timestamp", "status"])
    partials = state.incident_partials(emergency)
    current = KeyedTable(spark, table or work_dir(spark, "incident_status"), state.combine_incidents)
    current.merge(partials, batch_key=_input_key(spark, base))
    return state.incident_rows(current.read())


def vehicle_speed_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle speed per device and event-time hour: readings, mean, minimum and maximum."""
    return rollups.vehicle_speed_hourly(_clean_topic(spark, base, obs.VEHICLE, ["deviceID", "timestamp", "speed"]))


def weather_hourly_by_condition(spark: SparkSession, base: str) -> DataFrame:
    """Weather readings per event-time hour and reported condition (NULL its own group)."""
    cols = ["timestamp", "weatherCondition", "temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex"]
    return rollups.weather_hourly_by_condition(_clean_topic(spark, base, obs.WEATHER, cols))


def incidents_daily_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Incident reports and distinct incidents per UTC day, normalised type and status."""
    cols = ["timestamp", "type", "status", "incidentID"]
    return rollups.incidents_daily_by_type(_clean_topic(spark, base, obs.EMERGENCY, cols))


def device_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Each device's records per UTC day and feed, with first and last report times."""
    return rollups.device_daily_rollup(clean_records(spark, base, ["deviceID", "timestamp"]))


def camera_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Every traffic record with its camera's registry details (NULL for unknown cameras)."""
    use_utc(spark)
    feeds = read_feeds(spark, base)
    traffic = decode_feed(tables.messages(spark, base, spread_rows=True), feeds[obs.TRAFFIC], keep=("partition", "offset")).select(
        "partition", "offset", "id", "cameraID"
    )
    cams = tables.cameras(spark, base).select(
        F.col("camera_id").alias("cameraID"),
        "road_name",
        F.col("latitude").alias("camera_lat"),
        F.col("longitude").alias("camera_lon"),
        "active",
        F.lit(True).alias("known"),
    )
    joined = traffic.join(cams, "cameraID", "left")
    return joined.select(
        "partition", "offset", "id", "cameraID", F.coalesce("known", F.lit(False)).alias("known"),
        "road_name", "camera_lat", "camera_lon", "active",
    )


def vehicle_registry_check(spark: SparkSession, base: str) -> DataFrame:
    """Per device: records, whether the registry knows it, and records disagreeing with it.

    Records are first counted per (device, make, model, year), so the join
    with the registry sees a few rows per device instead of every record.
    """
    vehicle = _clean_topic(spark, base, obs.VEHICLE, ["deviceID", "make", "model", "year"]).where(F.col("deviceID").isNotNull())
    combos = vehicle.groupBy("deviceID", "make", "model", "year").agg(F.count(F.lit(1)).alias("n"))
    reg = tables.devices(spark, base).select(
        F.col("device_id").alias("deviceID"),
        F.col("make").alias("reg_make"),
        F.col("model").alias("reg_model"),
        F.col("model_year").alias("reg_year"),
        F.lit(True).alias("in_registry"),
    )
    j = combos.join(reg, "deviceID", "left")
    mismatch = (
        F.coalesce(F.lower(F.trim("make")) != F.lower(F.trim("reg_make")), F.lit(False))
        | F.coalesce(F.col("model") != F.col("reg_model"), F.lit(False))
        | F.coalesce(F.col("year") != F.col("reg_year"), F.lit(False))
    )
    return j.groupBy("deviceID").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.coalesce(F.max("in_registry"), F.lit(False)).alias("in_registry"),
        F.when(F.max("in_registry"), F.sum(F.when(mismatch, F.col("n")).otherwise(0))).cast("bigint").alias("mismatched"),
    )


def weather_asof_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle record with the same device's latest weather reading up to ten minutes earlier."""
    recs = clean_records(spark, base, ["deviceID", "timestamp", "temperature", "weatherCondition"], topics=[obs.VEHICLE, obs.WEATHER])
    keyed = materialize(recs.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull()))
    vehicle = keyed.where(F.col("topic") == obs.VEHICLE).select("deviceID", "timestamp", F.col("id").alias("vehicle_id"))
    weather = keyed.where(F.col("topic") == obs.WEATHER).select(
        "deviceID", "timestamp", F.col("id").alias("weather_id"), "temperature", "weatherCondition"
    )
    return asof_join(vehicle, weather, "deviceID", "timestamp", 600, "weather_id", ["temperature", "weatherCondition"], "vehicle_id")


def top_devices_per_topic(spark: SparkSession, base: str) -> DataFrame:
    """The ten devices with most records in each topic."""
    recs = clean_records(spark, base, ["deviceID"]).where(F.col("deviceID").isNotNull())
    counts = recs.groupBy("topic", "deviceID").agg(F.count(F.lit(1)).alias("records"))
    top = sketches.top_k_per_group(counts, "topic", [F.col("records").desc(), F.col("deviceID")], 10, slice_key="deviceID")
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "deviceID", "records")


def approx_distinct_devices_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reporting devices per event-time hour, every delivery counted."""
    recs = all_records(spark, base, ["deviceID", "timestamp"])
    recs = recs.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
    return sketches.approx_distinct(recs, [rollups.hour_of().alias("hour")], "deviceID", 0.01, "devices")


def approx_speed_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of vehicle speed per device."""
    vehicle = _clean_topic(spark, base, obs.VEHICLE, ["deviceID", "speed"])
    vehicle = vehicle.where(F.col("deviceID").isNotNull() & F.col("speed").isNotNull())
    return sketches.approx_percentiles(vehicle, ["deviceID"], "speed", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def heavy_hitter_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices sending at least five percent of all records (every delivery counts)."""
    recs = all_records(spark, base, ["deviceID"]).where(F.col("deviceID").isNotNull())
    return sketches.heavy_hitters(recs.select("deviceID"), "deviceID", 0.05)


def stratified_message_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of messages, each chosen with probability ``fraction`` within its topic."""
    msgs = tables.messages(spark, base, spread_rows=True)
    return sketches.bernoulli_sample(msgs, fraction, seed, ["topic", "partition", "offset"]).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def device_clock_skew(spark: SparkSession, base: str) -> DataFrame:
    """Per device: records dated after their broker time and the largest lead."""
    return rollups.clock_skew(all_records(spark, base, ["deviceID", "timestamp"]))


def incident_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from an incident's first Active report to its first Resolved report after that."""
    em = _clean_topic(spark, base, obs.EMERGENCY, ["deviceID", "incidentID", "type", "timestamp", "status"])
    em = materialize(em.where(F.col("incidentID").isNotNull() & F.col("timestamp").isNotNull() & is_incident("type")))
    first_active = (
        em.where(F.col("status") == "Active")
        .groupBy("incidentID")
        .agg(F.min(F.struct("timestamp", "id", "deviceID", title_type("type").alias("type"))).alias("a"))
        .select("incidentID", F.col("a.timestamp").alias("first_active"), F.col("a.deviceID").alias("deviceID"), F.col("a.type").alias("type"))
    )
    resolved = em.where(F.col("status") == "Resolved").select("incidentID", F.col("timestamp").alias("resolved_ts"))
    matched = (
        resolved.join(first_active, "incidentID")
        .where(F.col("resolved_ts") >= F.col("first_active"))
        .groupBy("incidentID")
        .agg(F.min("resolved_ts").alias("resolved_at"))
    )
    out = first_active.join(matched, "incidentID")
    return out.select(
        "incidentID", "deviceID", "type", "first_active", "resolved_at",
        ((F.unix_micros("resolved_at") - F.unix_micros("first_active")) / F.lit(1_000_000.0)).alias("response_s"),
    )


def message_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: delay from event time to broker time, with exact nearest-rank p50 and p99."""
    recs = materialize(all_records(spark, base, ["timestamp"]).select("topic", "timestamp", "broker_ts"))
    summary = lag_summary(recs)
    lag_us = recs.select("topic", (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).alias("lag_us"))
    ranks = nearest_rank(lag_us, ["topic"], "lag_us", [50, 99])
    pivot = ranks.groupBy("topic").agg(
        F.max(F.when(F.col("pct") == 50, F.col("value"))).alias("p50_us"),
        F.max(F.when(F.col("pct") == 99, F.col("value"))).alias("p99_us"),
    )
    out = summary.join(pivot, "topic", "left")
    return out.select(
        "topic", "records", "null_time",
        (F.col("p50_us") / F.lit(1_000_000.0)).alias("p50_lag_s"),
        (F.col("p99_us") / F.lit(1_000_000.0)).alias("p99_lag_s"),
        "max_lag_s", "over_2min", "negative",
    )


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Records behind their topic's 2-minute watermark on arrival, with how far behind."""
    recs = all_records(spark, base, ["id", "timestamp"])
    # five topics are five very large keys, so the ordered scan runs per
    # (topic, broker-time minute); the carried table has one row per minute
    marked = late_against_watermark(
        recs, "topic", ["broker_ts", "partition", "offset"], "timestamp", 120, F.date_trunc("minute", "broker_ts")
    )
    return marked.where("late").select(
        "topic", "partition", "offset", "id", "timestamp", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)).alias("behind_s"),
    )


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Late records written to their own side dataset; the lake keeps every record."""
    side = VersionedDataset(spark, work_dir(spark, "late_rows"))
    side.commit(late_rows(spark, base))
    return side.read()


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Activity sessions per device, split by more than ten minutes of silence."""
    vehicle = _clean_topic(spark, base, obs.VEHICLE, ["deviceID", "timestamp", "speed"])
    vehicle = vehicle.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull()).select("deviceID", "timestamp", "speed")
    # minute buckets: a device holding a large share of all records still
    # puts at most one minute of its records in one window task
    numbered = gap_sessions(vehicle, "deviceID", "timestamp", 600, F.date_trunc("minute", "timestamp"))
    return numbered.groupBy("deviceID", "session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.avg("speed").alias("avg_speed"),
    ).drop("session")


# Largest plausible speed of a road vehicle in km/h; readings above are outliers.
MAX_PLAUSIBLE_SPEED_KMH = 200.0


def speed_outlier_report(spark: SparkSession, base: str, max_speed: float = MAX_PLAUSIBLE_SPEED_KMH) -> DataFrame:
    """Per device and speed feed (vehicle, GPS): readings, implausible ones and the largest speed.

    A reading is implausible when it is negative or above ``max_speed``;
    nothing is removed from the lake, this only reports where it happens.
    """
    recs = clean_records(spark, base, ["deviceID", "speed"], topics=[obs.VEHICLE, obs.GPS])
    recs = recs.where(F.col("deviceID").isNotNull() & F.col("speed").isNotNull())
    bad = (F.col("speed") < 0) | (F.col("speed") > F.lit(max_speed))
    return recs.groupBy("deviceID", "topic").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(bad, True)).alias("outliers"),
        F.max("speed").alias("max_speed"),
    )


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Registered devices with no record in any feed: who is not reporting."""
    seen = clean_records(spark, base, ["deviceID"]).where(F.col("deviceID").isNotNull()).select("deviceID").distinct()
    reg = tables.devices(spark, base).select("device_id", "vehicle_type", "registered_at")
    return reg.join(seen, reg["device_id"] == seen["deviceID"], "left_anti")


def camera_passes_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Traffic records and distinct devices per registered camera and event-time hour.

    Records are the clean traffic records with a known camera, device and
    time; the camera side of the traffic density map.  Counting runs before
    the registry join, so the join sees one row per camera and hour.
    """
    traffic = _clean_topic(spark, base, obs.TRAFFIC, ["deviceID", "cameraID", "timestamp"])
    traffic = traffic.where(F.col("cameraID").isNotNull() & F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
    counts = traffic.groupBy("cameraID", rollups.hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("passes"), F.countDistinct("deviceID").alias("devices")
    )
    cams = tables.cameras(spark, base).select(F.col("camera_id").alias("cameraID"), "road_name")
    return counts.join(cams, "cameraID").select("cameraID", "road_name", "hour", "passes", "devices")


def camera_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of cameras: how long vehicles take that are seen at one and within ten minutes next at the other."""
    traffic = _clean_topic(spark, base, obs.TRAFFIC, ["deviceID", "timestamp", "cameraID"])
    seen = materialize(traffic.where("deviceID IS NOT NULL AND timestamp IS NOT NULL AND cameraID IS NOT NULL").select("deviceID", "timestamp", "id", "cameraID"))
    moves = next_within(seen, "deviceID", ["timestamp", "id"], 600, "cameraID").where("cameraID <> next_cameraID")
    pair = ["from_camera", "to_camera"]
    micros = F.round(F.col("seconds") * 1_000_000).cast("long")
    passages = materialize(moves.select(F.col("cameraID").alias(pair[0]), F.col("next_cameraID").alias(pair[1]), "deviceID", micros.alias("micros")))
    seconds = lambda c: F.col(c) / F.lit(1_000_000.0)
    counts = passages.groupBy(*pair).agg(F.count("*").alias("passages"), F.count_distinct("deviceID").alias("devices"), F.min("micros").alias("least"))
    return counts.join(nearest_rank(passages, pair, "micros", [50]), pair).select(
        *pair, "passages", "devices", seconds("least").alias("min_s"), seconds("value").alias("median_s")
    )


def camera_reach(spark: SparkSession, base: str, most_s: int = 900) -> DataFrame:
    """Per pair of cameras: the least time from one to the other, also through further cameras, if within ``most_s``.

    A stretch between two neighbouring cameras takes its median travel time.
    """
    cost = F.round(F.col("median_s") * 1_000_000).cast("long")
    links = camera_travel_times(spark, base).select(F.col("from_camera").alias("source"), F.col("to_camera").alias("target"), cost.alias("cost"))
    routes = shortest_routes(links, most_s * 1_000_000)
    return routes.select(F.col("source").alias("from_camera"), F.col("target").alias("to_camera"), (F.col("cost") / F.lit(1_000_000.0)).alias("total_s"))


def open_speed_map(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle speeds per month and square of the map, for open data: no figure rests on fewer than five vehicles.

    Coordinates are read as decimals, so that a place on the edge of a square
    falls where its digits say.
    """
    vehicle = _clean_topic(spark, base, obs.VEHICLE, ["deviceID", "timestamp", "location", "speed"])
    place = F.from_json("location", "array<decimal(30,18)>")
    readings = vehicle.where(location_pair("location").isNotNull()).select(
        F.trunc("timestamp", "month").alias("month"), vehicle_name("deviceID").alias("vehicle"), "speed", place[0].alias("lat"), place[1].alias("lon")
    )
    return shared_squares(materialize(readings.dropna()), "month")
