"""Trip jobs: rebuild tracks from reported steps, summarize them, and produce feeds.

Every function takes ``(spark, base)`` with ``base`` holding the ``trips``,
``trip_steps``, ``devices`` and ``cameras`` tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.catalog import standard_feeds
from roadlake.operators import tracks as tr
from roadlake.operators.produce import encode_records, split_observations
from roadlake.operators.scans import nearest_rank
from roadlake.operators.spatial import nearest_points
from roadlake.session import materialize, use_utc, work_dir
from roadlake.sources import tables
from roadlake.sources.topics import TopicLog, publish, read_topics_batch


def rebuilt(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tr.rebuild_tracks(tables.trip_steps(spark, base), tables.trips(spark, base))


def track_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Each step's event time: trip start plus the running sum of gaps."""
    return rebuilt(spark, base).select("step_id", "trip_id", "seq", "event_ts")


def track_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each step's position by dead reckoning from the trip origin."""
    return rebuilt(spark, base).select("step_id", "trip_id", "seq", "lat_e6", "lon_e6", "latitude", "longitude")


def kept_steps(spark: SparkSession, base: str) -> DataFrame:
    return tr.until_arrival(rebuilt(spark, base))


def track_until_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Each trip's steps before its first step at or past the destination."""
    return kept_steps(spark, base).select("step_id", "trip_id", "seq", "event_ts", "latitude", "longitude")


def trip_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per trip: steps reported and kept, arrival, time span, last known position and duration."""
    use_utc(spark)
    trips = tables.trips(spark, base)
    steps = tables.trip_steps(spark, base)
    total = steps.groupBy("trip_id").agg(F.count(F.lit(1)).alias("steps_total"))
    marked = tr.mark_arrival(tr.rebuild_tracks(steps, trips))
    per_trip = marked.groupBy("trip_id").agg(
        F.count(F.when(F.col("kept"), True)).alias("steps_kept"),
        F.max("trip_arrived").alias("arrived"),
        F.min(F.when(F.col("kept"), F.col("event_ts"))).alias("first_ts"),
        F.max(F.when(F.col("kept"), F.col("event_ts"))).alias("last_ts"),
        F.max(F.when(F.col("kept"), F.struct("seq", "step_id", "latitude", "longitude"))).alias("_last"),
    )
    out = trips.select("trip_id", "device_id", "start_ts").join(total, "trip_id", "left").join(per_trip, "trip_id", "left")
    return out.select(
        "trip_id",
        "device_id",
        F.coalesce("steps_total", F.lit(0)).cast("bigint").alias("steps_total"),
        F.coalesce("steps_kept", F.lit(0)).cast("bigint").alias("steps_kept"),
        F.coalesce("arrived", F.lit(False)).alias("arrived"),
        "first_ts",
        "last_ts",
        F.col("_last.latitude").alias("end_lat"),
        F.col("_last.longitude").alias("end_lon"),
        F.floor((F.unix_micros("last_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)).cast("bigint").alias("duration_s"),
    )


def trip_distance(spark: SparkSession, base: str) -> DataFrame:
    """Great-circle length of each trip's kept path from its origin, and its average speed."""
    use_utc(spark)
    trips = tables.trips(spark, base)
    kept = tr.until_arrival(tr.rebuild_tracks(tables.trip_steps(spark, base), trips))
    located = F.col("lat_e6").isNotNull() & F.col("lon_e6").isNotNull()
    per_trip = kept.groupBy("trip_id").agg(
        F.sum(F.when(located, tr.step_length_km(kept))).alias("distance_km"), F.max("event_ts").alias("last_ts")
    )
    out = trips.select("trip_id", "start_ts").join(per_trip, "trip_id", "left")
    hours = (F.unix_micros("last_ts") - F.unix_micros("start_ts")) / F.lit(3_600_000_000.0)
    dist = F.coalesce("distance_km", F.lit(0.0))
    return out.select(
        "trip_id",
        dist.alias("distance_km"),
        F.when(hours.isNotNull() & (hours != 0), dist / hours).alias("avg_speed_kmh"),
    )


def nearest_camera(spark: SparkSession, base: str) -> DataFrame:
    """For each kept step, the nearest active camera and its distance in metres."""
    active = tables.cameras(spark, base).where(F.col("active")).select("camera_id", "latitude", "longitude")
    steps = materialize(kept_steps(spark, base).select("step_id", "latitude", "longitude"))
    return nearest_points(steps, "step_id", active, "camera_id", tr.EARTH_RADIUS_M).withColumnRenamed("distance", "distance_m")


def trip_route_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Per trip: kept steps with a position and their largest distance from the straight route.

    The straight route is the great circle through the trip's origin and
    destination; a large deviation flags detours and vehicles that turn back.
    Trips without a positioned kept step get NULL.
    """
    use_utc(spark)
    trips = tables.trips(spark, base)
    kept = tr.until_arrival(tr.rebuild_tracks(tables.trip_steps(spark, base), trips))
    located = kept.where(F.col("lat_e6").isNotNull() & F.col("lon_e6").isNotNull())
    dev = tr.cross_track_m(
        F.col("latitude"), F.col("longitude"),
        F.col("origin_lat_e6") / F.lit(1_000_000.0), F.col("origin_lon_e6") / F.lit(1_000_000.0),
        F.col("dest_lat_e6") / F.lit(1_000_000.0), F.col("dest_lon_e6") / F.lit(1_000_000.0),
    )
    per_trip = located.groupBy("trip_id").agg(F.count(F.lit(1)).alias("positioned_steps"), F.max(dev).alias("max_deviation_m"))
    return trips.select("trip_id").join(per_trip, "trip_id", "left").select(
        "trip_id", F.coalesce("positioned_steps", F.lit(0)).cast("bigint").alias("positioned_steps"), "max_deviation_m"
    )


def track_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Kept steps and distinct devices per 0.01-degree cell and hour."""
    steps = kept_steps(spark, base).where(
        F.col("lat_e6").isNotNull() & F.col("lon_e6").isNotNull() & F.col("event_ts").isNotNull()
    )
    return steps.groupBy(
        tr.grid_cell("lat_e6").alias("cell_lat"),
        tr.grid_cell("lon_e6").alias("cell_lon"),
        F.date_trunc("hour", "event_ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("steps"), F.countDistinct("device_id").alias("devices"))


def split_observations_query(spark: SparkSession, base: str) -> DataFrame:
    """Five feed records for each kept step, sharing device, time and position."""
    return split_observations(kept_steps(spark, base), tables.devices(spark, base))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each feed record as a keyed message: key = id, value = the record as JSON."""
    records = split_observations_query(spark, base).withColumn("topic", F.concat(F.col("feed"), F.lit("_data")))
    return encode_records(records, standard_feeds())


def publish_to_topics(spark: SparkSession, base: str, log: TopicLog | None = None) -> DataFrame:
    """Append every encoded record to its feed's topic and read the topics back from the start."""
    log = log or TopicLog(path=f"{work_dir(spark, 'topics')}/messages")
    publish(encode_messages(spark, base), log)
    return read_topics_batch(spark, log, sorted(standard_feeds())).select("topic", "key", "value")


def produce_feed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Trip steps to the five feeds' messages until arrival, published and read back."""
    return publish_to_topics(spark, base)


# Expected results in SQL: running sums over each trip's steps in (seq, step_id) order.
_TRACK_CTE = """
WITH p AS (
  SELECT s.step_id, s.trip_id, s.seq, s.dlat_e6, s.dlon_e6, t.device_id, t.start_ts, t.dest_lat_e6, t.dest_lon_e6,
         t.start_ts + CAST(sum(s.gap_s) OVER w AS BIGINT) * INTERVAL 1 SECOND AS event_ts,
         t.origin_lat_e6 + CAST(sum(s.dlat_e6) OVER w AS BIGINT) AS lat_e6,
         t.origin_lon_e6 + CAST(sum(s.dlon_e6) OVER w AS BIGINT) AS lon_e6
  FROM trip_steps s JOIN trips t ON s.trip_id = t.trip_id
  WINDOW w AS (PARTITION BY s.trip_id ORDER BY s.seq, s.step_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT *, coalesce(lat_e6 >= dest_lat_e6 AND lon_e6 >= dest_lon_e6, false) AS arrived,
         max(CASE WHEN coalesce(lat_e6 >= dest_lat_e6 AND lon_e6 >= dest_lon_e6, false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY trip_id ORDER BY seq, step_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
  FROM p
), kept AS (SELECT * FROM a WHERE reached = 0)
"""

TRACK_EVENT_TIMES_SQL = _TRACK_CTE + "SELECT step_id, trip_id, seq, event_ts FROM p"

TRACK_POSITIONS_SQL = _TRACK_CTE + """
SELECT step_id, trip_id, seq, lat_e6, lon_e6, lat_e6 / 1e6 AS latitude, lon_e6 / 1e6 AS longitude FROM p
"""

TRACK_UNTIL_ARRIVAL_SQL = _TRACK_CTE + """
SELECT step_id, trip_id, seq, event_ts, lat_e6 / 1e6 AS latitude, lon_e6 / 1e6 AS longitude FROM kept
"""

TRIP_SUMMARY_SQL = _TRACK_CTE + """
, k AS (SELECT trip_id, count(*) AS steps_kept, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM kept GROUP BY trip_id)
, l AS (SELECT trip_id, lat_e6 / 1e6 AS end_lat, lon_e6 / 1e6 AS end_lon FROM (
         SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC, step_id DESC) AS rn FROM kept) WHERE rn = 1)
, r AS (SELECT trip_id, bool_or(arrived) AS arrived FROM a GROUP BY trip_id)
, n AS (SELECT trip_id, count(*) AS steps_total FROM trip_steps GROUP BY trip_id)
SELECT t.trip_id, t.device_id, coalesce(n.steps_total, 0) AS steps_total, coalesce(k.steps_kept, 0) AS steps_kept,
       coalesce(r.arrived, false) AS arrived, k.first_ts, k.last_ts, l.end_lat, l.end_lon,
       CAST(floor((epoch_us(k.last_ts) - epoch_us(t.start_ts)) / 1e6) AS BIGINT) AS duration_s
FROM trips t LEFT JOIN n ON t.trip_id = n.trip_id LEFT JOIN k ON t.trip_id = k.trip_id
     LEFT JOIN l ON t.trip_id = l.trip_id LEFT JOIN r ON t.trip_id = r.trip_id
"""

TRACK_GRID_DENSITY_SQL = _TRACK_CTE + """
SELECT CAST(floor(lat_e6 / 10000) AS BIGINT) AS cell_lat, CAST(floor(lon_e6 / 10000) AS BIGINT) AS cell_lon,
       date_trunc('hour', event_ts) AS hour, count(*) AS steps, count(DISTINCT device_id) AS devices
FROM kept WHERE lat_e6 IS NOT NULL AND lon_e6 IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

SPLIT_OBSERVATIONS_SQL = _TRACK_CTE + """
, obs AS (
  SELECT k.step_id, k.device_id, k.event_ts, s.vehicle_speed, s.gps_speed, s.camera_id, s.temperature,
         s.weather_condition, s.precipitation, s.wind_speed, s.humidity, s.air_quality_index,
         s.incident_type, s.incident_status, d.make, d.model, d.model_year, d.fuel_type, d.vehicle_type,
         CASE WHEN k.lat_e6 IS NULL OR k.lon_e6 IS NULL THEN NULL ELSE [k.lat_e6 / 1e6, k.lon_e6 / 1e6] END AS loc
  FROM kept k JOIN trip_steps s ON k.step_id = s.step_id LEFT JOIN devices d ON k.device_id = d.device_id
)
SELECT 'vehicle' AS feed, md5('vehicle_data:' || CAST(step_id AS VARCHAR)) AS id, device_id AS "deviceID", event_ts AS "timestamp",
       loc AS location, vehicle_speed AS speed, 'North-East' AS direction, make, model, model_year AS "year", fuel_type AS "fuelType",
       NULL AS "vehicleType", NULL AS "cameraID", NULL AS snapshot, NULL AS temperature, NULL AS "weatherCondition",
       NULL AS precipitation, NULL AS "windSpeed", NULL AS humidity, NULL AS "airQualityIndex", NULL AS "incidentID",
       NULL AS type, NULL AS status, NULL AS description FROM obs
UNION ALL
SELECT 'gps', md5('gps_data:' || CAST(step_id AS VARCHAR)), device_id, event_ts, NULL, gps_speed, 'North-East', NULL, NULL, NULL, NULL,
       coalesce(vehicle_type, 'private'), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM obs
UNION ALL
SELECT 'traffic', md5('traffic_data:' || CAST(step_id AS VARCHAR)), device_id, event_ts, loc, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, camera_id, 'Base64EncodedString', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM obs
UNION ALL
SELECT 'weather', md5('weather_data:' || CAST(step_id AS VARCHAR)), device_id, event_ts, loc, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, temperature, weather_condition, precipitation, wind_speed, humidity, air_quality_index, NULL, NULL, NULL, NULL FROM obs
UNION ALL
SELECT 'emergency', md5('emergency_data:' || CAST(step_id AS VARCHAR)), device_id, event_ts, loc, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, md5('incident:' || CAST(step_id AS VARCHAR)),
       incident_type, incident_status, 'Description of the incident' FROM obs
"""


ZONE_E6 = 100_000


def trip_demand_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Trips between zones of 0.1 degrees: how many, by how many vehicles, how many arrived and how long those took.

    The median is the smallest whole number of seconds that at least half of
    the arrived trips with a known arrival time did not exceed.
    """
    trips = tables.trips(spark, base)
    marked = tr.mark_arrival(rebuilt(spark, base))
    ends = marked.where("NOT kept").groupBy("trip_id").agg(F.min(F.struct("seq", "step_id", "event_ts")).alias("end"))
    zone = lambda c: F.floor(F.col(c) / F.lit(ZONE_E6))
    pair = {"from_lat": "origin_lat_e6", "from_lon": "origin_lon_e6", "to_lat": "dest_lat_e6", "to_lon": "dest_lon_e6"}
    travel = F.floor((F.unix_micros("end.event_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)).alias("travel_s")
    rows = materialize(trips.join(ends, "trip_id", "left").select(*[zone(c).alias(n) for n, c in pair.items()], "device_id", F.col("end").isNotNull().alias("arrived"), travel))
    counts = rows.groupBy(*pair).agg(F.count("*").alias("trips"), F.count_distinct("device_id").alias("devices"), F.count_if("arrived").alias("arrived"))
    # whole seconds are ranked as they are, without a finer part
    median = nearest_rank(rows, list(pair), "travel_s", [50]).select(*pair, F.col("value").alias("median_travel_s"))
    return counts.join(median, list(pair), "left")
