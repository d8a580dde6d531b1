"""Trip tracks rebuilt from reported steps.

A trip has a start time, an origin and a destination; each step reports the
seconds since the previous step and its displacement in micro-degrees.  The
track is rebuilt with running sums over the trip's steps in (seq, step_id)
order: event time = start + sum of gaps, position = origin + sum of
displacements (integer micro-degrees, so the sums are exact and independent
of evaluation order).  NULL gaps or displacements add nothing; until the
first non-NULL one the value is NULL.

Running sums are computed in two levels so that a very long trip is not one
task's work: steps are cut into chunks of ``CHUNK`` sequence numbers, each
chunk's totals are summed over earlier chunks in a small per-chunk table, and
the final running sum is a window per (trip, chunk).

The arrival cut keeps a trip's steps before its first step at or past the
destination (north-east of it); the first arrived step is found with a
grouped ``min`` and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.session import materialize

# Sequence numbers per chunk of the two-level running sums.
CHUNK = 65536

EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8

UNBOUNDED = Window.unboundedPreceding


def _add(a: Column, b: Column) -> Column:
    """a + b where NULL means "nothing yet": NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_sums(df: DataFrame, key: str, order: list[str], values: dict[str, str], chunk_of: Column) -> DataFrame:
    """Add, for each ``out: value`` pair, the running sum of ``value`` over ``key`` in ``order``."""
    rows = df.withColumn("_chunk", chunk_of)
    per_chunk = rows.groupBy(key, "_chunk").agg(*[F.sum(v).alias(f"_c_{o}") for o, v in values.items()])
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(UNBOUNDED, -1)
    prior = per_chunk.select(key, "_chunk", *[F.sum(f"_c_{o}").over(wc).alias(f"_p_{o}") for o in values])
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(UNBOUNDED, Window.currentRow)
    rows = rows.join(prior, [key, "_chunk"])
    for out, v in values.items():
        rows = rows.withColumn(out, _add(F.col(f"_p_{out}"), F.sum(v).over(w)))
    return rows.drop("_chunk", *[f"_p_{o}" for o in values])


def rebuild_tracks(steps: DataFrame, trips: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Steps of known trips with ``event_ts``, ``lat_e6``, ``lon_e6``, ``latitude``, ``longitude``.

    Also carries the trip's device_id, start_ts, origin and destination.
    Steps whose trip is not in ``trips`` are left out.  ``chunk`` is the
    number of sequence numbers summed per window task.
    """
    t = trips.select("trip_id", "device_id", "start_ts", "origin_lat_e6", "origin_lon_e6", "dest_lat_e6", "dest_lon_e6")
    joined = steps.join(t, "trip_id").withColumns(
        {"_has_dlat": F.col("dlat_e6").isNotNull().cast("int"), "_has_dlon": F.col("dlon_e6").isNotNull().cast("int")}
    )
    sums = running_sums(
        joined,
        "trip_id",
        ["seq", "step_id"],
        {"_gap": "gap_s", "_dlat": "dlat_e6", "_dlon": "dlon_e6", "lat_moves": "_has_dlat", "lon_moves": "_has_dlon"},
        F.floor(F.col("seq") / F.lit(chunk)),
    ).drop("_has_dlat", "_has_dlon")
    return (
        sums.withColumn("event_ts", F.timestamp_micros(F.unix_micros("start_ts") + F.col("_gap") * F.lit(1_000_000)))
        .withColumn("lat_e6", (F.col("origin_lat_e6") + F.col("_dlat")).cast("bigint"))
        .withColumn("lon_e6", (F.col("origin_lon_e6") + F.col("_dlon")).cast("bigint"))
        .withColumn("latitude", F.col("lat_e6") / F.lit(1_000_000.0))
        .withColumn("longitude", F.col("lon_e6") / F.lit(1_000_000.0))
        .drop("_gap", "_dlat", "_dlon")
    )


def arrived(tracks: DataFrame) -> Column:
    """A step has arrived when it is at or past the destination on both axes; no position, not arrived."""
    return F.coalesce(
        (F.col("lat_e6") >= F.col("dest_lat_e6")) & (F.col("lon_e6") >= F.col("dest_lon_e6")), F.lit(False)
    )


def mark_arrival(tracks: DataFrame) -> DataFrame:
    """Add ``kept`` (before the trip's first arrived step) and ``trip_arrived``.

    The rebuilt tracks are read twice (first arrival per trip, then the cut),
    so they are written once to the shared checkpoint folder first.
    """
    tracks = materialize(tracks)
    first = (
        tracks.where(arrived(tracks))
        .groupBy("trip_id")
        .agg(F.min(F.struct("seq", "step_id")).alias("_first"))
    )
    marked = tracks.join(first, "trip_id", "left")
    kept = F.col("_first").isNull() | (F.struct("seq", "step_id") < F.col("_first"))
    return marked.withColumn("kept", kept).withColumn("trip_arrived", F.col("_first").isNotNull()).drop("_first")


def until_arrival(tracks: DataFrame) -> DataFrame:
    return mark_arrival(tracks).where("kept").drop("kept", "trip_arrived")


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def cross_track_m(lat: Column, lon: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres of a point from the great circle through two points (all in degrees).

    When the two points coincide the course is undefined and the distance
    from the first point is returned instead.
    """
    p1, l1, p2, l2, p3, l3 = (F.radians(c) for c in (lat1, lon1, lat2, lon2, lat, lon))

    def bearing(pa, la, pb, lb):
        return F.atan2(F.sin(lb - la) * F.cos(pb), F.cos(pa) * F.sin(pb) - F.sin(pa) * F.cos(pb) * F.cos(lb - la))

    d13 = haversine(lat1, lon1, lat, lon, EARTH_RADIUS_M) / F.lit(EARTH_RADIUS_M)
    xt = F.abs(F.asin(F.sin(d13) * F.sin(bearing(p1, l1, p3, l3) - bearing(p1, l1, p2, l2)))) * F.lit(EARTH_RADIUS_M)
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(same, d13 * F.lit(EARTH_RADIUS_M)).otherwise(xt)


def step_length_km(kept: DataFrame) -> Column:
    """Length of the path leg ending at a kept step with a known position.

    The leg starts at the previous path point.  Positions are running sums,
    so when the previous step had a full position it is this step's position
    minus its own displacement; when it had none (every earlier displacement
    on some axis was NULL) the leg starts at the trip origin.  The running
    counts ``lat_moves``/``lon_moves`` tell the two apart without looking at
    the previous row.
    """
    prev_known = ((F.col("lat_moves") - F.col("dlat_e6").isNotNull().cast("long")) > 0) & (
        (F.col("lon_moves") - F.col("dlon_e6").isNotNull().cast("long")) > 0
    )
    prev_lat = F.when(prev_known, F.col("lat_e6") - F.coalesce(F.col("dlat_e6"), F.lit(0))).otherwise(F.col("origin_lat_e6"))
    prev_lon = F.when(prev_known, F.col("lon_e6") - F.coalesce(F.col("dlon_e6"), F.lit(0))).otherwise(F.col("origin_lon_e6"))
    return haversine(
        prev_lat / F.lit(1_000_000.0), prev_lon / F.lit(1_000_000.0), F.col("latitude"), F.col("longitude"), EARTH_RADIUS_KM
    )


def grid_cell(e6: str, cell_e6: int = 10_000) -> Column:
    """Integer grid cell of a micro-degree coordinate, rounding towards minus infinity."""
    return ((F.col(e6) - F.pmod(F.col(e6), F.lit(cell_e6))) / F.lit(cell_e6)).cast("bigint")
