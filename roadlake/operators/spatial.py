"""Exact nearest point on a sphere for registries of any size.

Rows are gathered into small square cells.  For each cell that holds rows, the
points that can be nearest to any place in it are found once: if the nearest
point to the cell's centre is at distance d, no place in the cell is nearer to a
point further than d plus the cell's diameter from the centre.  Cells are
refined from large to small, and each takes its candidates from the larger cell
around it, so that few points are compared with a cell.  Distances are great
circles throughout, which makes the 180th meridian and the poles ordinary
places.  Rows then meet only the candidates of their own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.operators.tracks import haversine
from roadlake.session import materialize

# Side of the smallest cells in degrees, and how many times smaller each level of cells is.
CELL_DEG = 0.01125
LEVELS = 4
STEP_BITS = 3


def _cell(degrees: Column, origin: float) -> Column:
    return F.floor((degrees + F.lit(origin)) / F.lit(CELL_DEG)).cast("long")


def nearest_points(rows: DataFrame, key: str, points: DataFrame, point_id: str, radius: float) -> DataFrame:
    """``key, point_id, distance``: the nearest point to each row; ties go to the smaller id.

    ``rows``: ``key, latitude, longitude``, read twice, so an expensive plan
    should be materialized first.  ``points``: ``point_id, latitude,
    longitude``.  A row with a NULL coordinate, or without any point, gets NULLs.
    """
    turn = F.pmod(F.col("longitude") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    placed = rows.select(key, "latitude", "longitude", _cell(F.col("latitude"), 90.0).alias("_ci"), _cell(turn, 180.0).alias("_cj"))
    cells = materialize(placed.where("_ci IS NOT NULL AND _cj IS NOT NULL").select("_ci", "_cj").distinct())
    candidates = points.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col(point_id).alias("_pid"), F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon")
    )
    for level in range(LEVELS, -1, -1):
        bits = STEP_BITS * level
        size = CELL_DEG * (1 << bits)
        here = cells.select(F.shiftright("_ci", bits).alias("_ci"), F.shiftright("_cj", bits).alias("_cj")).distinct()
        if level == LEVELS:
            # the whole sphere has a few dozen cells of this size
            across = lambda degrees: F.explode(F.sequence(F.lit(0), F.lit(int(degrees / size) + 1)).cast("array<long>"))
            near = candidates.withColumn("_ci", across(180)).withColumn("_cj", across(360)).join(here, ["_ci", "_cj"], "left_semi")
        else:
            parents = here.select("_ci", "_cj", F.shiftright("_ci", STEP_BITS).alias("_pi"), F.shiftright("_cj", STEP_BITS).alias("_pj"))
            near = parents.join(candidates.withColumnsRenamed({"_ci": "_pi", "_cj": "_pj"}), ["_pi", "_pj"]).drop("_pi", "_pj")
        centre = ((F.col("_ci") + F.lit(0.5)) * size - 90.0, (F.col("_cj") + F.lit(0.5)) * size - 180.0)
        near = near.withColumn("_d", haversine(*centre, F.col("_plat"), F.col("_plon"), radius))
        diameter = F.radians(F.lit(size * 2**0.5)) * radius * 1.000001 + 0.001
        reach = near.groupBy("_ci", "_cj").agg((F.min("_d") + diameter).alias("_reach"))
        candidates = materialize(near.join(reach, ["_ci", "_cj"]).where("_d <= _reach").drop("_d", "_reach"))
    distance = haversine(F.col("latitude"), F.col("longitude"), F.col("_plat"), F.col("_plon"), radius)
    found = placed.join(candidates, ["_ci", "_cj"], "left").groupBy(key).agg(
        F.min(F.when(F.col("_pid").isNotNull(), F.struct(distance.alias("d"), F.col("_pid").alias("id")))).alias("b")
    )
    return found.select(key, F.col("b.id").alias(point_id), F.col("b.d").alias("distance"))
