"""Reports of the same event, found by time and distance.

Two reports of one kind are linked if they are close in time and on the ground;
an event is everything that links connect.  Links are never looked for between
all reports of a busy place.  Reports are gathered in cells so small that all
of one cell are linked anyway, and what remains is whether any two reports link
two neighbouring cells.  That is answered from the outlines of the cells' parts:
parts that are close enough as a whole link the cells, parts that are too far
apart are forgotten, and only single reports from the parts between are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.operators.graph import connected_components
from roadlake.operators.tracks import EARTH_RADIUS_M, haversine
from roadlake.session import materialize

#: How many times smaller the parts of each level are, in each direction, and how many levels there are.
PARTS, LEVELS = 4, 2


class Cells:
    """Cells on the sphere and in time whose members are all within ``metres`` and ``seconds`` of each other."""

    def __init__(self, metres: float, seconds: float):
        self.metres, self.micros = metres, int(seconds * 1_000_000)
        self.side = metres / math.sqrt(2) * 0.999
        self.band_deg = math.degrees(self.side / EARTH_RADIUS_M)

    def band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.band_deg)

    def _edges(self, band: Column) -> tuple[Column, Column]:
        return tuple(F.least(F.abs((band + i) * self.band_deg - 90), F.lit(90.0)) for i in (0, 1))

    def around(self, band: Column) -> Column:
        """How many cells go around the earth in a band: none is wider than ``side``."""
        south, north = self._edges(band)
        across = (band * self.band_deg < 90) & ((band + 1) * self.band_deg > 90)
        nearest = F.when(across, 0.0).otherwise(F.least(south, north))
        return F.greatest(F.lit(1), F.ceil(F.cos(F.radians(nearest)) * (2 * math.pi * EARTH_RADIUS_M / self.side)))

    def reach_deg(self, a: Column, b: Column) -> Column:
        """The most that two places in the bands ``a`` and ``b`` within ``metres`` can differ in longitude."""
        farthest = F.greatest(*self._edges(a), *self._edges(b))
        half = math.sin(self.metres / 2 / EARTH_RADIUS_M) * 1.000001 / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-12))
        return F.when(half >= 1, 180.0).otherwise(2 * F.degrees(F.asin(F.least(half, F.lit(1.0)))))

    def neighbours(self, cells: DataFrame) -> DataFrame:
        """``cells`` (band, col, slot) once for each cell that may hold a linked report, as (to_band, to_col, to_slot)."""
        near = cells.withColumn("to_band", F.explode(F.sequence(F.col("band") - 2, F.col("band") + 2)))
        width, count = 360 / self.around(F.col("band")), self.around(F.col("to_band"))
        reach = self.reach_deg(F.col("band"), F.col("to_band"))
        west = F.floor((F.col("col") * width - reach) / 360 * count)
        east = F.least(F.floor(((F.col("col") + 1) * width + reach) / 360 * count), west + count - 1)
        near = near.withColumn("to_col", F.explode(F.transform(F.sequence(west, east), lambda c: F.pmod(c, count))))
        return near.withColumn("to_slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)))


def _outlines(points: DataFrame, cells: Cells, level: int) -> DataFrame:
    """The parts of each node's cell at a level: centre, radius and time span of what they hold."""
    fine = PARTS**level
    keys = [
        F.floor((F.col("lat") + 90) / (cells.band_deg / fine)).alias("i"),
        F.floor((F.col("lon") + 180) / 360 * F.col("around") * fine).alias("j"),
        F.floor(F.col("t") / (cells.micros / fine)).alias("k"),
    ]
    held = points.groupBy("node", F.struct(*keys).alias("part")).agg(
        *[f(c).alias(f"{c}{n}") for c in ("lat", "lon", "t") for n, f in ((0, F.min), (1, F.max))]
    )
    lat, lon = ((F.col(f"{c}0") + F.col(f"{c}1")) / 2 for c in ("lat", "lon"))
    corners = [haversine(lat, lon, F.col(c), F.col("lon0"), EARTH_RADIUS_M) for c in ("lat0", "lat1")]
    return held.select("node", "part", lat.alias("lat"), lon.alias("lon"), (F.greatest(*corners) + 0.001).alias("radius"), "t0", "t1")


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _meet(pairs: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
    """``pairs`` of nodes ``a`` and ``b`` with the members of both."""
    for side in "ab":
        own = _side(members, side)
        pairs = pairs.join(own, [F.col(f"{side}_{c}") == F.col(f"{side}{c}") for c in on])
    return pairs


def link_nodes(points: DataFrame, pairs: DataFrame, cells: Cells) -> DataFrame:
    """Those of ``pairs`` (anode, bnode) of which any two points (node, lat, lon, around, t) are close enough."""
    links, pending, on = None, pairs, ["node"]
    for level in range(1, LEVELS + 1):
        parts = _outlines(points, cells, level)
        if level > 1:
            up = lambda c: F.floor(F.col(f"part.{c}") / PARTS)
            parts = parts.withColumn("parent", F.struct(*[up(c).alias(c) for c in "ijk"]))
        met = _meet(pending, parts, on)
        apart = haversine(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), EARTH_RADIUS_M)
        radii = F.col("a_radius") + F.col("b_radius")
        longest = F.greatest(F.col("a_t1") - F.col("b_t0"), F.col("b_t1") - F.col("a_t0"))
        shortest = F.greatest(F.col("a_t0") - F.col("b_t1"), F.col("b_t0") - F.col("a_t1"))
        met = met.where((apart - radii <= cells.metres) & (shortest <= cells.micros))
        sure = (apart + radii <= cells.metres) & (longest <= cells.micros)
        met = materialize(met.select("anode", "bnode", F.col("a_part").alias("aparent"), F.col("b_part").alias("bparent"), sure.alias("sure")))
        found = met.where("sure").select("anode", "bnode").distinct()
        links = found if links is None else links.unionAll(found)
        pending = met.drop("sure").join(found, ["anode", "bnode"], "left_anti")
        on = ["node", "parent"]
    fine = PARTS**LEVELS
    own = points.withColumn(
        "parent",
        F.struct(
            F.floor((F.col("lat") + 90) / (cells.band_deg / fine)).alias("i"),
            F.floor((F.col("lon") + 180) / 360 * F.col("around") * fine).alias("j"),
            F.floor(F.col("t") / (cells.micros / fine)).alias("k"),
        ),
    )
    met = _meet(pending, own, on)
    close = haversine(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), EARTH_RADIUS_M) <= cells.metres
    return links.unionAll(met.where(close & (F.abs(F.col("a_t") - F.col("b_t")) <= cells.micros)).select("anode", "bnode").distinct())


def group_events(reports: DataFrame, kind: str, metres: float = 500, seconds: float = 600) -> DataFrame:
    """(id, event_id) for reports (id, ``kind``, latitude, longitude, timestamp), none of them NULL, with unique ids.

    Reports of the same kind are linked if they lie at most ``metres`` apart on
    the ground and ``seconds`` in time.  ``event_id`` is the smallest id among
    all that links connect, directly or through others.
    """
    cells = Cells(metres, seconds)
    band = cells.band(F.col("lat"))
    placed = reports.select(
        "id",
        F.col(kind).alias("kind"),
        F.col("latitude").alias("lat"),
        (F.pmod(F.col("longitude") + 180, F.lit(360.0)) - 180).alias("lon"),
        F.unix_micros("timestamp").alias("t"),
    ).withColumns({"band": band, "around": cells.around(band)})
    placed = materialize(
        placed.withColumns({"col": F.floor((F.col("lon") + 180) / 360 * F.col("around")), "slot": F.floor(F.col("t") / F.lit(cells.micros))})
    )
    cell = ["kind", "band", "col", "slot"]
    # a cell is named after its smallest report, so that the smallest cell of an event names the event
    nodes = materialize(placed.groupBy(*cell).agg(F.min("id").alias("node")))
    near = cells.neighbours(nodes).select("kind", F.col("node").alias("anode"), *[F.col(f"to_{c}").alias(c) for c in ("band", "col", "slot")])
    pairs = near.join(nodes.withColumnRenamed("node", "bnode"), cell).where("anode < bnode").select("anode", "bnode").distinct()
    points = materialize(placed.join(nodes, cell).select("node", "lat", "lon", "around", "t").distinct())
    joined = connected_components(link_nodes(points, materialize(pairs), cells).toDF("a", "b"))
    named = nodes.join(joined, "node", "left").select(*cell, F.coalesce("component", "node").alias("event_id"))
    return placed.select("id", *cell).join(named, cell).select("id", "event_id")
