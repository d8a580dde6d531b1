"""Readings taken near events, in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.events import Cells
from roadlake.operators.tracks import EARTH_RADIUS_M, haversine

CELL = ["band", "col", "slot"]


def _placed(rows: DataFrame, cells: Cells) -> DataFrame:
    band = cells.band(F.col("latitude"))
    around = F.pmod(F.col("longitude") + 180, F.lit(360.0)) / 360
    slot = F.floor(F.unix_micros("timestamp") / F.lit(cells.micros))
    return rows.withColumns({"band": band, "col": F.floor(around * cells.around(band)), "slot": slot})


def readings_near(events: DataFrame, event: str, readings: DataFrame, value: str, metres: float, seconds: float) -> DataFrame:
    """(event, value, after) for each event and each reading at most ``metres`` and ``seconds`` away from it.

    Both inputs have ``latitude``, ``longitude`` and ``timestamp``, none of them
    NULL.  ``after`` tells whether the reading was taken at the event's time or
    later.  Readings stay in one cell each, and events are sent to the cells
    around them, so that the larger table is shuffled once and not multiplied.
    """
    cells = Cells(metres, seconds)
    at = ["latitude", "longitude", "timestamp"]
    sent = cells.neighbours(_placed(events.select(event, *at), cells))
    sent = sent.select(event, *[F.col(c).alias(f"event_{c}") for c in at], *[F.col(f"to_{c}").alias(c) for c in CELL])
    met = _placed(readings.select(value, *at), cells).join(sent, CELL)
    apart = haversine(F.col("latitude"), F.col("longitude"), F.col("event_latitude"), F.col("event_longitude"), EARTH_RADIUS_M)
    later = F.unix_micros("timestamp") - F.unix_micros("event_timestamp")
    return met.where((F.abs(later) <= cells.micros) & (apart <= metres)).select(event, value, (later >= 0).alias("after"))
