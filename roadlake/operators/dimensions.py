"""Dimension tables whose members keep their whole-number keys for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.session import materialize


def _numbered(ids: DataFrame, last: int) -> DataFrame:
    """``ids`` (id) with ``key``: whole numbers from ``last`` + 1 without gaps.

    Every task numbers its own range of ids; only the ranges' sizes are added up.
    """
    ranges = ids.repartitionByRange("id").sortWithinPartitions("id")
    placed = materialize(ranges.select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size")).select("part", before.alias("before"))
    return placed.join(sizes, "part").select("id", (F.col("before") + F.col("place") + F.lit(last + 1)).alias("key"))


def refresh_dimension(registry: DataFrame, seen: DataFrame, current: DataFrame | None) -> DataFrame:
    """The dimension (key, id, known, details) after new members have joined.

    Members are the ids of ``registry`` (id, and its other columns as
    ``details``), of ``seen`` (id) and of the ``current`` dimension, whose keys
    stay as they are.  ``known`` tells which are in the registry; the others
    have no details.  Of repeated registry rows the least counts.
    """
    details = F.struct(*[F.col(f"`{c}`") for c in registry.columns if c != "id"])
    known = registry.where("id IS NOT NULL").groupBy("id").agg(F.min(details).alias("details"), F.lit(True).alias("known"))
    ids = known.select("id").unionAll(seen.where("id IS NOT NULL").select("id"))
    if current is None:
        keyed = _numbered(ids.distinct(), 0)
    else:
        held = current.select("id", "key")
        new = ids.distinct().join(held, "id", "left_anti")
        keyed = held.unionAll(_numbered(new, held.agg(F.max("key")).first()[0] or 0))
    return keyed.join(known, "id", "left").select("key", "id", F.coalesce("known", F.lit(False)).alias("known"), "details")
