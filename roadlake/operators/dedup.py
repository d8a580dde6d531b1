"""Removing repeated deliveries.

A message broker delivers some messages twice (same key and value, later
broker time, new offset).  Both operators keep the first delivery of each
group with a grouped ``min`` over a struct that leads with the arrival order.
The aggregation runs partially on the map side, so a group of copies holding
a large share of all rows is collapsed before the shuffle instead of landing
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of deliveries: broker time, then partition, then offset.
ARRIVAL = ("broker_ts", "partition", "offset")


def first_of_groups(df: DataFrame, keys, order, count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` group: the row smallest by ``order``, plus the group size."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_first")[c].alias(c) for c in order + rest]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols).select(*[c for c in df.columns] + ([count_col] if count_col else []))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, key, value): its first delivery and ``deliveries``, the group size.

    Equal NULL values are one group, as grouping treats NULLs as equal.
    """
    m = messages.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("broker_ts"))
    first = first_of_groups(m, ["topic", "key", "value"], ARRIVAL, "deliveries")
    return first.select(
        "topic", "partition", "offset", "key", "value", F.col("broker_ts").alias("timestamp"), "deliveries"
    )


def dedup_records(records: DataFrame, count_col: str = "copies") -> DataFrame:
    """One record per (topic, id), the earliest delivered; records without id are dropped."""
    return first_of_groups(records.where(F.col("id").isNotNull()), ["topic", "id"], ARRIVAL, count_col)
