"""As-of join: attach to each left row the latest right row of the same key
at or before it, no more than a tolerance earlier.

Spark has no as-of join, and a plain equi-join on the key would pair every
left row with every right row of that key.  Instead the join is an ordered
scan in two levels, like the other scans here: both sides are cut into
short time buckets; the latest right row of each (key, bucket) is carried
forward over later buckets in a small per-bucket table; inside each
(key, bucket) one window carries the last right row forward over the
bucket's rows.  No pairs are formed, no row is copied, and a key with a
large share of rows spreads over many buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    tolerance_s: int,
    right_id: str,
    right_values: list[str],
    left_id: str,
    bucket_s: int = 60,
) -> DataFrame:
    """For each left row: ``left_id``, the matched ``right_id`` and ``right_values``, and ``lag_s``.

    The match is the right row with the same ``key`` and the greatest ``time``
    not after the left row's and at most ``tolerance_s`` seconds before it;
    ties go to the smaller ``right_id``.  Unmatched left rows get NULLs.
    ``bucket_s`` is the width of the time buckets of the scan.  Both inputs are
    read twice, so costly ones should be written first.
    """
    bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_s * 1_000_000))
    payload = F.struct(F.col(time).alias("t"), F.col(right_id).alias("rid"), *[F.col(v) for v in right_values])
    r = right.select(F.col(key), F.col(time), bucket.alias("_b"), payload.alias("_r"))
    l = left.select(F.col(key), F.col(time), bucket.alias("_b"), F.col(left_id).alias("_lid"))
    rows = r.select(key, time, "_b", "_r", F.lit(None).cast("string").alias("_lid"), F.lit(0).alias("_side")).unionByName(
        l.select(key, time, "_b", F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), "_lid", F.lit(1).alias("_side"))
    )
    # latest right row of each bucket: greatest time, then smallest id
    order = F.struct((-F.unix_micros(F.col("_r.t"))).alias("neg_t"), F.col("_r.rid").alias("rid"), F.col("_r").alias("r"))
    per_bucket = rows.groupBy(key, "_b").agg(F.min(F.when(F.col("_side") == 0, order)).alias("_best"))
    carried = per_bucket.select(
        key,
        "_b",
        F.last(F.col("_best.r"), ignorenulls=True)
        .over(Window.partitionBy(key).orderBy("_b").rowsBetween(UNBOUNDED, -1))
        .alias("_before"),
    )
    # inside a bucket: right rows before left rows at equal time ("at or
    # before"); among equal right times the smallest id comes last
    w = (
        Window.partitionBy(key, "_b")
        .orderBy(F.col(time), F.col("_side"), F.col("_r.rid").desc())
        .rowsBetween(UNBOUNDED, Window.currentRow)
    )
    scanned = rows.join(carried, [key, "_b"]).withColumn("_in", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    m = F.coalesce(F.col("_in"), F.col("_before"))
    lag = (F.unix_micros(F.col(time)) - F.unix_micros(m["t"])) / F.lit(1_000_000.0)
    ok = m.isNotNull() & (lag <= F.lit(float(tolerance_s)))
    return scanned.select(
        F.col("_lid").alias(left_id),
        F.when(ok, m["rid"]).alias(right_id),
        *[F.when(ok, m[v]).alias(v) for v in right_values],
        F.when(ok, lag).alias("lag_s"),
    )
