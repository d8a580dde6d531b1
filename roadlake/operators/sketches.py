"""Estimates, ranks and samples over large record sets.

* ``approx_distinct`` and ``approx_percentiles`` use Spark's mergeable
  sketches (HyperLogLog++, Greenwald-Khanna), aggregated partially per task.
* ``top_k_per_group`` ranks in two stages: first within hash slices of each
  group, keeping ``k`` rows per slice, then across the at most
  ``k * slices`` survivors, so no task sorts a whole large group.
* ``heavy_hitters`` compares exact per-key counts (partially aggregated) with
  a share of the total, the total being a scalar subquery.
* ``bernoulli_sample`` chooses each row by a seeded hash of its identity, so
  the same seed and input give the same rows however the data is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.session import materialize


def approx_distinct(df: DataFrame, keys, col: str, rsd: float = 0.01, alias: str = "distinct") -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(alias))


def approx_percentiles(df: DataFrame, keys, col: str, probs, names, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(*keys, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_k_per_group(
    counts: DataFrame, group: str, order, k: int, rank_col: str = "rank", slice_key: str | None = None, slices: int = 64
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (a list of sort columns), ranked from 1."""
    slice_expr = F.pmod(F.xxhash64(F.col(slice_key)), F.lit(slices)) if slice_key else F.lit(0)
    w1 = Window.partitionBy(group, "_slice").orderBy(*order)
    stage1 = counts.withColumn("_slice", slice_expr).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k).drop("_slice", "_r")


def heavy_hitters(df: DataFrame, key: str, share: float, count_col: str = "est_records") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts."""
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)))
    total = counts.agg(F.coalesce(F.sum(count_col), F.lit(0))).first()[0]
    return counts.where(F.col(count_col) >= F.lit(share) * F.lit(total))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity) -> DataFrame:
    """Each row independently with probability ``fraction``, reproducible from ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
