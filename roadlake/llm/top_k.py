"""Exact top-k search by inner product, with an impact-ordered index.

Vectors are sets of integer components.  In a shard of vectors, each dimension's
values are cut into equal steps, and the vectors at one step of one dimension
form a posting segment.  For a query, a segment's impact is the least that its
step adds to the score.  Segments are processed from the highest impact down, a
score at a time.  Processing stops only when the rest cannot lift more than a
few vectors into the answer; every vector that still could be in it is scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.common import map_batches, stored


class ImpactIndex:
    """Posting segments of a shard's vectors (vectors, dimensions), all integers."""

    def __init__(self, vectors: np.ndarray, levels: int = 64):
        self.vectors = vectors
        low, high = vectors.min(0), vectors.max(0)
        self.step = np.maximum(1, -(-(high - low + 1) // levels))
        level = (vectors - low) // self.step
        self.top = level.max(0)
        self.order = np.argsort(level, axis=0, kind="stable").T.astype(np.int32)
        self.bounds = np.stack([np.searchsorted(np.sort(column), np.arange(levels + 1)) for column in level.T])

    def search(self, query: np.ndarray, k: int, skip: np.ndarray, rounds: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of every vector that may be among the best k, ``skip`` left out.

        Scores are exact.  The best k, ties included, are always among them.
        """
        count, rest = len(self.vectors), np.abs(query) * self.step
        dims, ranks = np.nonzero(np.arange(1, self.top.max() + 1) <= self.top[:, None])
        impacts = rest[dims] * (ranks + 1)
        levels = np.where(query[dims] > 0, ranks + 1, self.top[dims] - ranks - 1)
        keep = impacts > 0
        by_impact = np.argsort(-impacts[keep], kind="stable")
        dims, levels, impacts = dims[keep][by_impact], levels[keep][by_impact], impacts[keep][by_impact]
        starts, ends = self.bounds[dims, levels], self.bounds[dims, levels + 1]
        sums, slack = np.zeros(count), int((np.abs(query) * (self.step - 1)).sum())
        sums[skip] = -np.inf
        possible = np.flatnonzero(~np.isneginf(sums))
        cuts = np.searchsorted(np.cumsum(ends - starts), np.linspace(0, (ends - starts).sum(), rounds + 1)[1:-1])
        for part in np.split(np.arange(len(dims)), cuts):
            if len(possible) <= k:
                break
            if len(part):
                rows = np.concatenate([self.order[d, a:b] for d, a, b in zip(dims[part].tolist(), starts[part].tolist(), ends[part].tolist())])
                sums += np.bincount(rows, np.repeat(impacts[part], ends[part] - starts[part]), count)
                following = impacts[part[-1] + 1] if part[-1] + 1 < len(impacts) else 0
                unseen = np.minimum(following, rest * self.top).sum()
                possible = np.flatnonzero(sums + slack + unseen >= np.partition(sums, -k)[-k])
                possible = possible[~np.isneginf(sums[possible])]
                if len(possible) <= max(4 * k, count // 64):
                    break
        return possible, self.vectors[possible] @ query


def _matrix(packed: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(x.as_buffer(), "<i8") for x in packed]
    out = np.zeros((len(rows), max(1, max(map(len, rows), default=0))), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down, packed as 64-bit integers."""

    def pack(batch: pa.RecordBatch) -> dict:
        values = [np.floor(scale * np.array(x, np.float64)).astype("<i8").tobytes() for x in batch["embedding"].to_pylist()]
        return {"vec_id": batch["vec_id"], "v": values}

    whole = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return map_batches(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(whole), pack, "vec_id bigint, v binary")


def nearest(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each query row.

    ``is_query`` is a condition on ``vec_id``.  Equal scores go to the smaller
    ``vec_id``; a query gets fewer rows if there are not ``k`` others.  Vectors
    that are NULL or hold NULL or non-finite components, and rows without
    ``vec_id``, take no part.  Missing components count as zero.  Rows with the
    query's own ``vec_id`` are never in its answer; other repeated rows each
    count.

    Queries in blocks meet vectors in shards, one task for each pair of them.
    """
    rows = stored(quantise(vectors, scale), "vectors")
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    shards, blocks = -(-rows.count() // shard_rows) or 1, -(-queries.count() // block_rows) or 1
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", "v", F.lit(salt)), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.withColumn("shard", deal(shards, 1)).withColumn("block", all_of(blocks))
    left = queries.withColumn("block", deal(blocks, 2)).withColumn("shard", all_of(shards))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, own, wanted = held["vec_id"].to_numpy(), _matrix(held["v"]), _matrix(asked["v"])
            width = max(own.shape[1], wanted.shape[1])
            own, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (own, wanted))
            index = ImpactIndex(own)
            for query_id, query in zip(asked["vec_id"].to_pylist(), wanted):
                members, scores = index.search(query, min(k, len(ids)), np.flatnonzero(ids == query_id))
                best = np.lexsort((ids[members], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[members][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.array([], np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
