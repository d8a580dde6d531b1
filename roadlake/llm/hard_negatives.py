"""Hard negatives: vectors of other labels that lie close to an anchor, but not as close as its positives.

Anchors are gathered in clusters.  For a shard of vectors, a cluster sorts them
once by the most that each can score with any of its members: for a vector at
angle t from the cluster's centre, and members within angle b of it, that is
the cosine of t - b times the lengths.  Every member then walks that one list,
scoring vectors exactly, and stops where no later vector can change its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.clusters import learn_clusters
from roadlake.llm.common import map_batches, stored

#: What rounding may add to the cosine of a bound.
SLACK = 1e-7


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def _matrix(packed: pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(x.as_buffer(), "<i8") for x in packed]
    out = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class SharedList:
    """A shard's vectors in descending order of what they can score with the members of a cluster."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray):
        units = _unit(members)
        centre = _unit(units.sum(0, keepdims=True))[0]
        angle = lambda rows: np.arccos(np.clip(rows @ centre, -1, 1))
        widest = angle(units).max() if centre.any() else np.pi
        lengths = np.linalg.norm(vectors, axis=1)
        bounds = lengths * (np.cos(np.maximum(angle(_unit(vectors)) - widest, 0)) + SLACK)
        self.order = np.argsort(-bounds, kind="stable")
        self.bounds = np.append(bounds[self.order], -np.inf)
        # products are exact in floating point, and much faster, while they stay below 2 ** 53
        self.exact = float if lengths.max(initial=0) * np.linalg.norm(members, axis=1).max() < 1 << 52 else np.int64
        self.vectors = vectors[self.order].astype(self.exact)

    def walk(self, member: np.ndarray, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Steps of (rows, their exact scores, the most that any later row can score)."""
        length, start, query = np.linalg.norm(member), 0, member.astype(self.exact)
        while start < len(self.order):
            end = min(start + step, len(self.order))
            yield self.order[start:end], (self.vectors[start:end] @ query).astype(np.int64), self.bounds[end] * length
            start, step = end, 2 * step


def best(walk: Iterator[tuple[np.ndarray, np.ndarray, float]], ids: np.ndarray, fits: np.ndarray, ranges: list[tuple[int, int]], k: int) -> list[np.ndarray]:
    """For each range (low, high) of scores, the first ``k`` rows in it that ``fits`` marks, as (ids, scores).

    Higher scores come first, equal ones by id.  The walk ends once every range
    has ``k`` rows above all that may follow, or nothing that follows reaches it.
    """
    rows, scores = np.array([], np.int64), np.array([], np.int64)
    for more, found, rest in walk:
        own = fits[more]
        rows, scores = np.concatenate([rows, more[own]]), np.concatenate([scores, found[own]])
        if all(rest < low or np.count_nonzero((scores <= high) & (scores > rest)) >= k for low, high in ranges):
            break
    out = []
    for low, high in ranges:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
        inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))][:k]
        out.append(np.stack([ids[rows[inside]], scores[inside]]))
    return out


def _quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, v): components times ``scale``, rounded down, packed as 64-bit integers; incomplete rows are left out."""

    def pack(batch: pa.RecordBatch) -> dict:
        values = [np.floor(scale * np.array(x, np.float64)).astype("<i8").tobytes() for x in batch["embedding"].to_pylist()]
        return {"vec_id": batch["vec_id"], "label": batch["label"], "v": values}

    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    rows = vectors.select(*[F.col(c).cast(t).alias(c) for c, t in (("vec_id", "long"), ("label", "long"), ("embedding", "array<double>"))])
    return map_batches(rows.where(whole), pack, "vec_id bigint, label bigint, v binary")


def _clustered(anchors: DataFrame, blocks: int, members: int) -> DataFrame:
    """``anchors`` with their ``block``, and their ``cluster`` in it of up to about ``members``."""

    def cluster(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        units = _unit(_matrix(block["v"])).astype(np.float32)
        found = learn_clusters(units, 1.0, members).place(units, block["vec_id"].to_numpy())
        return block.append_column("cluster", pa.array(found, pa.int64()))

    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInArrow(cluster, T.StructType([*dealt.schema, T.StructField("cluster", T.LongType())]))


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, shards: int, ask: Callable, schema: str) -> DataFrame:
    """``ask(anchor, walk, ids, labels)`` for every anchor and shard of ``rows``; it yields tuples of ``schema``."""
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    names = T.StructType.fromDDL(schema).names

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            vectors = _matrix(held["v"])
            members = _matrix(asked["v"], vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, members.shape[1] - vectors.shape[1])))
            facts, clusters = asked.drop_columns(["v"]).to_pylist(), asked["cluster"].to_numpy()
            for cluster in np.unique(clusters):
                own = np.flatnonzero(clusters == cluster)
                shared = SharedList(vectors, members[own])
                for i in own:
                    out.extend(ask(facts[i], shared.walk(members[i]), ids, labels))
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * len(names))], names=names)

    left = anchors.withColumn("shard", all_of(shards)).groupBy("block", "shard")
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "v", F.lit(1)), F.lit(shards)).cast("int"))
    return left.cogroup(dealt.withColumn("block", all_of(blocks)).groupBy("block", "shard")).applyInArrow(search, schema)


def _first(found: DataFrame, k: int, keys: list[str], score: str, vec_id: str) -> DataFrame:
    """The first ``k`` rows for ``keys`` over all shards, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
    members: int = 32,
    shard_rows: int = 8192,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (vec_id, label, embedding).

    Anchors are the rows that meet the condition ``is_anchor`` on ``vec_id``.
    A score is the inner product with the anchor, after every component was
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    first ``positives`` other rows of its label, and each gets the first
    ``negatives`` rows of other labels that score ``least`` to ``most`` per
    cent of what it scores.  Higher scores come first, equal ones by
    ``vec_id``.

    Rows in which the id, the label, the vector or a component is NULL or not
    finite take no part; missing components count as zero.  Rows with the
    anchor's own ``vec_id`` are never its positives.  Other repeated rows each
    count, but a repeated anchor is asked for once, with the least of its
    labels and vectors.  Other columns are ignored, and an empty table gives an
    empty one.
    """
    rows = stored(_quantised(vectors, scale), "vectors")
    first = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("x")).select("vec_id", "x.label", "x.v")
    shards, blocks = (-(-x.count() // shard_rows) or 1 for x in (rows, first))
    anchors = stored(_clustered(first, blocks, members), "anchors")
    everything = (-(1 << 62), 1 << 62)

    def ask_positives(anchor: dict, walk: Iterator, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        fits = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        for positive, score in best(walk, ids, fits, [everything], positives)[0].T.tolist():
            yield anchor["vec_id"], positive, score

    def ask_negatives(anchor: dict, walk: Iterator, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        scores = [p["positive_score"] for p in anchor["positives"]]
        ranges = [(-(-least * score // 100), most * score // 100) for score in scores]
        for p, found in zip(anchor["positives"], best(walk, ids, labels != anchor["label"], ranges, negatives)):
            for negative, score in found.T.tolist():
                yield anchor["vec_id"], p["place"], p["positive_id"], p["positive_score"], negative, score

    near = _search(anchors, rows, blocks, shards, ask_positives, "vec_id bigint, positive_id bigint, positive_score bigint")
    chosen = _first(near, positives, ["vec_id"], "positive_score", "positive_id").where("positive_score >= 0")
    known = chosen.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("place"), "positive_id", "positive_score"))).alias("positives"))
    asking = stored(anchors.join(known, "vec_id"), "anchors")
    schema = "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _search(asking, rows, blocks, shards, ask_negatives, schema)
    ranked = _first(found, negatives, ["anchor_id", "place"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
