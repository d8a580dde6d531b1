"""Connected components and shortest routes of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.session import materialize


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v, m): each pair with m, the smallest of u and all its partners."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: hang every larger neighbour of
    a node on the smallest one, then hang a node's smaller neighbours and the
    node itself on the smallest.  The number of passes grows with the
    logarithm of the longest chain, a node's neighbours are never collected,
    and every pass is written to the shared folder.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.selectExpr("a AS u", "b AS v").unionAll(edges.selectExpr("b AS u", "a AS v"))
        large = _hang_on_smallest(both).where("v > u").selectExpr("v AS u", "m AS v").distinct()
        small = _hang_on_smallest(large).selectExpr("explode(array(struct(u AS a, m AS b), struct(v AS a, m AS b))) AS e")
        edges = materialize(small.select("e.a", "e.b").where("a <> b").distinct())
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def shortest_routes(links: DataFrame, most: int) -> DataFrame:
    """(source, target, cost): the least sum of costs on any route between two different nodes, up to ``most``.

    ``links`` are one-way, as (source, target, cost) with whole costs of zero or
    more.  Every pass adds one link to the routes that the pass before found or
    made cheaper, so it ends once no route can be improved.
    """
    ends = ["source", "target"]
    least = lambda routes: routes.where((F.col("source") != F.col("target")) & (F.col("cost") <= most)).groupBy(*ends).agg(F.min("cost").alias("cost"))
    links = materialize(least(links))
    onward = links.toDF("via", "target", "more")
    known = fresh = links
    while not fresh.isEmpty():
        longer = fresh.withColumnRenamed("target", "via").join(onward, "via").select(*ends, (F.col("cost") + F.col("more")).alias("cost"))
        before = known.withColumnRenamed("cost", "before")
        fresh = materialize(least(longer).join(before, ends, "left").where("before IS NULL OR cost < before").drop("before"))
        known = materialize(least(known.unionAll(fresh)))
    return known
