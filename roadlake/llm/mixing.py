"""A training mix in which each source reaches a target share of the words.

Targets follow the sources' weights and stop at a few times a source's size.
A source below its target is repeated whole as often as the target allows;
what then remains is a budget of words to fill with a part of its documents.
The budget is fitted by subset sum over a histogram: documents are counted by
their exact length, most of the budget is taken evenly from all lengths, and a
bounded knapsack decides how many documents of each length fill the rest.
Which documents those are follows from a seeded hash.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import same_as, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORDS = r"[^\x20\x09-\x0D]+"

#: Documents of one source and length are dealt into so many cells by hash, so that none has to be ranked whole.
CELLS = 1024


def share_out(sizes: Sequence[int], weights: Sequence[int], most: int = MAX_REPEATS) -> list[Fraction]:
    """Targets that share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight, until no
    target is above its limit.
    """
    targets = [Fraction(0)] * len(sizes)
    open_, budget = list(range(len(sizes))), Fraction(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        over = [i for i in open_ if budget * weights[i] > most * sizes[i] * total]
        if not over:
            for i in open_:
                targets[i] = budget * weights[i] / total
            break
        for i in over:
            targets[i] = Fraction(most * sizes[i])
        budget -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over]
    return targets


def _knapsack(items: Iterable[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many of each length sum to the largest reachable total up to ``budget``.

    ``items`` are (length, count).  Bit k of an integer says whether k can be
    reached; each length enters in multiples of 1, 2, 4 ... of itself.
    """
    reach, full, steps = 1, (1 << (budget + 1)) - 1, []
    for length, count in items:
        many = 1
        while count and length <= budget and not reach >> budget & 1:
            many = min(many, count)
            steps.append((length, many, reach))
            reach |= reach << (length * many) & full
            count, many = count - many, 2 * many
    left, picks = reach.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> left & 1:
            left -= length * many
            picks[length] = picks.get(length, 0) + many
    return picks


def fit_budget(histogram: dict[int, int], budget: int, seed: int = 0, window: int = 1 << 16) -> dict[int, int]:
    """How many documents of each length fill ``budget`` words, given their number per length.

    The last ``window`` words are left to the knapsack, which finds their best
    fit.  For the words before them every length gives its even share, rounded
    down, and lengths in seeded order give one more.  The result never exceeds
    the budget.
    """
    total = sum(length * count for length, count in histogram.items())
    if not total or budget <= 0:
        return {}
    even = max(0, budget - window)
    picks = {length: min(count, count * even // total) for length, count in histogram.items()}
    left = budget - sum(length * n for length, n in picks.items())
    order = sorted(histogram)
    random.Random(seed).shuffle(order)
    for length in order:
        if left - length >= window and picks[length] < histogram[length]:
            picks[length] += 1
            left -= length
    for length, n in _knapsack(((x, histogram[x] - picks[x]) for x in order), left).items():
        picks[length] += n
    return {length: n for length, n in picks.items() if n}


def _fits(sizes: DataFrame, budgets: dict[str | None, int], seed: int) -> DataFrame:
    """(source, size, picked): documents of each length that fill each source's budget."""

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        picks = fit_budget(dict(zip(rows["size"].to_pylist(), rows["count"].to_pylist())), budgets[key[0].as_py()], seed)
        return pa.table({"source": pa.array([key[0].as_py()] * len(picks), pa.string()), "size": pa.array(list(picks), pa.int64()), "picked": pa.array(list(picks.values()), pa.int64())})

    return sizes.groupBy("source", "size").agg(F.count("*").alias("count")).groupBy("source").applyInArrow(fit, "source string, size bigint, picked bigint")


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for every row of ``docs``.

    ``size`` counts the words of the text (NULL: 0).  Sources in code-point
    order, NULL last, take ``weights`` in turn.  ``copies`` says how often the
    mix takes the document: at most ``max_repeats`` times, and never for a text
    without words.  The same rows give the same mix on every run.

    One row per source and one per source and length are small: the first
    decide the targets on Spark's driver, the second are fitted in one task per
    source.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    totals = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, share_out([totals[s] for s in order], [weights[i % len(weights)] for i in range(len(order))], max_repeats)))
    whole = {s: int(targets[s] / totals[s]) if totals[s] else 0 for s in order}
    budgets = {s: round(targets[s]) - whole[s] * totals[s] for s in order}
    sources = spark.createDataFrame(
        [(s, totals[s], float(targets[s]), whole[s]) for s in order], "__source string, source_size bigint, target double, whole bigint"
    )

    own = F.xxhash64("doc_id", F.lit(seed))
    placed = rows.where("size > 0").withColumn("own", own).withColumn("cell", F.pmod("own", F.lit(CELLS)))
    cells = placed.groupBy("source", "size", "cell").agg(F.count("*").alias("n"))
    fits = _fits(rows.where("size > 0"), budgets, seed).toDF("__source", "__size", "picked")
    before = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    needs = (
        cells.join(fits, same_as("source", "__source") & (F.col("size") == F.col("__size")))
        .withColumn("need", F.col("picked") - F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where("need > 0")
        .select(F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("cell").alias("__cell"), "need")
    )
    in_cell = Window.partitionBy("source", "size", "cell").orderBy("own", "doc_id")
    picked = (
        placed.withColumn("place", F.row_number().over(in_cell))
        .join(needs, same_as("source", "__source") & (F.col("size") == F.col("__size")) & (F.col("cell") == F.col("__cell")), "left")
        .select("doc_id", "source", "size", F.coalesce(F.col("place") <= F.col("need"), F.lit(False)).cast("long").alias("extra"))
    )
    empty = rows.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("extra"))
    return (
        picked.unionAll(empty)
        .join(sources, same_as("source", "__source"))
        .select("doc_id", "size", "source", "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).alias("copies"))
    )
