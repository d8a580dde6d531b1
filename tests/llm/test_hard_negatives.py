"""Hard negatives compared with scores of all rows."""

import math
import random

import numpy as np
import pytest

from roadlake.llm.hard_negatives import SharedList, best, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, cluster string"


def expected(rows, scale=256):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing every anchor with every row."""
    rows = [(i, l, [math.floor(scale * x) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, anchor in [r for r in rows if r[0] % 100 == 0]:
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, l) for i, l, v in rows)
        for ps, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [(n, ns) for ns, n, l in scored if l != label and -30 * ps <= -100 * ns <= -90 * ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (n, ns) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: clustered vectors with ties and copies, vectors that point away, odd ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, i % 4, [round(x + rng.gauss(0, 0.3), 1) for x in rng.choice(centres)]) for i in range(1, 900)]
    rows += [(10_000 + i, 3, rows[i][2]) for i in range(0, 60, 3)]
    odd = [(None, 1, [1.0]), (1000, None, [1.0]), (1100, 1, None), (1200, 1, [None]), (1300, 1, [math.nan]), (1400, 1, [math.inf])]
    return rows + odd + [(1500, 1, []), (1600, 2, [1.0, 2.0]), (1700, 9, [1.0] * 7), (1801, 0, [0.0] * 6)]


@pytest.mark.parametrize("members, shard_rows", [(32, 8192), (2, 7), (3, 400)])
def test_equals_all_scores(spark, rows, members, shard_rows):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(vectors, "vec_id % 100 = 0", members=members, shard_rows=shard_rows).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_empty_table_and_single_label(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 100 = 0").count() == 0
    alone = spark.createDataFrame([(i, 1, [1.0, i / 9], None) for i in range(0, 300, 50)], SCHEMA)
    assert hard_negatives(alone, "vec_id % 100 = 0").count() == 0


def test_repeated_rows_each_count(spark):
    rows = [(0, 1, [1.0, 0.0], ""), (0, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (2, 2, [0.5, 0.0], "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256, 128 * 256)] * 2


def test_walk_ends_early():
    rng = np.random.default_rng(0)
    vectors = np.floor(256 * (np.repeat(np.eye(8), 500, 0) + rng.normal(0, 0.02, (4000, 8)))).astype(np.int64)
    shared, steps = SharedList(vectors, vectors[:5]), []
    walk = (steps.append(1) or x for x in shared.walk(vectors[0], 64))
    (ids, scores), = best(walk, np.arange(4000), np.ones(4000, bool), [(-(1 << 62), 1 << 62)], 5)
    whole = vectors @ vectors[0]
    assert scores.tolist() == sorted(whole.tolist())[:-6:-1] and (whole[ids] == scores).all()
    assert len(steps) < 5
