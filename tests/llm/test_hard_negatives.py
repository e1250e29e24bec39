"""Hard negatives against brute force.  All vectors are made up for the tests."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.hard_negatives import MultiIndex, cells_by_bound, half_codebook, mine_hard_negatives


def brute_force(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, own, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in usable if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == own][:5]:
            fit = [(i, -s) for s, i, label in scored if label != own and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fit[:3], 1)}
    return found


def check(spark, rows, step):
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id int, embedding array<float>, label int, score string").repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % step == 0).collect()]
    assert set(got) == brute_force([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows],
                                   lambda i: i % step == 0)
    assert len(set(got)) == len(got)
    return got


def test_hard_negatives_equal_brute_force(spark):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.4) for _ in range(7)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in centres[i % 6]], draw.randrange(4)) for i in range(2500)]
    # Copies of one vector (ties), and vectors that take no part.
    rows += [(3000 + i, rows[0][1], i % 2) for i in range(300)]
    rows += [(4000, None, 1), (4004, [0.1, None] + [0.0] * 5, 1), (4008, [float("nan")] + [0.0] * 6, 1), (4012, [float("inf")] * 7, 1), (4016, [0.5] * 7, None)]
    assert len(check(spark, rows, 100)) > 100


def test_windows_of_a_query_share_its_scores():
    """Five windows of one query cost no more inner products than one."""
    draw = np.random.default_rng(3)
    vectors = np.floor(draw.normal(size=(5000, 8)) * 100)
    index = MultiIndex(np.arange(5000), np.arange(5000) % 3, vectors, [half_codebook(vectors[:, :4]), half_codebook(vectors[:, 4:])])
    met = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            met.append(other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    high = np.array([9e4, 7e4, 5e4, 3e4, 1e4])
    scores = vectors @ vectors[7]
    index._bounds = lambda queries: MultiIndex._bounds(index, np.asarray(queries))
    window, ids, values = index.best(vectors[7:8].view(Counted), np.array([7]), np.array([1]), (np.zeros(5, int), high / 2, high), False, 3)
    expected = [(w, i, scores[i]) for w, h in enumerate(high)
                for i in sorted((i for i in range(5000) if i % 3 != 1 and h / 2 <= scores[i] <= h), key=lambda i: (-scores[i], i))[:3]]
    assert list(zip(window, ids, values)) == expected
    assert sum(met) <= 5000


def test_few_rows(spark):
    check(spark, [(0, [0.5, 0.5], 1), (1, [0.4, 0.4], 1), (2, [0.3, 0.3], 2)], 1)
    check(spark, [(0, [0.5, 0.5], 1)], 1)
    assert check(spark, [], 1) == []


def test_cells_come_in_order_of_their_bounds():
    draw = np.random.default_rng(1)
    first, second = draw.normal(size=9), draw.normal(size=5)
    walk = list(cells_by_bound(first, second))
    assert [b for b, *_ in walk] == sorted((x + y for x in first for y in second), reverse=True)
    assert len({(i, j) for _, i, j in walk}) == 45


def test_stored_embeddings(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    got = {tuple(r) for r in mine_hard_negatives(rows, F.col("vec_id") % 50 == 0).collect()}
    assert got == brute_force([tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()], lambda i: i % 50 == 0)
