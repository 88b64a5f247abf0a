"""Nearest neighbours against brute force."""

import math
import random

from churnlens.llm.neighbours import nearest_neighbours


def made_vectors():
    rng = random.Random(6)
    centres = [[rng.gauss(0, 5) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 1) for x in rng.choice(centres)]) for i in range(1200)]
    rows += [(2000 + i, [1.0] * 8) for i in range(40)] + [(3000 + i, [float(i % 3)] * 8) for i in range(20)]
    rng.shuffle(rows)
    return rows


def brute(rows, queries, k):
    out = {}
    for q, v in queries:
        near = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(v, w, strict=True))), i) for i, w in rows if i != q and any(w))
        out[q] = near[:k]
    return out


def test_exact_and_relaxed_search(spark):
    rows = made_vectors()
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "1 as shard", "2 as rank").repartition(4)
    asked = [r for r in rows if r[0] % 20 == 0 and any(r[1])]
    want = brute(rows, asked, 10)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("id % 20 = 0"), relaxed=1, shard_vectors=300).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == want.keys()
    for q in want:
        assert [i for _, i in got[q]] == [i for _, i in want[q]]
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for (a, _), (b, _) in zip(got[q], want[q], strict=True))
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, vectors.where("id % 20 = 0"), shard_vectors=300).collect()}
    assert len(found & {(q, i) for q in want for _, i in want[q]}) >= 9 * len(want)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [inf, 1.0]), (7, [nan, 1.0]), (None, [1.0, 1.0]), (8, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = [tuple(r) for r in nearest_neighbours(vectors, vectors).orderBy("query_id", "rank").collect()]
    assert [r[:3] for r in got] == [(0, 1, 1), (0, 2, 8), (1, 1, 0), (1, 2, 8), (8, 1, 0), (8, 2, 1)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == nearest_neighbours(vectors, vectors.limit(0)).count() == 0
