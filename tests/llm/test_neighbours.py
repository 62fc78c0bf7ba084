from __future__ import annotations

import numpy as np

from plantgrid.llm.neighbours import build_index, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def exact(rows, asked, count):
    out = {}
    for q, vector in asked:
        scores = [(-float((np.float64(v) * np.float64(vector)).sum()), i) for i, v in rows if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:count]]
    return out


def search(spark, rows, count=20, **options):
    index = build_index(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(3))
    found = {}
    for r in nearest(index, index.where("vec_id % 20 = 0"), count, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 48))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 48))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    want = exact(rows, rows[::20], 20)
    for options in ({}, {"block": 40}):
        got = search(spark, rows, **options)
        assert got.keys() == want.keys()
        hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
        assert hits >= 0.99 * 20 * len(want)


def test_vector_that_a_third_of_the_rows_repeat(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 48)).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    ids = 20 * np.arange(len(vectors))
    got = search(spark, list(zip(ids.tolist(), vectors.tolist())))
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    want = -np.sort(-scores, axis=1)[:, :20]
    assert [len(got[i]) for i in ids] == [20] * len(ids)
    np.testing.assert_allclose([[score for _, score in got[i]] for i in ids], want)


def test_odd_vectors_ties_and_few_candidates(spark):
    odd = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 1.0])]
    sound = [(0, [1.0, 2.0]), (7, [2.0, 1.0]), (8, [2.0, 1.0]), (8, [2.0, 1.0]), (20, [3.0, 3.0]), (20, [3.0, 3.0])]
    assert search(spark, odd + sound) == {
        0: [(20, 9.0), (20, 9.0), (7, 4.0), (8, 4.0), (8, 4.0)],
        20: [(0, 9.0), (7, 9.0), (8, 9.0), (8, 9.0)],
    }
    assert search(spark, odd + sound, count=1) == {0: [(20, 9.0)], 20: [(0, 9.0)]}
    assert search(spark, []) == {}
