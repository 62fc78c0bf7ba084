from __future__ import annotations

import hashlib
import math
import random

from plantgrid.llm.clusters import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def by_hand(rows, clusters, rounds, seed, components, scale):
    kept = [
        (i, [math.floor(x * scale) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        placed = [(near(v)[1], v) for _, v in kept]
        for i in range(len(centroids)):
            mine = [v for c, v in placed if c == i]
            if mine:
                centroids[i] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centroids


def test_matches_plain_k_means(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(4)]
    # quarters are exact in single precision
    rows = [(i, [round(4 * (x + rng.gauss(0, 0.4))) / 4 for x in rng.choice(centres)], "c") for i in range(150)]
    rows += [(200, None, "c"), (201, [], "c"), (202, [1.0] * 4, "c"), (203, [1.0, None, 1.0, 1.0, 1.0], "c")]
    rows += [(204, [float("nan")] * 5, "c"), (205, [float("-inf")] * 5, "c"), rows[3], rows[3], *[(300 + i, [2.0] * 5, None) for i in range(80)]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for clusters in (1, 7):
        placed, found = cluster_vectors(table, clusters, 4, 2, 5, 10)
        expected, centroids = by_hand(rows, clusters, 4, 2, 5, 10)
        assert sorted(map(tuple, placed.collect())) == expected
        got = {r.cluster: r for r in found.collect()}
        assert [list(got[i].centroid) for i in range(clusters)] == centroids
        for i in range(clusters):
            mine = [d for _, c, d in expected if c == i]
            assert (got[i].rows, got[i].inertia) == (len(mine), sum(mine))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], "a"), (2, [0.5, 0.25], "a")], SCHEMA)
    placed, clusters = cluster_vectors(table, components=2)
    assert sorted(map(tuple, placed.collect())) == [(1, 0, 0), (2, 0, 0)] and clusters.count() == 2
    placed, clusters = cluster_vectors(table.limit(0), components=2)
    assert placed.count() == clusters.count() == 0
