from __future__ import annotations

import hashlib
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from quarry.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string"


def plain_clusters(rows, dimensions, clusters, rounds):
    """Assigns and moves step by step, measuring every vector against every centroid."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in order[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        of = [assign(v)[1] for _, v in kept]
        middle = [[sum(x) // len(x) for x in zip(*[v for (_, v), b in zip(kept, of) if b == k])] or c for k, c in enumerate(middle)]
    return sorted((i, *assign(v)[::-1]) for i, v in kept), middle


def made_up_vectors(seed, rows, dimensions):
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 1, (5, dimensions))
    vectors = np.round(middles[rng.integers(0, 5, rows)] + rng.normal(0, 0.4, (rows, dimensions)), 1).astype(np.float32)
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize(("dimensions", "clusters", "rounds"), [(8, 6, 3), (5, 16, 4), (1, 3, 1), (64, 16, 3)])
def test_clusters_match_measuring_everything(spark, dimensions, clusters, rounds):
    rows = made_up_vectors(dimensions, 300, dimensions)
    rows += [(1000 + i, rows[3][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [nan] * dimensions), (2003, [inf] * dimensions), (2004, [None] * dimensions),
             (2005, [1.0] * (dimensions + 1))]
    table = spark.createDataFrame([(i, v, 0, "another column") for i, v in rows], SCHEMA)
    found, middle = centroids.cluster_vectors(table, dimensions=dimensions, clusters=clusters, rounds=rounds)
    want, want_middle = plain_clusters(rows, dimensions, clusters, rounds)
    assert middle.tolist() == want_middle
    assert sorted(map(tuple, found.collect())) == want


def test_cells_bound_every_distance():
    rng = np.random.default_rng(1)
    vectors, middle = rng.integers(-90, 90, (200, 7)), rng.integers(-90, 90, (9, 7))
    marks = np.sort(rng.integers(-80, 80, (7, 15)), axis=1)
    cells = centroids.Cells(np.column_stack([vectors.min(axis=0), marks]), np.column_stack([marks - 1, vectors.max(axis=0)]))
    packed = cells.of(vectors)
    low, high = (sum(t[i][packed[:, i]] for i in range(packed.shape[1])) for t in cells.tables(middle))
    far = centroids.distances(vectors, middle)
    assert (low <= far).all() and (far <= high).all()
    assert (centroids.possible(packed, cells.tables(middle)).sum(axis=1) < 9).any()


def test_empty_and_fewer_vectors_than_clusters(spark):
    for rows in ([], [(1, [0.5, 0.5], 0, "")], [(1, [0.5, 0.5], 0, ""), (None, [0.1, -0.5], 0, "")]):
        found, middle = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2)
        assert found.count() == len(middle) == len(rows)


def test_query_adds_up_distances(spark, sf001):
    rows = centroids.embedding_clusters(spark, sf001).collect()
    want, middle = plain_clusters([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()], 64, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == want
    for r in rows:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()
