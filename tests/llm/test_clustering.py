import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyroute.llm import queries
from skyroute.llm.clustering import cluster_vectors


def by_hand(rows, k=8, rounds=10, seed=3):
    """Assignments, distances and centroids, with every distance worked out in full."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([r[1] for r in rows], object)
    centroids = [list(v) for v in x[:k]]
    for turn in range(rounds + 1):
        far = np.array([((x - np.array(c, object)) ** 2).sum(1) for c in centroids], object).T
        nearest = np.array([min(range(len(centroids)), key=lambda c, d=d: (d[c], c)) for d in far])
        if turn < rounds:
            centroids = [[int(s) // int((nearest == c).sum()) for s in x[nearest == c].sum(0)] if (nearest == c).any() else old for c, old in enumerate(centroids)]
    return [(r[0], int(c), int(d[c])) for r, c, d in zip(rows, nearest, far, strict=True)], centroids


@pytest.mark.parametrize("partitions", [1, 5])
def test_equals_distances_in_full(spark, partitions):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-9, 0, 0, 1, 40]) * (i % 4) for _ in range(3)]) for i in range(300)]
    rows += [*rows[:5], *[(900 + i, [7, 7, 7]) for i in range(150)]]
    odd = [(1000, None), (1001, []), (1002, [1, 2]), (1003, [1, None, 3]), (1004, [1, 2, 3, 4])]
    df = spark.createDataFrame([(i, w, 0, "x") for i, w in rows + odd], "id long, w array<long>, cluster int, products string").repartition(partitions)
    for k, rounds in ((8, 10), (3, 0), (1, 2)):
        got, centroids = cluster_vectors(df, k, rounds, dimensions=3, key="id", weights="w")
        want, expected = by_hand(rows, k, rounds)
        assert centroids == expected and sorted(map(tuple, got.collect())) == sorted(want)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, [-5, 0])], "vec_id long, weights array<long>")
    got, centroids = cluster_vectors(df, dimensions=2)
    assert len(centroids) == 3 and got.where("distance > 0").count() == 0
    got, centroids = cluster_vectors(df, dimensions=4)
    assert centroids == [] and got.columns == ["vec_id", "cluster", "distance"] and got.count() == 0


def test_components_too_large_to_be_exact(spark):
    df = spark.createDataFrame([(1, [1 << 40])], "vec_id long, weights array<long>")
    with pytest.raises(Exception, match="component"):
        cluster_vectors(df, dimensions=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_equal_distances_in_full(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = []
    for row in pq.read_table(f"{path}/embeddings.parquet").to_pylist():
        v = row["embedding"]
        if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v):
            rows.append((row["vec_id"], [int(np.floor(1024 * float(x))) for x in v]))
    found, centroids = by_hand(rows)
    inertia = [sum(d for _, c, d in found if c == k) for k in range(8)]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, c, d, inertia[c], sum(inertia), sha[c]) for i, c, d in found]
    assert sorted(map(tuple, queries.clustered_embeddings(spark, path).collect())) == sorted(want)
