"""Clusters integer vectors around centroids, keeping every vector's dot products up to date.

The squared distance of a vector x to a centroid c is x.x - 2 x.c + c.c.  Of these only x.c needs
both, so a table keeps it for each vector and centroid, exactly, as integers.  When centroids
move, a vector adds to each product just the components in which that centroid changed, times
its own; centroids settle, so rounds read less and less of the vectors.  The nearest centroid
follows from the products alone.

Vectors never leave their task: a round sends back one sum of vectors per cluster.  The table of
a round is kept by the executors, on disk where memory is short.  What a lost executor held is
worked out again from its part of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.texts import quoted

#: Components must be smaller than this, so that squared distances stay exact.
LARGEST = 1 << 26


def _checked(weights: Column) -> Column:
    large = F.exists(weights, lambda w: F.abs(w) >= LARGEST)
    return F.when(large, F.raise_error(F.lit(f"a vector has a component of {LARGEST} or more"))).otherwise(weights.cast("array<int>"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _moved(old: np.ndarray, new: np.ndarray):
    """Brings the products of each vector from the ``old`` centroids to the ``new`` ones."""
    changes = [(c, np.flatnonzero(a != b), (b - a)[a != b]) for c, (a, b) in enumerate(zip(old, new, strict=True))]
    lengths = (new ** 2).sum(1)
    k, dimensions = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = _matrix(batch["weights"], dimensions), _matrix(batch["products"], k).copy()
            for c, at, change in changes:
                if len(at):
                    products[:, c] += vectors[:, at] @ change
            to_centroids = lengths - 2 * products
            nearest = to_centroids.argmin(1)
            distance = to_centroids[np.arange(len(nearest)), nearest] + batch["length"].to_numpy()
            lists = pa.ListArray.from_arrays(np.arange(0, products.size + 1, k, dtype=np.int32), products.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["weights"], batch["length"], lists, pa.array(nearest, pa.int32()), pa.array(distance)],
                ["key", "weights", "length", "products", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3, key: str = "vec_id", weights: str = "weights",
) -> tuple[DataFrame, list[list[int]]]:
    """The nearest of ``k`` centroids for each vector, and the centroids after ``rounds`` rounds.

    ``weights`` holds integers.  Vectors that are null, hold a null or do not have ``dimensions``
    components take no part; repeated rows count as often as they stand there.  The first
    centroids are the vectors whose ``seed:key`` has the smallest sha256 (fewer than ``k``
    if there are fewer vectors).  In a round every vector goes to its nearest centroid, ties to
    the smaller number, and every centroid with vectors moves to their mean, rounded down.
    Returns ``key``, ``cluster`` and the squared ``distance`` after the last move; no rows and no
    centroids if no vector takes part.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(quoted(key)).alias("key"), F.col(quoted(weights)).alias("weights"))
    rows = rows.where((F.size("weights") == dimensions) & ~F.exists("weights", lambda w: w.isNull())).withColumn("weights", _checked(F.col("weights")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "weights").limit(k).collect()
    centroids = np.array([r.weights for r in first], np.int64).reshape(-1, dimensions)
    if not first:
        return rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []

    state = "weights array<int>, length long, products array<long>, cluster int, distance long"
    length = F.aggregate("weights", F.lit(0).cast("long"), lambda total, w: total + w.cast("long") * w)
    table = rows.select("key", "weights", length.alias("length"), F.array_repeat(F.lit(0).cast("long"), len(first)).alias("products"))
    old, kept = np.zeros_like(centroids), None
    sums = [F.sum(F.get("weights", F.lit(d)).cast("long")) for d in range(dimensions)]
    for turn in range(rounds + 1):
        table = table.mapInArrow(_moved(old, centroids), f"key {kind}, {state}").persist(StorageLevel.MEMORY_AND_DISK)
        if turn < rounds:
            old, centroids = centroids, centroids.copy()
            for cluster, n, *total in table.groupBy("cluster").agg(F.count("*"), *sums).collect():
                centroids[cluster] = [s // n for s in total]
        else:
            result = table.select(F.col("key").alias(key), "cluster", "distance").checkpoint()
        if kept is not None:
            kept.unpersist()
        kept = table
    kept.unpersist()
    return result, centroids.tolist()
