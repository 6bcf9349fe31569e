import random

from pyspark.sql import functions as F

from skyroute.llm import queries
from skyroute.llm.topk import quantized, top_k
from tests.support import assert_same_bag


def by_hand(vectors, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], w)), i) for i, w in vectors.items() if i != q)
        out.update((q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1))
    return out


def test_sparse_rows_ties_and_blocks(spark):
    rng = random.Random(1)
    vectors = {i: [rng.choice([0, 0, 0, 1, -2, 3]) for _ in range(rng.randrange(9))] for i in range(-40, 200)}
    vectors[7] = []
    rows = [*vectors.items(), *list(vectors.items())[:9], (None, [1]), (999, None)]
    df = spark.createDataFrame(rows, "id long, weights array<long>").withColumn("asks", F.lit("x"))
    for block_weights in (1 << 20, 100):
        got = top_k(df, F.col("id") % 10 == 0, 5, block_weights).collect()
        assert {tuple(r) for r in got} == by_hand(vectors, [i for i in vectors if i % 10 == 0], 5) and len(got) == 24 * 5


def test_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (1, [1])], "id long, weights array<long>")
    assert [tuple(r) for r in top_k(df, F.col("id") == 0).collect()] == [(0, 1, 1, 1)]
    assert top_k(df.limit(0), F.col("id") == 0).count() == 0


def test_quantized(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(quantized(F.col("v"))).collect()] == [[512, -1], None, None, None, None, []]


def test_embeddings_equal_sql(spark, sf_dir):
    assert_same_bag(queries.nearest_embeddings(spark, sf_dir), sf_dir, queries.NEAREST_EMBEDDINGS_SQL)
