import math
from collections import Counter

from pyspark.sql import functions as F

from skyroute.llm.mixing import mix_sources, repetition_rates, uniform


def corpus(spark, sizes, extra=""):
    rows = [(i, s, f"text {i}") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_shares_follow_the_weights(spark):
    docs = corpus(spark, {"big": 6000, "small": 1500, "tiny": 500, None: 200, "unlisted": 100})
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("tiny", 2.0), (None, 0.5), ("absent", 9.0)], "source string, weight double")
    out = mix_sources(docs, weights)
    got = Counter(r.source for r in out.collect())
    for source, weight in {"big": 1.0, "small": 1.0, "tiny": 2.0, None: 0.5}.items():
        expected = 8300 * weight / 4.5
        assert abs(got[source] - expected) < 5 * math.sqrt(expected * 8)
    assert got["unlisted"] == 0


def test_counts_are_poisson_and_repeatable(spark):
    docs = corpus(spark, {"a": 4000, "b": 100})
    weights = spark.createDataFrame([("a", 0.1), ("b", 0.9)], "source string, weight double")
    rate = {r.source: r.rate for r in repetition_rates(docs, weights, "source", 1.0).collect()}
    out = mix_sources(docs, weights)
    counts = Counter(r.doc_id for r in out.collect())
    assert counts == Counter(r.doc_id for r in mix_sources(docs.repartition(7), weights).collect())
    a = [counts[i] for i in range(4000)]
    assert abs(sum(n == 0 for n in a) / 4000 - math.exp(-rate["a"])) < 0.03
    b = [counts[i] for i in range(4000, 4100)]  # a mean of 36.9 is drawn in steps
    assert abs(sum(b) / 100 - rate["b"]) < 3 and 15 < sum((n - rate["b"]) ** 2 for n in b) / 100 < 80


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, None, None), (1, "s", ""), (1, "s", ""), (2, "s", "x" * 100_000)], "doc_id long, source string, text string",
    ).withColumns({"copy": F.lit("x"), "rate": F.lit(0), "rate_below": F.lit(1), "weight": F.lit(2)})
    out = mix_sources(docs, total=20.0)
    assert out.columns == ["doc_id", "source", "text", "rate", "rate_below", "weight", "copy"]
    counts = Counter(r.doc_id for r in out.collect())
    assert counts[None] > 0 and counts[1] % 2 == 0 and counts[2] > 0
    assert mix_sources(docs.limit(0)).count() == 0


def in_random_order(values):
    rising = sum(a < b for a, b in zip(values, values[1:], strict=False))
    return 0.4 < rising / len(values) < 0.6


def test_order_is_random(spark):
    assert in_random_order([r.doc_id for r in mix_sources(corpus(spark, {"a": 2000})).collect()])


def test_rows_without_a_key_are_shuffled_too(spark):
    docs = corpus(spark, {"a": 2000}).withColumns({"doc_id": F.lit(None).cast("long"), "facts": F.create_map("text", "text")})
    rows = mix_sources(docs, total=8.0).where("copy = 1").collect()
    assert len(rows) == 2000 and in_random_order([int(r.text.split()[1]) for r in rows])


def test_weights_that_fit_no_source_give_an_empty_mixture(spark):
    docs = corpus(spark, {"a": 20, "b": 5})
    for weights in ([("c", 1.0)], [("a", 0.0)]):
        assert mix_sources(docs, spark.createDataFrame(weights, "source string, weight double")).count() == 0


def test_copies_equal_inverting_the_distribution_by_hand(spark):
    docs = corpus(spark, {"a": 300, "b": 20}).withColumn("u", uniform(17, F.col("doc_id"), F.lit(1)))
    rate = {r.source: r.rate for r in repetition_rates(docs, None, "source", 1.0).collect()}
    counts = Counter(r.doc_id for r in mix_sources(docs).collect())
    for row in docs.where("source = 'a'").collect():  # means of more than 8 are drawn in steps
        n, p = 0, math.exp(-rate["a"])
        below = p
        while below <= row.u:
            n += 1
            p *= rate["a"] / n
            below += p
        assert counts[row.doc_id] == n


def test_texts_are_shuffled_once(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "copy" in line or "SortMergeJoin" in line]
    assert len(moved) == 1
