import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.llm import quality_rules, queries
from skyroute.llm.quality_rules import STATISTICS, Rule, RuleModel, text_statistics, train


def by_hand(text):
    data = (text or "").encode()
    words = re.findall(rb"[^ \t-\r]+", data)

    def share(pattern):
        return len(re.findall(pattern, data)) / max(len(data), 1)

    def of_words(n):
        return n / max(len(words), 1)

    lowered = [w.lower() for w in words]
    return [
        math.log1p(len(data)), share(rb"[A-Z]"), share(rb"[0-9]"), share(rb"[ \t-\r]"), share(rb"\n"), share(rb"[.,]"),
        share(rb"[!-+\-/:-@\[-`{-~]"), share(rb"[\x00-\x08\x0e-\x1f\x7f-\xff]"), of_words(sum(map(len, words))),
        of_words(sum(len(w) == 1 for w in words)), of_words(sum(w[-1:].isupper() for w in words)),
        of_words(sum(bool(re.search(rb"[!-+\-/:-@\[-`{-~]", w)) for w in words)), of_words(len(set(lowered))),
        of_words(sum(a == b for a, b in zip(lowered, lowered[1:], strict=False))), of_words(max(Counter(lowered).values(), default=0))]


def test_statistics_of_whole_texts(spark):
    texts = [None, "", " \n", "One one ONE two.\nÉté & 12-3 !", "a" * 50_000 + " b" * 60_000, "x y", "\x7f\x01 {z}", "A-B C"]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*texts, *texts])], "doc_id long, text string, length double").coalesce(2)
    got = text_statistics(df, carry=["doc_id"]).collect()
    assert len(got) == 16
    for row in got:
        assert row.statistics.asDict() == pytest.approx(dict(zip(STATISTICS, by_hand((texts * 2)[row.doc_id]), strict=True))), row.doc_id


def test_rules_as_columns_equal_rules_on_arrays(spark):
    rng = random.Random(2)
    values = np.array([[rng.choice([0.0, 0.25, 0.5, 1.0]) for _ in STATISTICS] for _ in range(60)])
    rules = {Rule((("length", 0.0, 0.5), ("digits", -math.inf, 0.25))): 1.5, Rule((("capitals", 0.25, math.inf),)): -2.0}
    model = RuleModel(0.3, rules)
    want = 1 / (1 + np.exp(-(0.3 + sum(w * r.holds(values) for r, w in rules.items()))))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "i long, v array<double>")
    statistics = F.struct(*[F.col("v")[k].alias(name) for k, name in enumerate(STATISTICS)])
    got = df.select("i", statistics.alias("s")).select(model.score(F.col("s")).alias("score")).collect()
    assert [r.score for r in got] == pytest.approx(want.tolist())


def test_penalised_weights_are_optimal():
    rng = np.random.default_rng(5)
    x = (rng.random((800, 12)) < 0.4).astype(np.float32)
    labels = (rng.random(800) < 1 / (1 + np.exp(1 - 3 * x[:, 0] + 2 * x[:, 1]))).astype(float)
    base, weights = quality_rules._lasso(x, labels, 0.02)
    slope = x.T @ (1 / (1 + np.exp(-(base + x @ weights))) - labels) / len(x) / x.std(0)
    assert 2 <= (weights != 0).sum() < 12 and weights[0] > 1 and weights[1] < -0.5
    assert np.allclose(slope[weights != 0], -0.02 * np.sign(weights[weights != 0]), atol=1e-4)
    assert (np.abs(slope) <= 0.02 + 1e-4).all()


def test_labels_missing_or_all_the_same(spark):
    df = text_statistics(spark.createDataFrame([(i, "some text", None) for i in range(30)], "doc_id long, text string, quality int"))
    assert train(df) == RuleModel(0.0)
    assert train(df.limit(0)) == RuleModel(0.0)
    assert train(df.withColumn("quality", F.lit(1))).base > 2
    mixed = train(df.withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int")))
    assert not mixed.weights and mixed.base == pytest.approx(math.log(2))


def test_held_out_documents(spark, sf_dir):
    got = queries.quality_of_documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = got.join(labels, "doc_id", "left").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held_out = [r for r in rows if r.held_out and r.quality is not None]
    assert len(held_out) > 50 and np.mean([r.predicted == r.quality for r in held_out]) > 0.95


def test_odd_tables(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "odd")
    assert queries.quality_of_documents(spark, folder).where("score IS NULL").count() == 0
