"""The texts are made up: three languages of invented words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.llm.byte_gru import ByteGru
from skyroute.llm.language_id import identify, train

WORDS = {"aa": ["tolun", "mekar", "osti", "vun"], "bb": ["çéla", "ouré", "lê", "quix"], "cc": ["schab", "würn", "gt", "zeuk"]}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, 30), lang) for i, lang in enumerate(list(WORDS) * 60)]
    rows += [(900, None, "aa"), (901, "123", "bb"), (902, "x", None)]
    return train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_and_odd_texts(spark, model):
    rng = random.Random(9)
    rows = [(lang, text(rng, lang, n)) for lang in WORDS for n in (1, 5, 40, 400) for _ in range(20)]
    rows += [("cc", text(rng, "cc", 40_000)), ("und", None), ("und", ""), ("und", "12 !? 34"), ("und", " \n")]
    df = spark.createDataFrame(rows * 2, "truth string, text string").withColumn("Language", F.lit(1))
    got = identify(df, model)
    assert got.columns == ["truth", "text", "language"]
    got = got.collect()
    long = [r for r in got if r.text is None or len(r.text) > 20]
    assert len(got) == 2 * len(rows) and all(r.language["lang"] == r.truth for r in long)
    assert np.mean([r.language["lang"] == r.truth for r in got]) > 0.95
    assert all(0 <= r.language["score"] <= 1 for r in got)
    assert all(r.language == ("und", 0.0) for r in got if r.truth == "und")


def test_text_decides_alone(spark, model):
    df = spark.createDataFrame([(1, "tolun vun"), (2, "tolun vun")], "doc_id long, text string")
    alone = identify(df.limit(1), model).first().language
    assert all(abs(r.language["score"] - alone["score"]) < 1e-6 for r in identify(df, model).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert identify(docs, train(docs)).first().language == ("und", 0.0)
    assert identify(docs.limit(0), train(docs.limit(0))).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = ByteGru(3, 4)
    net.params = {k: v.astype(np.float64) for k, v in net.params.items()}
    codes, labels = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)
    _, grads = net.gradients(codes, labels)
    for name, values in net.params.items():
        spots = [tuple(rng.integers(0, n) for n in values.shape) for _ in range(5)]
        if name.endswith("byte"):
            spots = [(i, codes[0, 0]) for i in range(0, 12, 3)]
        for spot in spots:
            old, losses = values[spot], []
            for step in (1e-2, -1e-2):
                values[spot] = old + step
                losses.append(net.gradients(codes, labels)[0])
            values[spot] = old
            assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][spot]) < 2e-4
