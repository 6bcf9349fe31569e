import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skyroute.llm import lm_score
from skyroute.llm.lm_score import PRIOR, score_texts

END, BEFORE = 1, 0


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), END]


def by_hand(rows):
    train = [tokens(t) for _, t, learn in rows if learn]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([BEFORE, *t], t))
    n, v = sum(single.values()), len(single)
    single[BEFORE] = len(train)

    def alone(w):
        return (single[w] + 1) / (n + v + 1)

    for key, text, _ in rows:
        t = tokens(text)
        score = 0.0
        for h, w in zip([BEFORE, *t], t):
            score += math.log10((pairs[h, w] + PRIOR * alone(w)) / (single[h] + PRIOR) if single[h] else alone(w))
        yield key, len(t), sum(single[w] > 0 for w in t), n, sum(math.log10(alone(w)) for w in t), score


def check(spark, rows, parts=3):
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumns({"key": F.lit(1), "block": F.lit(2), "score": F.lit("x")})
    got = sorted(map(tuple, score_texts(df.repartition(parts), F.col("learn")).collect()), key=str)
    want = sorted(by_hand(rows), key=str)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in want])


def corpus():
    rng = random.Random(6)
    words = ["the", "Fox", "fox", "über", "Ü", "ran", "to", "a.", "\x00", " "]
    texts = [" \t\n".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(60)]
    return [(i, t, i % 7 != 2) for i, t in enumerate([*texts, None, "", " ", "never seen here", *texts[:5], "the fox " * 30_000])]


def test_equals_counting_by_hand(spark):
    check(spark, corpus())


def test_many_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "SHARD_GRAMS", 40)
    check(spark, corpus(), 9)


def test_requests_that_travel_in_steps(spark, monkeypatch):
    steps = []
    spread = lm_score._spread
    monkeypatch.setattr(lm_score, "SHARD_GRAMS", 40)
    monkeypatch.setattr(lm_score, "FAN_OUT", 3)
    monkeypatch.setattr(lm_score, "_spread", lambda shards: steps.append(spread(shards)[0]) or spread(shards))
    assert spread(27) == (3, 3) and spread(10) == (3, 3) and spread(3) == (1, 3)
    check(spark, corpus(), 9)
    assert min(steps) > 1, steps


def test_requests_grow_in_proportion_to_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "FAN_OUT", 4)
    rng = random.Random(2)
    sent = {}
    for size in (8, 32):  # a block for each partition, and twice as many shards
        rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(300)), True) for i in range(size)]
        df = spark.createDataFrame(rows, "key long, text string, learn boolean").repartitionByRange(size, "key").select("key", "learn", "text")
        blocks = df.mapInArrow(lm_score._pack, "block long, keys array<long>, learn array<boolean>, vocabulary binary, ids binary, sizes binary")
        sent[size] = [asked.count() for asked in lm_score.requests(blocks, 2 * size)]
        assert max(sent[size]) <= 2 * 4 * 1.5 * size
    assert sum(sent[32]) < 8 * sum(sent[8])


def test_nothing_to_learn_from(spark):
    check(spark, [(1, "a b", False), (2, None, None)])
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    rng = random.Random(8)
    follow = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}

    def text():
        out = ["a"]
        while len(out) < 50:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    df = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    held = [r for r in score_texts(df, F.col("doc_id") >= 40).collect() if r.doc_id < 40]
    assert len(held) == 40 and all(r.score > 0.8 * r.base_score for r in held)
