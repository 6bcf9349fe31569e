import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.llm import repeats
from skyroute.llm.suffix_order import longest_factors, suffix_ranks


def by_hand(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, d in enumerate(data):
        for p in range(len(d) - length + 1):
            places[d[p:p + length]].append((i, p))
    gone = [np.zeros(len(d), bool) for d in data]
    for found in places.values():
        for i, p in found[1:] if keep_first else found * (len(found) > 1):
            gone[i][p:p + length] = True
    for d, g in zip(data, gone, strict=True):
        spans = int((g & ~np.r_[False, g[:-1]]).sum()) if len(g) else 0
        yield len(d), int(g.sum()), spans, bytes(b for b, x in zip(d, g, strict=True) if not x)


def corpus(seed):
    rng = random.Random(seed)
    words = ["ab", "c", "é", "de ", "  ", "fgh", "x", "\n", "ü."]
    passage = ["".join(rng.choice(words) for _ in range(rng.randrange(8, 60))) for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passage) if rng.random() < 0.4 else "".join(chr(rng.randrange(97, 123)) for _ in range(rng.randrange(30))) for _ in range(rng.randrange(5))]
        texts.append("".join(parts))
    return [*texts, None, "", "a", "ab" * 40, "z" * 500, "abc" * 9 + "q", *texts[:10], "ab" * 40]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize(("length", "parts", "shard"), [(12, 1, 1 << 20), (40, 6, 200), (13, 6, 200)])
def test_equals_search_by_hand(spark, keep_first, length, parts, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    texts = corpus(length)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).withColumns({"key": F.lit(1), "kept": F.lit(2), "block": F.lit(3)})
    if parts > 1:
        df = df.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(df, length=length, keep_first=keep_first).collect()}
    for i, want in enumerate(by_hand(texts, length, keep_first)):
        assert (*got[i][:3], bytes(got[i][3])) == want, (i, texts[i])


def test_production_length_and_long_texts(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdef ") for _ in range(90_000))
    near = long[:40_000] + "!" + long[40_001:]
    texts = [long, near, "x" + long[500:699], "y" + long[500:701] + "z", "w" * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in repeats.remove_repeats(df, keep_first=False).collect()}
    assert [got[i].n_removed for i in range(5)] == [89_999, 89_999, 0, 201, 20_000]
    assert [got[i].n_spans for i in range(5)] == [2, 2, 0, 1, 1] and bytes(got[1].kept) == b"!"


@pytest.mark.parametrize("keep_first", [False, True])
def test_passage_that_very_many_texts_share(spark, keep_first):
    rng = random.Random(5)
    shared = "".join(rng.choice("abcdef") for _ in range(90))
    texts = ["".join(rng.choice("ghijkl") for _ in range(20)) + shared + "".join(rng.choice("mnopqr") for _ in range(20 + i % 3)) for i in range(700)]
    texts += texts[100:110]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(df, length=50, keep_first=keep_first).collect()}
    for i, want in enumerate(by_hand(texts, 50, keep_first)):
        assert (*got[i][:3], bytes(got[i][3])) == want, i


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_ranks():
    rng = np.random.default_rng(3)
    for length in (8, 13, 30, 200):
        text = np.tile(rng.integers(97, 99, 60), 4)[:200].astype(np.uint8)
        text[rng.integers(0, 200, 3)] = 120
        whole = [text[i:i + length].tobytes() for i in range(len(text))]
        ranks = suffix_ranks(text, length)
        assert [sorted(whole).index(w) + 1 for w in whole] == ranks.tolist()


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_longest_factors_equal_comparing_all_positions(letters):
    rng = np.random.default_rng(letters)
    text = np.tile(rng.integers(97, 97 + letters, 70), 3).astype(np.uint8)
    text[rng.integers(0, 210, 4)] = 120
    for length, step in ((8, 1), (13, 3), (60, 1)):
        starts = np.arange(0, len(text) - length, step)

        def shared(i, j, length=length):
            return next((k for k in range(length) if text[i + k] != text[j + k]), length)

        earlier = [max((shared(i, j) for j in starts[:n]), default=0) for n, i in enumerate(starts)]
        later = [max((shared(i, j) for j in starts[n + 1:]), default=0) for n, i in enumerate(starts)]
        for least in (1, 8, length):
            got = [x.tolist() for x in longest_factors(text, starts, length, least)]
            assert got == [[n * (n >= least) for n in want] for want in (earlier, later)]
    assert [len(x) for x in longest_factors(text, starts[:0], 8)] == [0, 0]
