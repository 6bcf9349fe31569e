import random
import re
from collections import Counter

import pytest

from skyroute.llm import spelling

LOWER = str.maketrans({c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(texts, least=7, occurrences=2, ratio=10):
    words = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= least and n >= occurrences}
    forms, close = {}, {}
    for w, n in words.items():
        close[w] = sorted((u for u in words if near(w, u)), key=lambda u: (-words[u], u))
        if close[w] and words[close[w][0]] >= ratio * n:
            forms[w] = close[w][0]
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        yield w, forms.get(w), root, n, len(close[w]), words.get(forms.get(w))


def corpus(seed):
    """Made-up words in runs of few letters, with typing errors."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("aabé") for _ in range(rng.randrange(3, 12))) for _ in range(60)]
    said = []
    for name in names:
        for _ in range(rng.choice([2, 3, 30, 400])):
            word = list(name)
            for _ in range(rng.choice([0] * 12 + [1, 1, 2])):
                i = rng.randrange(len(word) + 1)
                word[i:i + rng.randrange(2)] = rng.choice(["", "a", "b", "ÿ"])
            said.append("".join(word).upper().replace("É", "é") if rng.random() < 0.2 else "".join(word))
    rng.shuffle(said)
    return [rng.choice(" \n.,1Ā€").join(said[i:i + 40]) for i in range(0, len(said), 40)]


@pytest.mark.parametrize(("least", "occurrences", "ratio", "shard"), [(7, 2, 10, 1 << 20), (4, 1, 2, 50), (1, 1, 3, 20)])
def test_equals_comparison_of_all_words(spark, least, occurrences, ratio, shard, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    texts = [*corpus(least), None, "", "...", "x" * 3000, "x" * 2999 + "y X" + "x" * 2999, "É é Ã ã × ÷", "Â abcdefg abcdefg", "abcdefgŃabcdefh"]
    texts += texts[:3]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word long, text string").repartition(3)
    got = [tuple(r) for r in spelling.group_variants(df, least=least, occurrences=occurrences, ratio=ratio).collect()]
    assert sorted(got) == sorted(by_hand(texts, least, occurrences, ratio))


def test_chain_of_forms(spark):
    texts = ["rouling " * 2, "routling " * 20, "routing " * 0 + "routlings " * 200, "routelings " * 2000, "routelingss " * 20000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r for r in spelling.group_variants(df).collect()}
    assert {r.root for r in got.values()} == {"routelingss"} and got["rouling"].form == "routling"


def test_no_words(spark):
    df = spark.createDataFrame([(None,), ("",), ("short words only",)], "text string")
    assert spelling.group_variants(df).count() == 0 == spelling.group_variants(df.limit(0)).count()


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="frequent"):
        spelling.group_variants(spark.createDataFrame([("a",)], "text string"), ratio=1)
