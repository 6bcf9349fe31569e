import re

import pytest
from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import functions as F

from skyroute.llm import decontaminate
from skyroute.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "One two three four five six seven eight nine ten eleven twelve"


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size=10):
    doc = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                if item is not None:
                    found.add(str(item))
    return len(doc), hit, sorted(found)


ITEMS = [(1, ITEM), (2, "Étude n°5, ß-test"), (3, None), (4, "..."), (10, ITEM + " thirteen"), (None, "null id"), (5, "a a a a a a a a a a a")]
TEXTS = [
    ITEM, "x " + ITEM.upper().replace(" ", "--") + " y", "two three four", "", None, "!!!",
    "x étude N 5 ß TEST etude", "Étude n 5 ß test", "one NULL id, two", "a " * 30, ITEM + ". " + ITEM, "b " * 50_000 + ITEM,
    "one two three four five six seven eight nine", "ten eleven twelve",
]


def check(spark, **options):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, ITEM)], "doc_id long, text string").coalesce(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_contamination(docs, items, **options).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        n, hit, found = by_hand(row.text, ITEMS)
        got = row.contamination
        assert got.n_words == n and got["items"] == found, row.text
        runs = list(zip(got.run_starts, got.run_ends))
        assert {i for a, b in runs for i in range(a, b)} == hit
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:]))
        if hit:
            assert words(got.cleaned) == [w for i, w in enumerate(words(row.text)) if i not in hit]
        else:
            assert got.cleaned is None


def test_equals_search_by_hand(spark):
    check(spark)


@pytest.mark.parametrize("at_once", [2, 3, 100])
def test_benchmark_in_several_slices(spark, at_once, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICES_AT_ONCE", at_once)
    sent, released = [], []
    broadcast, destroy = SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(SparkContext, "broadcast", lambda *a: sent.append(1) or broadcast(*a))
    monkeypatch.setattr(Broadcast, "destroy", lambda *a: released.append(1) or destroy(*a))
    check(spark, slice_bytes=40)
    assert len(sent) > 4 and len(sent) - len(released) <= at_once


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string").withColumn("Contamination", F.lit(1)).withColumn("n words", F.lit(2))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    out = find_contamination(docs, items.limit(0))
    assert out.columns == ["doc_id", "text", "n words", "contamination"] and out.first().contamination.run_starts == []
    assert find_contamination(docs.limit(0), items).count() == 0
