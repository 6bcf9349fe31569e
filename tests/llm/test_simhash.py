import random
import re

import xxhash
from pyspark.sql import functions as F

from skyroute.llm import simhash
from skyroute.llm.components import connected_components


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_documents_equal_search_by_hand(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice(["the", "Über", "fox", "ran", "é", "to", "town"]) + str(rng.randrange(9)) for _ in range(n)) for n in (1, 2, 3, 40, 300)]
    texts = [*base, *base, None, "", " \t\n", *[b.replace("fox", "cat", 1) for b in base for _ in range(2)], "A B c", "x " * 70_000]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("simhash", F.lit(1))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: by_hand(t) for i, t in enumerate(texts)}
    roots = groups([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{v:016x}", roots[k]) for k, v in prints.items()}
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(roots.values()))


def test_texts_decide_what_is_a_duplicate(spark):
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(50)) for _ in range(12)]
    rows = [(5, t) for t in texts[:6]] + [(None, t) for t in texts[4:10]] * 2 + [(3, texts[0]), (9, texts[8]), (5, texts[1]), (7, texts[10]), (7, texts[11])]
    docs = spark.createDataFrame([(t, k, 0) for k, t in rows], "text string, doc_id long, digest int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [3, 5, 5, 5, 5, 5, None, None, 9, None, 7, 7]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, ids, strict=True))


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_within_every_distance(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {0, (1 << 64) - 1}
    for c in centres:
        for _ in range(12):
            values.add(c)
            for _ in range(rng.randrange(4)):
                c ^= 1 << rng.randrange(64)
    prints = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    nodes = sorted(map(signed, values))
    for paired in (1, 32):  # all through the values between, or all by pairs
        monkeypatch.setattr(simhash, "PAIRED", paired)
        for d in (1, 2, 3) if paired == 32 else (1, 2):
            links = [tuple(r) for r in simhash.linked_fingerprints(prints, d).collect()]
            near = [(a, b) for a in nodes for b in nodes if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= d]
            assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= d for a, b in links)
            assert groups(links, nodes) == groups(near, nodes)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {x for a, b in edges if a != b for x in (a, b)}
    assert got == groups(edges, nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0 and simhash.without_near_duplicates(docs).count() == 0
