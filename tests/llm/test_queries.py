"""The corpus jobs over whole tables, against plain Python over the same tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyroute.llm import queries
from tests.llm import test_decontaminate, test_lm_score, test_pii, test_simhash


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def documents(folder):
    return [(r["doc_id"], r["text"]) for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def same(got, want):
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_contaminated_documents(spark, folder):
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()]
    owners = {}
    for item, text in items:
        w = test_decontaminate.words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            owners.setdefault(tuple(w[i:i + n]), set()).add(item)
    want = []
    for doc, text in documents(folder):
        w, hit, found = test_decontaminate.words(text), set(), set()
        for n in {len(window) for window in owners}:
            for i in range(len(w) - n + 1):
                if o := owners.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= o
        want.append((doc, len(w), len(hit), len(found - {None}), sha(",".join(sorted(str(x) for x in found - {None}))), bool(hit)))
    same(queries.contaminated_documents(spark, folder), want)


def test_simhash_components(spark, folder):
    prints = {doc: test_simhash.by_hand(text) for doc, text in documents(folder)}
    distinct = sorted(set(prints.values()))
    roots = test_simhash.groups([(a, b) for i, a in enumerate(distinct) for b in distinct[i:] if (a ^ b).bit_count() <= 2], distinct)
    least = {}
    for doc, p in prints.items():
        least[roots[p]] = min(doc, least.get(roots[p], doc))
    same(queries.simhash_components(spark, folder), [(doc, f"{p:016x}", least[roots[p]]) for doc, p in prints.items()])


def test_language_model_scores(spark, folder):
    rows = [(doc, text, zlib.crc32(str(doc).encode()) % 7 != 2) for doc, text in documents(folder)]
    want = sorted((r[0], *r[1:]) for r in test_lm_score.by_hand(rows))
    got = sorted(map(tuple, queries.language_model_scores(spark, folder).collect()))
    learned = {doc: learn for doc, _, learn in rows}
    assert [(r[0], *r[2:5]) for r in got] == [r[:4] for r in want] and all(r[1] != learned[r[0]] for r in got)
    assert np.allclose([r[5:] for r in got], [r[4:] for r in want])


def test_repeated_passages(spark, folder):
    texts = [(doc, (text or "").encode()) for doc, text in documents(folder)]
    counts = Counter(hash(d[p:p + 200]) for _, d in texts for p in range(len(d) - 199))
    want = []
    for doc, d in texts:
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 199):
            if counts[hash(d[p:p + 200])] > 1:
                gone[p:p + 200] = True
        spans = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if len(d) else 0
        want.append((doc, len(d), int(gone.sum()), spans, sha(np.frombuffer(d, np.uint8)[~gone[:-1]].tobytes())))
    same(queries.repeated_passages(spark, folder), want)


def test_personal_data(spark, folder):
    kinds = ["email", "ip", "card", "phone"]
    got = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    docs = documents(folder)
    assert len(got) == len(docs)
    for doc, text in docs:
        spans = test_pii.by_hand(text)
        base = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        row = got[doc]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, _, kind in spans) for k in kinds]
        assert row.base_sha256 == sha(",".join(base)) and set(base) <= set(filter(None, row.spans.split(",")))


def test_judged_urls(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r["page_id"]: r["url"] for r in pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"]).to_pylist()}
    for row in queries.judged_urls(spark, folder).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ("allow", "block")
        assert rule is None or row.verdict == rules[rule]


def test_languages_of_held_out_documents(spark, sf_dir):
    truth = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{sf_dir}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = queries.languages_of_documents(spark, sf_dir).collect()
    assert len(rows) == len(truth) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]) > 0.97
