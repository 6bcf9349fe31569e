"""Finds personal data: e-mail and ip addresses, payment cards and phone numbers.

Fixed patterns find the usual spellings.  A semi-Markov conditional random field then looks at
what is left around digits and at-signs, and adds spellings that the patterns miss, such as a
card number in dotted groups.  It learns from the corpus itself: what the patterns match in a
bounded sample, also rewritten in other spellings, against everything they reject.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from skyroute.llm.span_crf import MAX_CHARS, SpanCrf, luhn, reach
from skyroute.llm.texts import buffer, hashed_excerpt, hashed_sample, map_texts, quoted

KINDS = ("email", "ip", "card", "phone")
#: Documents in the training sample, the characters read from each, and the data and other numbers
#: taken from those.
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 20_000
SAMPLE_EACH = 3
#: Stretches of text that the field learns from, at most.
SAMPLE_STRETCHES = 1500

FOUND = StructType([
    StructField("spans", ArrayType(StructType([
        StructField("kind", StringType(), False), StructField("start", LongType(), False),
        StructField("end", LongType(), False), StructField("added", BooleanType(), False),
    ]), False)),
    StructField("redacted", StringType()),
])
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = np.isin(np.arange(256), list(b"0123456789@"))
_SIGN = re.compile(r"[0-9]+|@")


def _emails(text: str) -> list[tuple[int, int]]:
    """Each at-sign with all allowed characters before it and a dotted name after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        free = at + 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end()))
            free = m.end()
        at = text.find("@", free)
    return found


def _ips(text: str) -> list[tuple[int, int]]:
    """Four numbers up to 255 with dots between; in longer rows of numbers, each next four."""
    found = []
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append((at, end))
            at = end + 1
    return found


def _numbers(text: str, pattern: re.Pattern, least: int, most: int, checked: bool) -> list[tuple[int, int]]:
    found = []
    for m in pattern.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if least <= len(digits) <= most and (not checked or luhn(digits)):
            found.append(m.span())
    return found


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """The spans (start, end, kind) that the fixed patterns find, by start and kind."""
    by_kind = (_emails(text), _ips(text), _numbers(text, _CARD, 14, 19, True), _numbers(text, _PHONE, 10, 15, False))
    spans = [(a, KINDS.index(kind), b) for kind, found in zip(KINDS, by_kind, strict=True) for a, b in found]
    return [(a, b, KINDS[k]) for a, k, b in sorted(spans)]


def _stretches(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The text around digits and at-signs, outside ``taken``, as far as an entity can extend."""
    found, low = [], 0
    for a, b, _ in [*sorted(taken), (len(text), len(text), "")]:
        first = len(found)
        for m in _SIGN.finditer(text, low, max(low, a)):
            start, end = reach(text, *m.span(), low, a)
            if len(found) > first and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
        low = max(low, b)
    return found


def _respelled(rng: random.Random, span: str, kind: str) -> str:
    """Another spelling of the same datum."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return rng.choice([".", "/", "  ", " - "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        return rng.choice([span[1:], "00" + span[1:], span[1:].replace(" ", "-"), span.replace(" ", "/")])
    if kind == "ip":
        return span.replace(".", rng.choice(["[.]", " . ", ",", "-"]))
    return span.replace("@", rng.choice([" @ ", "@ ", " @"]))


def _spoiled(rng: random.Random, span: str, kind: str) -> str:
    """Much the same characters, but no datum: a wrong check digit, a number above 255, too few digits."""
    if kind == "card":
        return span[:-1] + str((int(span[-1]) + rng.randrange(1, 9)) % 10)
    if kind == "ip":
        return "999" + span[span.index("."):] if "." in span else "999,1"
    return span[:len(span) // 3] + "7" if kind == "phone" else span[:span.index(".", span.index("@"))]


def _example(before: str, datum: str, after: str, kind: str | None) -> tuple[str, list[tuple[int, int, str]]]:
    """The stretch of text that holds ``datum``, and where in it the datum stands if it is of a kind."""
    text, at = before + datum + after, len(before)
    around = [(a, b) for a, b in _stretches(text, []) if a < at + len(datum) and b > at]
    lo, hi = around[0][0], around[-1][1]
    return text[lo:hi], [(at - lo, at - lo + len(datum), kind)] if kind else []


def _drawn(rng: random.Random, found: list) -> list:
    return rng.sample(found, min(SAMPLE_EACH, len(found)))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SpanCrf:
    """A field that tells personal data from other numbers, learned from a bounded sample.

    Long texts give an excerpt from a place that their key decides, and examples are drawn from
    anywhere in it, so data that stand late in a text are learned like any other.
    """
    sample = hashed_sample(docs.where(F.col(quoted(text)).rlike("[0-9@]")), key, SAMPLE_DOCS)
    rows = sorted({r[0] for r in sample.select(hashed_excerpt(key, text, SAMPLE_CHARS)).collect()})
    rng = random.Random(4)
    examples: list[tuple[str, list[tuple[int, int, str]]]] = []
    for doc in rows:
        spans = pattern_spans(doc)
        examples += [(doc[a:b][:400], []) for a, b in _drawn(rng, _stretches(doc, spans))]
        for k, (a, b, kind) in _drawn(rng, list(enumerate(spans))):
            before = doc[max([a - MAX_CHARS, 0, *(end for _, end, _ in spans[:k])]):a]
            after = doc[b:min([b + MAX_CHARS, *(start for start, _, _ in spans[k + 1:k + 2])])]
            for datum in (_respelled(rng, doc[a:b], kind), doc[a:b]):
                lead = rng.choice(["", "", str(rng.randrange(3000)) + " "])
                examples.append(_example(before + lead, datum, after, kind))
            examples.append(_example(before, _spoiled(rng, _respelled(rng, doc[a:b], kind), kind), after, None))
    rng.shuffle(examples)
    model = SpanCrf(KINDS)
    if any(gold for _, gold in examples):
        model.fit(examples[:SAMPLE_STRETCHES])
    return model


def find_spans(text: str, model: SpanCrf | None) -> list[tuple[int, int, str, bool]]:
    """All personal data in a text as (start, end, kind, added by the model)."""
    base = pattern_spans(text)
    spans = [(a, KINDS.index(kind), b, False) for a, b, kind in base]
    if model and model.weights:
        for lo, hi in _stretches(text, base):
            spans += [(lo + a, KINDS.index(kind), lo + b, True) for a, b, kind in model.best(text[lo:hi])]
    return [(a, b, KINDS[k], added) for a, k, b, added in sorted(spans)]


def _redacted(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    parts, here = [], 0
    for a, b, kind, _ in spans:
        if a >= here:
            parts += [text[here:a], f"<{kind}>"]
        here = max(here, b)
    return "".join([*parts, text[here:]])


def find_personal_data(docs: DataFrame, model: SpanCrf | None, text: str = "text", into: str = "personal", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of each text's personal data.

    ``spans`` lists kind, start, end (characters, end exclusive) and whether the model added
    it, by start and then in the order of ``KINDS``.  ``redacted`` is the text with a tag such
    as ``<email>`` in place of each datum, or null where there is none.  Null texts have none.
    """
    def kernel(texts: pa.LargeStringArray) -> list[pa.Array]:
        data, at = buffer(texts)
        signs = np.r_[0, np.cumsum(_SIGNS[data])][at]
        spans, redacted = [[] for _ in texts], [None] * len(texts)
        for k in np.flatnonzero(np.diff(signs)).tolist():
            whole = texts[k].as_py()
            if found := find_spans(whole, model):
                spans[k] = [{"kind": kind, "start": a, "end": b, "added": added} for a, b, kind, added in found]
                redacted[k] = _redacted(whole, found)
        return [pa.array(spans, _SPANS), pa.array(redacted, pa.string())]

    return map_texts(docs, text, into, FOUND, kernel, carry)
