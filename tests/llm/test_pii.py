"""All personal data here is made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from skyroute.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, s):
    digits = [int(c) for c in s if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in s.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(a, b, list(PATTERNS)[k]) for a, k, b in sorted(found)]


TEXTS = [
    "a@b.c", "x a.b+c@d-e.f.g. y@z", "a@b@c.de", "@a.b", "a@b.c@d.e", "é.x@y.zü.w", "1.2.3.4", "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.02.3.255",
    "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1111 5", "4111111111111112", "+1 (523) 555-1055", "+49 30 1234567890123", "++1234567890", "+1234567890+12 34",
    "", None, "\U0001f600 mail me: q@w.er \U0001f600 +1.234.567.8901", "9" * 40_000, "a" * 40_000 + "@", "+1" + " " * 20_000, "1." * 20_000, "@" * 20_000,
]

SPELLINGS = {
    "email": ["ann @ mail.com", "ann@ mail.com", "ann @mail.com"],
    "card": ["4111.1111.1111.1111", "4111/1111/1111/1111", "4111  1111  1111  1111", "4111 - 1111 - 1111 - 1111"],
    "ip": ["10[.]0[.]0[.]1", "10 . 0 . 0 . 1", "10,0,0,1", "10-0-0-1"],
    "phone": ["1 (523) 555-1055", "001 (523) 555-1055", "1-(523)-555-1055", "+1/(523)/555-1055"],
}


def test_patterns_equal_plain_expressions():
    for text in TEXTS:
        if text is None or len(text) < 1000:
            assert pii.pattern_spans(text or "") == by_hand(text), text
        else:
            pii.pattern_spans(text)  # ends soon
    long = "word " * 50_000 + "a@b.c" + " 1.2.3.4" * 50
    assert len(pii.pattern_spans(long)) == 51


def test_training_reaches_the_end_of_long_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(pii.SpanCrf, "fit", lambda self, examples: learned.extend(examples))
    filler = "word " * 20_000
    docs = spark.createDataFrame([(i, f"{filler}{'a@b.c ' * 10}late{i}@mail.example " + "1 word " * 3000) for i in range(60)], "doc_id long, text string")
    pii.train(docs)
    assert any(re.search("late[0-9]+ ?@", text) for text, _ in learned)


def test_field_adds_other_spellings_and_leaves_numbers_alone(spark):
    rows, n = [], 0
    for i in range(400):
        card = next(f"4{i:03}{j:012}"[:16] for j in range(10**11, 10**11 + 20) if valid("card", f"4{i:03}{j:012}"[:16]))
        rows += [f"pay {card} now", f"call +1 ({200 + i}) 555-{1000 + i} today", f"from 10.{i % 250}.7.{i % 99} ok", f"to ann{i}@mail{i % 7}.example.com ok",
                 f"in {1600 + i} we had {i * 37} items and {i}.5 more", f"id {hashlib.sha1(str(i).encode()).hexdigest()} x"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = pii.train(docs)
    assert [s[2] for s in pii.find_spans("card 4111.1111.1111.1111 thanks", model)] == ["card"]
    assert [s[2] for s in pii.find_spans("call 1 (523) 555-1055 soon", model)] == ["phone"]
    for kind, spellings in SPELLINGS.items():
        for spelling in spellings:
            found = pii.find_spans(f"so use {spelling} for now, please", model)
            assert found == [(7, 7 + len(spelling), kind, True)], spelling
    for clean in ("lunch @ noon. Then we go", "card 4111 - 1111 - 1111 - 1112", "card 4111.1111.1111.1112", "in 1999 and 2004 there were 12,500 of 3.75", "section 4.2 part 17", "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"):
        assert pii.find_spans(clean, model) == [], clean
    out = pii.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").withColumn("PERSONAL", F.lit(0)), model)
    assert out.columns == ["doc_id", "text", "personal"]
    for row in out.collect():
        base = [(s.start, s.end, s.kind) for s in row.personal.spans if not s.added]
        if row.text is None or len(row.text) < 1000:
            assert base == by_hand(row.text)
        assert (row.personal.redacted is None) == (not row.personal.spans)
    redacted = pii.find_personal_data(spark.createDataFrame([("to a@b.c, 1.2.3.4",)], "text string"), None).first().personal.redacted
    assert redacted == "to <email>, <ip>"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_personal_data(docs, pii.train(docs)).count() == 0
