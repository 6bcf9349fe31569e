from pyspark.sql import functions as F

from skyroute.llm.url_filter import host_reputation, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_parts_and_rules(spark):
    cases = [
        ("HTTP://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("x://example.net/en", "example.net", "/en", "net/", "block"),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net", "net", "", None, "allow"),
        ("x://a.example.com/de/1", "a.example.com", "/de/1", "example.com/de/", "block"),
        ("x://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", "allow"),
        ("x://É.com?/de/", "É.com", "", None, "allow"),
        ("no scheme.net/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("x://line\nbreak.net/a\nb", "line\nbreak.net", "/a\nb", "net/", "block"),
        ("x://" + "a" * 50_000 + ".net/", "a" * 50_000 + ".net", "/", "net/", "block"),
    ]
    df = spark.createDataFrame([(i, c[0], None) for i, c in enumerate([*cases, cases[0]])], "page_id long, url string, bad boolean")
    df = df.withColumns({"host": F.lit(1), "verdict": F.lit(2), "rule": F.lit(3)})
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got == dict(enumerate([c[1:] for c in [*cases, cases[0]]]))
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_reputation_is_shrunk_towards_owners(spark):
    rows = []
    for host, bad, good in [
        ("a.rotten.com", 80, 20), ("b.rotten.com", 70, 30), ("few.rotten.com", 1, 0), ("a.fine.com", 2, 98),
        ("b.fine.com", 3, 97), ("few.fine.com", 1, 0), ("x.fine.co.uk", 0, 50), ("y.other.co.uk", 25, 25),
    ]:
        rows += [(host, True)] * bad + [(host, False)] * good
    rows += [("new.rotten.com", None), ("new.fine.com", None)]
    df = spark.createDataFrame(rows, "host string, bad boolean")
    rep = {r.host: r for r in host_reputation(df).collect()}
    assert rep["few.fine.com"].mean < 0.5 < rep["few.rotten.com"].mean
    assert rep["new.fine.com"].mean < rep["few.fine.com"].mean and rep["new.fine.com"].n == 0
    assert rep["new.rotten.com"].least < rep["few.rotten.com"].least < rep["a.rotten.com"].least
    assert abs(rep["a.rotten.com"].mean - 0.8) < 0.03 and rep["a.rotten.com"].mean < 0.8
    pages = df.select(F.monotonically_increasing_id().alias("page_id"), F.concat(F.lit("http://"), "host", F.lit("/")).alias("url"), "bad")
    verdicts = {r.host: r.verdict for r in judge_urls(pages, {}).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} >= {"a.rotten.com", "b.rotten.com"}
    assert {h for h, v in verdicts.items() if v == "allow"} >= {"a.fine.com", "few.fine.com", "new.fine.com", "x.fine.co.uk"}
