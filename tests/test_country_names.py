import os
import random
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyroute.operators.similar_names import closest_names
from skyroute.plans import country_names


def key(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name)).strip(" ").lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggested(spelling, listed):
    near = [(edits(key(spelling), k), name) for name, k in listed.items() if abs(len(k) - len(key(spelling))) <= 2]
    least = min((d for d, _ in near), default=9)
    return [(name, d) for d, name in near if d == least <= 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_equal_comparing_all(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    listed = {r["country_name"]: key(r["country_name"]) for r in pq.read_table(f"{path}/countries.parquet").to_pylist()}
    rows = pq.read_table(f"{path}/route_counts.parquet", columns=["DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME"]).to_pylist()
    spellings = Counter(name for row in rows for name in set(row.values()) if name is not None and name not in listed)
    want = [(s, name, d, n) for s, n in spellings.items() for name, d in suggested(s, listed)]
    assert sorted(map(tuple, country_names.suggest_country_names(spark, path).collect())) == sorted(want)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_closest_of_short_names(spark, most):
    rng = random.Random(most)
    words = sorted({"".join(rng.choice("abé😀") for _ in range(rng.randrange(9))) for _ in range(300)})
    names, listed = words[::2], words[1::2]
    got = closest_names(
        spark.createDataFrame([*[(w, w) for w in names], ("none", None)], "name string, key string"),
        spark.createDataFrame([(w, w) for w in listed], "entry string, listed_key string"), most)
    want = set()
    for w in names:
        far = {u: edits(w, u) for u in listed}
        least = min(far.values())
        want |= {(w, u, d) for u, d in far.items() if d == least <= most}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def readings(line, commas):
    *names, count = line.split(",")
    if count and not (re.fullmatch(r"[+-]?[0-9]+", count) and -2**63 <= int(count) < 2**63):
        return []
    cuts = [(names[:n], names[n:]) for n in range(1, len(names))]
    return [(",".join(a), ",".join(b), count) for a, b in cuts if all(len(x) == 1 or key(",".join(x)) in commas for x in (a, b))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_lines_equal_reading_by_hand(spark, folder, tmp_path):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    commas = {key(r["country_name"]) for r in pq.read_table(f"{path}/countries.parquet").to_pylist() if "," in r["country_name"]}
    want = []
    for r in pq.read_table(f"{path}/summary_text_lines.parquet").to_pylist():
        if r["line"].count(",") > 2 and r["file_name"][0] not in "_.":
            found = readings(r["line"], commas)
            one = found[0] if len(found) == 1 else (None, None, None)
            year = re.search("year=([0-9]{4})", r["dir_name"])
            want.append((r["dir_name"], r["file_name"], r["line_no"], year and int(year[1]), len(found), one[0] or None, one[1] or None, int(one[2]) if one[2] else None))
    got = country_names.recover_text_export_lines(spark, path, f"{tmp_path}/out")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and sum(w[4] == 1 for w in want) > 5
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert stored.where("kind = 'routes' AND line IS NULL").count() == sum(w[4] == 1 for w in want)
    assert stored.where("kind = 'quarantine' AND line IS NOT NULL").count() == sum(w[4] != 1 for w in want)


def test_lines_with_several_readings_and_odd_counts(spark):
    countries = spark.createDataFrame([("Isle, North",), ("North, Isle",), ("Ölland, Cape  of",)], "country_name string")
    texts = ["Isle, North,Isle, North,7", "a,north,  ISLE ,-3", "Ölland, Cape of,b,", "a,b,c,1", "Isle, North,,5 ", "Isle, North,x,99999999999999999999", "Isle, North, Isle,5"]
    lines = spark.createDataFrame([("year=2014", "part-0", i, t) for i, t in enumerate([*texts, "a,b,1"])], "dir_name string, file_name string, line_no int, line string")
    got = {r.line_no: (r.readings, r.DEST_COUNTRY_NAME, r.ORIGIN_COUNTRY_NAME, r["count"]) for r in country_names.recover_ambiguous_lines(lines, countries).collect()}
    assert got == {
        0: (1, "Isle, North", "Isle, North", 7), 1: (1, "a", "north,  ISLE ", -3),
        2: (1, "Ölland, Cape of", "b", None), 3: (0, None, None, None), 4: (0, None, None, None), 5: (0, None, None, None),
        6: (2, None, None, None)}
