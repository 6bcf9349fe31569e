"""Landed-line jobs against the plain-Python versions of the rules, over whole tables."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from skyroute.operators.partitioning import PARTITION_ID
from skyroute.plans import ingest, landings, placement
from skyroute.sources import csv_lines as csv_source
from tests import brute_force as bf
from tests.conftest import data_root
from tests.support import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    return os.path.join(data_root(), request.param)


def _lines(input_dir, table, cols):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{input_dir}/{table}.parquet')").fetchall()


@pytest.fixture(scope="module")
def csv_lines(sf_dir):
    return _lines(sf_dir, "summary_csv_lines", "file_name, line_no, line")


@pytest.fixture(scope="module")
def json_lines(sf_dir):
    return _lines(sf_dir, "summary_json_lines", "file_name, line_no, line")


@pytest.fixture(scope="module")
def text_lines(sf_dir):
    return _lines(sf_dir, "summary_text_lines", "dir_name, file_name, line_no, line")


@pytest.mark.parametrize("policy,job", [("lenient", landings.scan_csv_schema),
                                        ("null_malformed", landings.scan_csv_malformed_null)])
def test_csv_scans(spark, sf_dir, csv_lines, policy, job):
    expected = []
    for f, n, line in csv_lines:
        rec = bf.csv_record(line, policy)
        if rec is not None:
            expected.append((f, n, *rec))
    assert bag(job(spark, sf_dir).collect()) == bag(expected)


def test_csv_header_scan(spark, sf_dir, csv_lines):
    first = {}
    for f, n, line in csv_lines:
        if bf.csv_text(line) != "":
            first[f] = min(first.get(f, n), n)
    expected = [
        (f, n, *bf.csv_record(line, "lenient"))
        for f, n, line in csv_lines
        if bf.csv_text(line) != "" and n != first[f]
    ]
    assert bag(landings.scan_csv_header(spark, sf_dir).collect()) == bag(expected)


def test_csv_destination_totals(spark, sf_dir, csv_lines):
    sums, seen = {}, set()
    for _, _, line in csv_lines:
        rec = bf.csv_record(line, "lenient")
        if rec is None:
            continue
        seen.add(rec[0])
        if rec[2] is not None:
            sums[rec[0]] = sums.get(rec[0], 0) + rec[2]
    expected = [(d, sums.get(d)) for d in seen]
    assert bag(landings.csv_destination_totals(spark, sf_dir).collect()) == bag(expected)
    distinct = landings.csv_distinct_destinations(spark, sf_dir).collect()[0][0]
    assert distinct == len({d for d in seen if d is not None})


def test_csv_means_and_cubes(spark, sf_dir, csv_lines):
    recs = [bf.csv_record(line, "lenient") for _, _, line in csv_lines]
    recs = [r for r in recs if r is not None and r[2] is not None]
    groups = {}
    for d, _, c in recs:
        s, n = groups.get(d, (0.0, 0))
        groups[d] = (s + float(c), n + 1)
    expected = [(d, s / n) for d, (s, n) in groups.items()]
    assert bag(landings.csv_destination_means(spark, sf_dir).collect()) == bag(expected)
    cubes = [(c, float(c) ** 3.0) for _, _, c in recs]
    assert bag(landings.csv_count_cubes(spark, sf_dir).collect()) == bag(cubes)
    lists = [(c, (1.0, float(c), float(c) * float(c))) for _, _, c in recs]
    assert bag(landings.csv_power_lists(spark, sf_dir).collect()) == bag(lists)
    rows = [(d, o, p) for d, o, c in recs for p in (1.0, float(c), float(c) * float(c))]
    assert bag(landings.csv_power_rows(spark, sf_dir).collect()) == bag(rows)


def test_csv_file_report(spark, sf_dir, csv_lines):
    per_file = {}
    for f, n, line in csv_lines:
        c = bf.csv_class(line)
        d = per_file.setdefault(f, Counter())
        d[c] += 1
        if n == 1:
            d["has_header"] = int(c == "header")
    expected = [
        (f, sum(d[k] for k in ("header", "blank", "valid", "malformed")),
         d["header"], d["blank"], d["valid"], d["malformed"], bool(d["has_header"]))
        for f, d in per_file.items()
    ]
    assert bag(landings.csv_file_validation_report(spark, sf_dir).collect()) == bag(expected)


def test_csv_ingest_and_quarantine(spark, sf_dir, csv_lines, tmp_path):
    target = str(tmp_path / "ingested")
    lines_df = spark.read.parquet(f"{sf_dir}/summary_csv_lines.parquet")
    ingest.ingest_csv_lines(spark, lines_df, target)
    ingest.ingest_csv_lines(spark, lines_df, target)  # a rerun adds nothing
    valid, bad = [], []
    for f, n, line in csv_lines:
        c = bf.csv_class(line)
        if c == "valid":
            valid.append((f, n, bf.year_before_summary(f), *bf.csv_record(line, "null_malformed")))
        elif c == "malformed" and bf.csv_text(line) != "":
            bad.append((f, n, line))
    got = ingest.read_ingested(spark, target).collect()
    assert bag(got) == bag(valid)
    got_bad = ingest.read_quarantine(spark, target).collect()
    assert bag(got_bad) == bag(bad)


@pytest.mark.parametrize("job", [ingest.ingest_csv_summaries, ingest.ingest_text_part_files])
def test_rerun_with_one_target_adds_nothing(spark, small_dir, tmp_path, job):
    first = bag(job(spark, small_dir, str(tmp_path / "t")).collect())
    assert first == bag(job(spark, small_dir, str(tmp_path / "t")).collect()) == bag(job(spark, small_dir).collect())


def test_long_csv_lines(spark):
    name = "a,b" * 100_000
    rows = [(1, f'"{name}",B,3'), (2, "x," * 100_000 + "1"), (3, f'"{name},B,3'), (4, '"' + '""' * 50_000 + '",B,4')]
    df = spark.createDataFrame([("f", n, line) for n, line in rows], "file_name string, line_no int, line string")
    got = {r.line_no: r for r in csv_source.with_csv_record(df).select("line_no", "csv_class", "csv_count", F.length(F.get("csv_fields", F.lit(0))).alias("n")).collect()}
    assert [got[k].csv_class for k in (1, 2, 3, 4)] == ["valid", "malformed", "malformed", "valid"]
    assert got[1].n == len(name) and got[4].n == 50_000


def test_lines_are_parsed_once(spark, sf_dir):
    plans = [f(spark.read.parquet(f"{sf_dir}/{t}.parquet"))._jdf.queryExecution().optimizedPlan().toString() for f, t in (
        (ingest.classify_csv_lines, "summary_csv_lines"), (ingest.classify_json_lines, "summary_json_lines"))]
    assert plans[0].count("regexp_extract_all") == 1 and plans[1].count("parse_json") + plans[1].count("parseJson") == 1


def test_json_scan_and_ingest(spark, sf_dir, json_lines, tmp_path):
    scanned, valid = [], []
    for f, n, line in json_lines:
        rec = bf.json_record(line)
        if rec == "blank":
            continue
        scanned.append((f, n, *(rec or (None, None, None))))
        if rec is not None:
            valid.append((f, n, bf.year_before_summary(f), *rec))
    assert bag(landings.scan_json_lines(spark, sf_dir).collect()) == bag(scanned)
    got = ingest.ingest_json_summaries(spark, sf_dir).collect()
    assert bag(got) == bag(valid)


def test_text_scan_and_ingest(spark, sf_dir, text_lines):
    scanned, valid = [], []
    for d, f, n, line in text_lines:
        if f.startswith("_") or f.startswith("."):
            continue
        rec = bf.text_record(line)
        scanned.append((d, f, n, *(rec or (None, None, None))))
        if rec is not None:
            valid.append((d, f, n, bf.year_in_dir(d), *rec))
    assert bag(landings.scan_text_part_dir(spark, sf_dir).collect()) == bag(scanned)
    assert bag(ingest.ingest_text_part_files(spark, sf_dir).collect()) == bag(valid)


def test_all_sources_totals(spark, sf_dir, csv_lines, json_lines, text_lines):
    acc = {}

    def add(source, rec):
        key = (source, rec[0])
        s, n = acc.get(key, (None, 0))
        if rec[2] is not None:
            s = (s or 0) + rec[2]
        acc[key] = (s, n + 1)

    for _, _, line in csv_lines:
        if bf.csv_class(line) == "valid":
            add("csv", bf.csv_record(line, "null_malformed"))
    for _, _, line in json_lines:
        rec = bf.json_record(line)
        if rec not in (None, "blank"):
            add("json", rec)
    for _, f, _, line in text_lines:
        rec = bf.text_record(line)
        if rec is not None and not f.startswith(("_", ".")):
            add("text", rec)
    expected = [(s, d, t, n) for (s, d), (t, n) in acc.items()]
    assert bag(landings.all_sources_destination_totals(spark, sf_dir).collect()) == bag(expected)


def test_csv_origin_partition_take(spark, sf_dir, csv_lines):
    from tests.test_partitioning import java_hash

    kept = []
    for _, _, line in csv_lines:
        rec = bf.csv_record(line, "lenient")
        if rec is not None and rec[0] is not None:
            kept.append(rec)
    ids = sorted(java_hash(r[1]) % 10 if r[1] is not None else 0 for r in kept)
    got = placement.csv_origin_partition_take(spark, sf_dir).collect()
    assert sorted(r[PARTITION_ID] for r in got) == ids[:10]
    pool = Counter(kept)
    for r in got:
        assert r["key"] == r["ORIGIN_COUNTRY_NAME"]
        assert pool[(r["DEST_COUNTRY_NAME"], r["ORIGIN_COUNTRY_NAME"], r["count"])] > 0
