"""Java-compatible hash, exact placement and placed reductions."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from skyroute.functions.java_hash import java_partition_id, java_string_hash
from skyroute.operators import partitioning
from skyroute.plans import placement
from tests.support import bag


def java_hash(s: str) -> int:
    """Java String.hashCode over UTF-16 code units, as a signed 32-bit int."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


KNOWN = [
    ("United States", -2032517217, 3),
    ("India", 70793495, 5),
    ("NATION_0", -1466853064, 6),
    ("", 0, 0),
    ("polygenelubricants", -2147483648, 2),
    ("Aa", 2112, 2),
    ("BB", 2112, 2),
    ("Côte", 2234178, 8),
    ("a\U0001F600", 1866116, 6),
]


def test_known_hashes(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in KNOWN] + [(None,)], "k string")
    got = {r.k: (r.h, r.p) for r in df.select("k", java_string_hash("k").alias("h"),
                                               java_partition_id("k", 10).alias("p")).collect()}
    for k, h, p in KNOWN:
        assert java_hash(k) == h
        assert got[k] == (h, p)
    assert got[None] == (None, 0)


def test_origin_partition_ids_match_jvm_rule(spark, sf_dir):
    con = duckdb.connect()
    names = [r[0] for r in con.execute(
        f"SELECT DISTINCT ORIGIN_COUNTRY_NAME FROM read_parquet('{sf_dir}/route_counts.parquet')").fetchall()]
    expected = [(n, java_hash(n) if n is not None else None,
                 (java_hash(n) % 10) if n is not None else 0) for n in names]
    assert bag(placement.origin_partition_ids(spark, sf_dir).collect()) == bag(expected)


def test_place_rows_physical_partition_equals_id(spark, sf_dir):
    placed = placement.place_rows_by_origin(spark, sf_dir)
    assert placed.rdd.getNumPartitions() == 10
    wrong = placed.where(F.spark_partition_id() != F.col("partition_id")).count()
    assert wrong == 0
    rc = spark.read.parquet(f"{sf_dir}/route_counts.parquet")
    assert bag(placed.drop("partition_id").collect()) == bag(rc.collect())
    per_origin = placed.groupBy("ORIGIN_COUNTRY_NAME").agg(F.countDistinct("partition_id").alias("n"))
    assert per_origin.where("n > 1").count() == 0


def test_partition_sizes_sum_to_rows(spark, sf_dir):
    sizes = placement.origin_partition_sizes(spark, sf_dir).collect()
    assert sorted(r.partition_id for r in sizes) == list(range(10))
    rc = spark.read.parquet(f"{sf_dir}/route_counts.parquet")
    assert sum(r.rows for r in sizes) == rc.count()
    counts = Counter()
    origins = {}
    for r in rc.select("ORIGIN_COUNTRY_NAME").collect():
        n = r[0]
        pid = java_hash(n) % 10 if n is not None else 0
        counts[pid] += 1
        if n is not None:
            origins.setdefault(pid, set()).add(n)
    assert {r.partition_id: (r.rows, r.origins) for r in sizes} == {
        p: (counts[p], len(origins.get(p, ()))) for p in range(10)}


def test_hot_origin_rule(spark, sf_dir):
    placed = placement.partition_by_rule_hot_origin(spark, sf_dir)
    rows = placed.select("partition_id", "ORIGIN_COUNTRY_NAME", F.spark_partition_id().alias("sp")).collect()
    assert all(r.partition_id == r.sp for r in rows)
    freq = Counter(r.ORIGIN_COUNTRY_NAME for r in rows if r.ORIGIN_COUNTRY_NAME is not None)
    top = max(freq.values())
    hot = min(k for k, v in freq.items() if v == top)
    hot_ids = {r.partition_id for r in rows if r.ORIGIN_COUNTRY_NAME == hot}
    assert len(hot_ids) == 1
    hot_id = hot_ids.pop()
    assert all(r.ORIGIN_COUNTRY_NAME == hot for r in rows if r.partition_id == hot_id)
    by_origin = {}
    for r in rows:
        by_origin.setdefault(r.ORIGIN_COUNTRY_NAME, set()).add(r.partition_id)
    assert all(len(v) == 1 for v in by_origin.values())
    assert len(rows) == spark.read.parquet(f"{sf_dir}/route_counts.parquet").count()


def test_reduce_placed_adds_no_exchange(spark, sf_dir):
    df = placement.reduce_by_key_placed(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One shuffle places the rows; the per-origin reduction adds none (the key lookup is
    # a broadcast, not a shuffle).
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    con = duckdb.connect()
    expected = con.execute(
        f"SELECT ORIGIN_COUNTRY_NAME, CAST(sum(\"count\") AS BIGINT), count(*) "
        f"FROM read_parquet('{sf_dir}/route_counts.parquet') GROUP BY 1").fetchall()
    expected = [((java_hash(n) % 10) if n is not None else 0, n, s, c) for n, s, c in expected]
    assert bag(df.collect()) == bag(expected)


def test_write_partitioned_folders(spark, sf_dir, tmp_path):
    rc = spark.read.parquet(f"{sf_dir}/route_counts.parquet")
    out = str(tmp_path / "placed")
    summary = placement.write_placed_by_origin(rc, out).collect()
    back = spark.read.parquet(out)
    assert back.count() == rc.count() == sum(r.rows for r in summary)
    per_origin = back.groupBy("ORIGIN_COUNTRY_NAME").agg(F.countDistinct("partition_id").alias("n"))
    assert per_origin.where("n > 1").count() == 0
    ids = back.select("ORIGIN_COUNTRY_NAME", "partition_id").distinct().collect()
    assert all(r.partition_id == ((java_hash(r[0]) % 10) if r[0] is not None else 0) for r in ids)


def test_group_by_key_sorted_lists(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", None), ("a", 1), ("a", 3), ("b", None), (None, 2)], "k string, v bigint")
    got = {r.k: (r.vs, r.rows) for r in
           partitioning_sorted(df)}
    assert got == {"a": ([None, 1, 3, 3], 4), "b": ([None], 1), None: ([2], 1)}


def partitioning_sorted(df):
    from skyroute.operators.aggregates import sorted_values_per_key
    return sorted_values_per_key(df, "k", "v", "vs").collect()


def test_key_by_keeps_key_in_value(spark):
    df = spark.createDataFrame([("x", 1), (None, 2)], "o string, c int")
    rows = partitioning.key_by(df, "o").collect()
    assert sorted((r.key or "", r.value.o or "", r.value.c) for r in rows) == [("", "", 2), ("x", "x", 1)]


@pytest.mark.parametrize("n", [0, -1])
def test_rejects_bad_partition_count(n):
    with pytest.raises(ValueError):
        java_partition_id("k", n)


@pytest.mark.parametrize("place", [placement.place_rows_by_origin, placement.partition_by_rule_hot_origin])
def test_placed_rows_are_read_from_files(spark, tmp_path, place):
    df = spark.createDataFrame([(i, 1, 2015, "A", o, 1) for i, o in enumerate(["Aa", "Aa", "BB", None])],
                               "report_id long, line_no int, year int, DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count long")
    df.selectExpr("*", "TIMESTAMP_NTZ'2016-01-01 00:00:00' AS reported_at").write.parquet(f"{tmp_path}/route_counts.parquet")
    placed = place(spark, str(tmp_path))
    assert "Exchange" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.rdd.getNumPartitions() == 10  # most of them without rows
    assert placed.where(F.spark_partition_id() == F.col("partition_id")).count() == 4
