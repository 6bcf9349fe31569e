"""Mergeable mean states, null policies and other aggregates on rows the tests build."""

import random

import pytest
from pyspark.sql import functions as F

from skyroute.operators import aggregates, mean_state


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, rng.randint(-5, 400)])) for _ in range(3000)]
    rows += [("hot", 10)] * 2000 + [("hot", None)] * 5
    return rows


@pytest.mark.parametrize("splits", [1, 3, 17])
def test_mean_states_do_not_depend_on_splits(spark, values, splits):
    df = spark.createDataFrame(values, "k string, v bigint").repartition(splits)
    got = {r.k: (r.state_count, r.state_total, r.mean_count)
           for r in mean_state.mean_states(df, ["k"], "v").collect()}
    expected = {}
    for k, v in values:
        if v is None:
            continue
        n, s = expected.get(k, (0.0, 0.0))
        expected[k] = (n + 1, s + v)
    assert set(got) == set(expected)
    for k, (n, s) in expected.items():
        assert got[k][0] == n and got[k][1] == s and got[k][2] == pytest.approx(s / n)


def test_merged_states_are_not_a_mean_of_means(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v bigint").repartition(2)
    states = mean_state.partial_states(df, [], "v")
    merged = mean_state.finish_states(mean_state.merge_states(states, [])).first()
    assert merged.mean_count == 4.0


def test_agg_mean_by_name_matches_avg(spark, values):
    df = spark.createDataFrame(values, "k string, v bigint").repartition(5)
    got = {r.k: r.mean_count for r in mean_state.grouped_mean_sql(spark, df, ["k"], "v").collect()}
    expected = {r.k: r.a for r in df.groupBy("k").agg(F.avg("v").alias("a")).where("a IS NOT NULL").collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == pytest.approx(expected[k])


def test_null_policies(spark):
    df = spark.createDataFrame([("x", 2), ("x", None), ("x", 4), ("y", None), ("y", None)], "k string, v bigint")
    skip = {r.k: r.m for r in aggregates.group_mean(df, ["k"], "v", "m").collect()}
    zero = {r.k: r.m for r in aggregates.group_mean(df, ["k"], "v", "m", nulls="zero").collect()}
    assert skip == {"x": 3.0, "y": None}
    assert zero == {"x": 2.0, "y": 0.0}


def test_sum_overflow_raises(spark):
    df = spark.createDataFrame([("k", 2**62), ("k", 2**62)], "k string, v bigint")
    with pytest.raises(Exception):
        aggregates.group_sum(df, ["k"], "v", "s").collect()


def test_inbound_outbound_domestic_and_null_ends(spark):
    df = spark.createDataFrame(
        [("A", "B", 5), ("A", "A", 7), (None, "B", 3), ("C", None, None)], "d string, o string, c bigint")
    got = {r.country_name: (r.outbound, r.inbound, r.net)
           for r in aggregates.inbound_outbound(df, "o", "d", "c").collect()}
    assert got == {"A": (7, 12, -5), "B": (8, 0, 8), "C": (0, 0, 0)}


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"d{i % 900}", f"o{i % 37}") for i in range(50000)] + [(None, "o1"), ("d1", None)]
    df = spark.createDataFrame(rows, "d string, o string")
    exact = df.dropna().distinct().count()
    est = df.agg(aggregates.approx_distinct(["d", "o"])).first()[0]
    assert abs(est - exact) <= 0.05 * exact
