"""Latest version per report line, restatement diffs and the persistent upsert table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.operators import current_state
from skyroute.plans import exports
from tests.support import bag

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2021, 6, 1)
T2 = dt.datetime(2022, 3, 1, 12, 0, 0, 123456)

# Made-up deliveries: report 1 delivered three times (a duplicate and a restatement that
# drops line 2), report 2 once with a null count.
ROWS = [
    (1, 1, 2019, "A", "B", 5, T0),
    (1, 2, 2019, "A", "C", 6, T0),
    (1, 1, 2019, "A", "B", 5, T0),
    (1, 1, 2019, "A", "B", 9, T1),
    (1, 1, 2019, "A", "B", None, T2),
    (2, 1, 2020, None, "B", None, T1),
]


def _df(spark, rows):
    return spark.createDataFrame(rows, tables.ROUTE_COUNTS_SCHEMA)


def test_latest_per_key(spark):
    got = current_state.latest_per_key(_df(spark, ROWS)).collect()
    assert bag(got) == bag([
        (1, 1, 2019, "A", "B", None, T2),
        (1, 2, 2019, "A", "C", 6, T0),
        (2, 1, 2020, None, "B", None, T1),
    ])


def test_restatement_diffs(spark):
    got = current_state.restatement_diffs(_df(spark, ROWS), carry=["DEST_COUNTRY_NAME"]).collect()
    assert [tuple(r) for r in got] == [(1, 1, T0, T2, 5, None, "A")]


def test_merge_order_does_not_matter(spark, tmp_path):
    df = _df(spark, ROWS)
    late, early = df.where("reported_at >= '2021-01-01'"), df.where("reported_at < '2021-01-01'")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    current_state.merge_latest(spark, a, early)
    current_state.merge_latest(spark, a, late)
    current_state.merge_latest(spark, b, late)
    current_state.merge_latest(spark, b, early)
    current_state.merge_latest(spark, b, df)  # merging again changes nothing
    ra = current_state.read_current(spark, a, tables.ROUTE_COUNTS_SCHEMA).collect()
    rb = current_state.read_current(spark, b, tables.ROUTE_COUNTS_SCHEMA).collect()
    expected = current_state.latest_per_key(df).collect()
    assert bag(ra) == bag(rb) == bag(expected)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    df = _df(spark, ROWS)
    target = str(tmp_path / "t")
    current_state.merge_latest(spark, target, df.where("report_id = 1"), buckets=8)
    current_state.merge_latest(spark, target, df.where("report_id = 2"), buckets=8)
    current_state.merge_latest(spark, target, df.where("report_id = 1 AND reported_at < '2021-01-01'"), buckets=8)
    merges = list((tmp_path / "t").glob("merge=*"))
    assert len(merges) == 3
    # The last one delivers nothing newer than what is held, so it has nothing to write.
    assert sorted(len(list(m.glob("key_bucket=*"))) for m in merges) == [0, 1, 1]
    got = current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA).collect()
    assert bag(got) == bag(current_state.latest_per_key(df).collect())


def test_merge_writes_only_what_it_changes(spark, tmp_path):
    target = str(tmp_path / "t")
    held = [(report, line, 2019, "A", "B", 5, T0) for report in range(40) for line in range(50)]
    current_state.merge_latest(spark, target, _df(spark, held), buckets=2)
    news = [(7, 3, 2019, "A", "C", 6, T1), (99, 1, 2019, "A", "B", 1, T1), (8, 3, 2019, "A", "B", 5, T0)]
    assert current_state.merge_latest(spark, target, _df(spark, news), buckets=2) == current_state.Merge(2, 1, 1)
    changes, seen = current_state.changes_since(spark, target, tables.ROUTE_COUNTS_SCHEMA, 1)
    assert bag(changes.collect()) == bag([(*held[7 * 50 + 3], -1), (*news[0], 1), (*news[1], 1)]) and seen == 2
    got = current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA)
    assert bag(got.collect()) == bag([r for r in held if r[:2] != (7, 3)] + news[:2])


@pytest.mark.parametrize(("rows_per_task", "filled"), [(8, False), (1_000_000, False), (1_000_000, True)])
def test_prepared_merges_equal_merges_one_by_one(spark, tmp_path, monkeypatch, rows_per_task, filled):
    monkeypatch.setattr(current_state, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(current_state, "DEALT_AT_ONCE", 7)
    # Made-up deliveries of five years: repeated rows, nulls, restatements, and versions older than those held.
    rows = [(report or None, line, year, "AB"[line % 2] if report else None, "B", (year * line) % 4 or None, T0 + dt.timedelta(days=year * report % 7))
            for year in range(2010, 2015) for report in range(5) if (year + report) % 3 for line in (1, 2, 2, 3)]
    df, targets = _df(spark, rows), [str(tmp_path / "one"), str(tmp_path / "ahead")]
    for target in targets if filled else ():
        current_state.merge_latest(spark, target, _df(spark, [(3, 2, 2009, "A", "B", 1, T0 + dt.timedelta(days=3)), *ROWS]), buckets=3)
    prepared = current_state.prepare_merges(spark, targets[1], df, F.col("year"), buckets=3)
    assert list(prepared) == list(range(2010, 2015))
    for year, ahead in prepared.items():
        delivered = df.where(F.col("year") == year)
        merges = [current_state.merge_latest(spark, targets[0], delivered, buckets=3), current_state.merge_latest(spark, targets[1], delivered, buckets=3, prepared=ahead)]
        assert merges[0] == merges[1]
        changes = [current_state.changes_since(spark, t, tables.ROUTE_COUNTS_SCHEMA, 0)[0].collect() for t in targets]
        assert bag(changes[0]) == bag(changes[1])


def test_prepared_merges_read_deliveries_once_to_compare_them(spark, tmp_path, capsys, monkeypatch):
    _df(spark, ROWS).write.parquet(f"{tmp_path}/lines")
    changed, plans = current_state._changed, []

    def explained(rows, *args):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return changed(rows, *args)

    monkeypatch.setattr(current_state, "_changed", explained)
    df = spark.read.schema(tables.ROUTE_COUNTS_SCHEMA).parquet(f"{tmp_path}/lines")
    prepared = current_state.prepare_merges(spark, str(tmp_path / "t"), df, F.year("reported_at"))
    assert [(p.current, p.replaced) for p in prepared.values()] == [(2, 0), (2, 1), (1, 1)]
    assert len(plans) == 1 and sum("FileScan" in line and "line_no" in line for line in plans[0].splitlines()) == 1


def test_prepared_merge_starts_again_after_another(spark, tmp_path):
    df, target = _df(spark, ROWS), str(tmp_path / "t")
    prepared = current_state.prepare_merges(spark, target, df, F.year("reported_at"))
    current_state.merge_latest(spark, target, df.where("reported_at >= '2022-01-01'"))  # gets in first
    merges = [current_state.merge_latest(spark, target, df.where(F.year("reported_at") == year), prepared=p) for year, p in prepared.items()]
    assert [(m.inserted, m.replaced) for m in merges] == [(1, 0), (1, 0), (0, 0)]
    got = current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA)
    assert bag(got.collect()) == bag(current_state.latest_per_key(df).collect())
    assert current_state.prepare_merges(spark, target, df.limit(0), F.year("reported_at")) == {}


def test_large_buckets_are_split_among_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current_state, "ROWS_PER_TASK", 100)
    target = str(tmp_path / "t")
    first, second, third = ([(7, line, 2019, "A", "B", n, at) for line in range(0, 600, n)] for n, at in ((1, T0), (2, T1), (3, T2)))
    merges = [current_state.merge_latest(spark, target, _df(spark, rows), buckets=1) for rows in (first, second, third, second)]
    assert [(m.inserted, m.replaced) for m in merges] == [(600, 0), (0, 300), (0, 200), (0, 0)]
    sizes = [len(list(m.glob("key_bucket=0/*.parquet"))) for m in (tmp_path / "t").glob("merge=*")]
    assert max(sizes) == 6
    got = current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA)
    assert bag(got.collect()) == bag(current_state.latest_per_key(_df(spark, first + second + third)).collect())


def test_held_rows_stay_in_place_for_few_reports(spark, tmp_path, capsys, monkeypatch):
    target, read = str(tmp_path / "t"), current_state._delivered_again
    plans = []

    def explained(*args):
        held = read(*args)
        held.explain()
        plans.append(capsys.readouterr().out)
        return held

    monkeypatch.setattr(current_state, "_delivered_again", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of reports were above it
    try:
        for _ in range(2):
            current_state.merge_latest(spark, target, _df(spark, ROWS), buckets=2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_merge_guards(spark, tmp_path):
    df = _df(spark, ROWS)
    target = str(tmp_path / "t")
    current_state.merge_latest(spark, target, df, buckets=64)
    current_state.merge_latest(spark, target, df.where("report_id IS NULL"), buckets=64)  # nothing delivered
    got = current_state.read_current(spark, target, tables.ROUTE_COUNTS_SCHEMA).collect()
    assert bag(got) == bag(current_state.latest_per_key(df).collect())
    for other in (1, 128):  # keys would change their buckets
        with pytest.raises(ValueError):
            current_state.merge_latest(spark, target, df, buckets=other)
    with pytest.raises(ValueError):
        current_state.merge_latest(spark, target, df, bucket_by=("year",))


def test_upsert_job_equals_latest_state(spark, sf_dir):
    got = exports.upsert_report_lines(spark, sf_dir)
    expected = current_state.latest_per_key(tables.route_counts(spark, sf_dir))
    assert bag(got.collect()) == bag(expected.collect())


def test_yearly_csv_round_trip(spark, tmp_path):
    # Made-up names that need quoting, an empty name and a leading space.
    rows = [
        (2014, 'Kaan "Old Coast" Territory', "Orsk Islands, Upper and Lower", 3),
        (2014, "", " Mirovia", None),
        (2015, None, "Côte Varenne", 7),
        (2015, "a\U0001F600", "B", -2),
    ]
    df = spark.createDataFrame(rows, "year int, DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count bigint")
    out = str(tmp_path / "csv")
    exports.write_yearly_csv(df, out)
    back = exports.read_yearly_csv(spark, out).select("year", "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count")
    expected = [(y, d if d != "" else None, o if o != "" else None, c) for y, d, o, c in rows]
    assert bag(back.collect()) == bag(expected)
    import glob
    import os

    for year in (2014, 2015):
        files = [f for f in glob.glob(os.path.join(out, f"year={year}", "*.csv"))]
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith("DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\n")
    with open(glob.glob(os.path.join(out, "year=2014", "*.csv"))[0], encoding="utf-8") as fh:
        body = fh.read()
    assert '"Kaan ""Old Coast"" Territory","Orsk Islands, Upper and Lower",3' in body
    assert '"", Mirovia,\n' in body


def test_export_job_rows_match_files(spark, sf_dir):
    rows = exports.export_yearly_summary_csv(spark, sf_dir)
    expected = exports.yearly_route_counts(spark, sf_dir)
    assert bag(rows.collect()) == bag(expected.collect())
