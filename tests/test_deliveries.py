"""Delivered files by path, version history, yearly merges, reconciliation and hub ranks."""

import datetime as dt

import numpy as np
import pytest

from skyroute import tables
from skyroute.operators import current_state
from skyroute.plans import delivered, exports, landings, placement, reports
from tests.support import assert_same_bag, bag


@pytest.mark.parametrize(("job", "sql"), [
    (reports.report_line_history, reports.REPORT_LINE_HISTORY_SQL), (reports.origin_count_histograms, reports.ORIGIN_COUNT_HISTOGRAMS_SQL),
])
def test_jobs_equal_sql(spark, sf_dir, job, sql):
    assert_same_bag(job(spark, sf_dir), sf_dir, sql)


def test_history_moves_each_value_once(spark, tmp_path, capsys):
    # Made-up deliveries: a null line, values that are all null, a repeated row, and values that return.
    days = [dt.datetime(2020, 1, day) for day in range(1, 5)]
    rows = [(1, None, 2019, "A", "B", 1, days[0]), (1, 40, None, None, None, None, days[0]), (1, 40, None, None, None, None, days[1]),
            *[(None, 2, 2019, name, "B", 1, day) for name, day in zip("ABBA", days, strict=True)], (None, 2, 2019, "A", "B", 1, days[0])]
    spark.createDataFrame(rows, tables.ROUTE_COUNTS_SCHEMA).write.parquet(f"{tmp_path}/route_counts.parquet")
    history = reports.report_line_history(spark, str(tmp_path))
    assert bag(history.collect()) == bag([
        (*rows[0], None), (*rows[1], None), (None, 2, 2019, "A", "B", 1, days[0], days[1]), (None, 2, 2019, "B", "B", 1, days[1], days[3]),
        (None, 2, 2019, "A", "B", 1, days[3], None)])
    reports.report_line_history(spark, str(tmp_path)).explain()
    before, _, moved = capsys.readouterr().out.partition("Exchange")
    assert before and moved and "struct(" not in moved and "Exchange" not in moved


def test_totals_of_delivered_files(spark, tmp_path):
    # Made-up summary files, some with broken lines.
    for name, text in {
        "csv/feed/2014-summary-a.csv": '﻿DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\r\n"Cove, East",B,3\r\nA,,4\r\nA,B,x\r\n',
        "csv/feed/2014-summary-b.csv": "A,B,\n", "csv/feed/_2014-summary-c.csv": "A,B,9\n",
        "json/2015-summary.json": '{"count":5}\n{"count":6}]\n', "text/year=2016/part-0": "A,B,7\nCove, East,A,5\n", "text/year=2016/_committed_1": "A,B,1\n",
    }.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    got = delivered.delivered_yearly_totals(spark, f"{tmp_path}/csv", f"{tmp_path}/json/*.json", f"{tmp_path}/text")
    assert bag(got.collect()) == bag([("csv", 2014, 2, 3, 7), ("json", 2015, 1, 1, 5), ("text", 2016, 1, 1, 7)])


def test_yearly_merges_go_on_from_one_table(spark, small_dir, tmp_path):
    target = str(tmp_path / "t")
    log = exports.yearly_delivery_merges(spark, small_dir, target).orderBy("delivery_year").collect()
    rows = 0
    for run in log:
        rows += run.inserted
        assert run.target_rows == rows
    rc = tables.route_counts(spark, small_dir)
    latest = current_state.latest_per_key(rc).collect()
    assert bag(current_state.read_current(spark, target, rc.schema).collect()) == bag(latest)
    assert sum(r.replaced for r in log) > 0
    written = spark.read.option("recursiveFileLookup", "true").parquet(*map(str, (tmp_path / "t").glob("merge=*"))).count()
    assert written == rows + 2 * sum(r.replaced for r in log)  # a replaced row, and the one in its place
    assert all((r.inserted, r.replaced, r.target_rows) == (0, 0, rows) for r in exports.yearly_delivery_merges(spark, small_dir, target).collect())


def test_yearly_log_reads_the_changes_of_all_runs_at_once(spark, tmp_path, monkeypatch):
    # Made-up deliveries: a count that is taken back, so that no counts are left, and a later one.
    rows = [(1, 1, 2019, "A", "B", 5, dt.datetime(2019, 1, 1)), (1, 1, 2019, "A", "B", None, dt.datetime(2020, 1, 1)), (2, 1, 2019, "A", "B", 7, dt.datetime(2021, 1, 1))]
    spark.createDataFrame(rows, tables.ROUTE_COUNTS_SCHEMA).write.parquet(f"{tmp_path}/route_counts.parquet")
    read, reads = current_state.changes_since, []
    monkeypatch.setattr(current_state, "changes_since", lambda *args, **more: reads.append(args) or read(*args, **more))
    first, again = (exports.yearly_delivery_merges(spark, str(tmp_path), f"{tmp_path}/t", 2).collect() for _ in range(2))
    assert bag(first) == bag([(2019, 1, 0, 1, 5), (2020, 0, 1, 1, None), (2021, 1, 0, 2, 7)])
    assert bag(again) == bag([(year, 0, 0, 2, 7) for year in (2019, 2020, 2021)])
    assert len(reads) == 2


def test_rewritten_layout_replaces_the_earlier_one(spark, small_dir, tmp_path):
    target = str(tmp_path / "t")
    first = placement.write_origin_partitioned_folders(spark, small_dir, target).collect()
    assert bag(placement.write_origin_partitioned_folders(spark, small_dir, target).collect()) == bag(first)


def test_reconciliation(spark, tmp_path):
    csv = ["A,B,1", "A,B,2", "C,D,5", ",D,", "E,F,", "G,H,1"]
    json = ['{"DEST_COUNTRY_NAME":"A","ORIGIN_COUNTRY_NAME":"B","count":3}'] * 1 + [
        '{"DEST_COUNTRY_NAME":"C","ORIGIN_COUNTRY_NAME":"D","count":5}', '{"DEST_COUNTRY_NAME":"","ORIGIN_COUNTRY_NAME":"D"}',
        '{"DEST_COUNTRY_NAME":"E","ORIGIN_COUNTRY_NAME":"F","count":0}']
    for name, lines in (("csv", csv), ("json", json)):
        df = spark.createDataFrame([(f"x/2014-summary.{name}", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
        df.selectExpr("*", "timestamp_ntz'2015-01-01 00:00:00' AS landed_at").write.parquet(f"{tmp_path}/summary_{name}_lines.parquet")
    got = landings.reconcile_csv_json_summaries(spark, str(tmp_path)).collect()
    assert bag(got) == bag([(2014, "A", "B", 2, 1, 3, 3), (2014, "E", "F", 1, 1, None, 0), (2014, "G", "H", 1, 0, 1, None)])


def test_hub_ranks_solve_their_equations(spark):
    rng = np.random.default_rng(2)
    links = {(f"n{a}", f"n{b}"): int(w) for a, b, w in rng.integers(1, 12, (40, 3)) if a != b and a != 3}
    got = {r.country_name: r.hub_rank for r in reports.hub_ranks(spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "origin string, dest string, weight bigint")).collect()}
    n, leaving = len(got), {a: sum(w for (x, _), w in links.items() if x == a) for a, _ in links}
    stuck = sum(r for c, r in got.items() if c not in leaving)
    assert abs(sum(got.values()) - 1) < 1e-9
    for name, rank in got.items():
        given = sum(got[a] * w / leaving[a] for (a, b), w in links.items() if b == name)
        assert abs(rank - (0.15 / n + 0.85 * (given + stuck / n))) < 1e-4 * rank
