import os

import pytest
from pyspark.sql import functions as F

from skyroute import tables
from skyroute.operators import current_state
from skyroute.plans import exports
from tests.support import assert_same_bag


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_totals_equal_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_bag(exports.destination_total_updates(spark, path), path, exports.DESTINATION_TOTAL_UPDATES_SQL)


def test_all_years_are_compared_in_one_pass(spark, small_dir, tmp_path):
    updates = exports.destination_total_updates(spark, small_dir, str(tmp_path))
    assert updates.select("delivery_year").distinct().count() > 10
    assert len(list((tmp_path / "lines" / "_delivered").iterdir())) == 1  # one list of the delivered reports, not one a year


def test_updates_catch_up_and_repeat_nothing(spark, small_dir, tmp_path):
    lines, totals = f"{tmp_path}/lines", f"{tmp_path}/totals"
    rc = tables.route_counts(spark, small_dir)
    current_state.merge_latest(spark, lines, rc.where("year < 2015"), buckets=4)
    first = exports.update_destination_totals(spark, lines, totals)
    assert first.where("old_total IS NOT NULL").count() == 0 < first.count()
    current_state.merge_latest(spark, lines, rc.where("year = 2016"), buckets=4)  # no update in between
    current_state.merge_latest(spark, lines, rc, buckets=4)
    second = exports.update_destination_totals(spark, lines, totals)
    want = current_state.latest_per_key(rc).groupBy("DEST_COUNTRY_NAME").agg(F.sum("count").alias("want"))
    assert second.join(want, second["DEST_COUNTRY_NAME"].eqNullSafe(want["DEST_COUNTRY_NAME"])).where("NOT new_total <=> want").count() == 0
    assert second.where("old_total IS NOT NULL").count() > 50
    assert exports.update_destination_totals(spark, lines, totals).count() == 0
