"""Physical plans: pushdown, pruning, generated code without Python, exchange counts."""

import pytest
from pyspark.sql import functions as F

from skyroute.operators import partitioning
from skyroute.plans import landings, reports, row_ops, summaries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_after_project_reaches_scan(spark, sf_dir):
    plan = plan_of(row_ops.filter_after_project(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(count)]" in plan
    assert "ReadSchema: struct<count:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        row_ops.sql_power_function,
        row_ops.count_power_lists,
        row_ops.count_power_rows,
        landings.scan_csv_schema,
        landings.scan_json_lines,
        landings.scan_text_part_dir,
        reports.destination_mean_states,
        reports.country_traffic_balance,
    ],
)
def test_native_jobs_have_no_python(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projection_prunes_columns(spark, sf_dir):
    plan = plan_of(reports.destination_totals(spark, sf_dir))
    assert "ReadSchema: struct<DEST_COUNTRY_NAME:string,count:bigint>" in plan
    plan = plan_of(landings.csv_destination_totals(spark, sf_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf_dir):
    plan = plan_of(reports.destination_totals(spark, sf_dir))
    assert "partial_sum" in plan


def test_hot_key_with_half_the_rows_gets_its_own_partition(spark):
    rows = [("hot", i) for i in range(5000)] + [(f"k{i % 40}", i) for i in range(5000)] + [(None, 1)]
    df = spark.createDataFrame(rows, "o string, v int")
    placed = partitioning.place_by_rule_hot_key(df, "o", 10)
    got = placed.groupBy("partition_id", F.spark_partition_id().alias("sp")).agg(
        F.count_distinct("o").alias("keys"), F.max(F.col("o") == "hot").alias("has_hot"),
        F.count(F.lit(1)).alias("n")).collect()
    assert all(r.partition_id == r.sp for r in got)
    hot = [r for r in got if r.has_hot]
    assert len(hot) == 1 and hot[0].keys == 1 and hot[0].n == 5000
    assert sum(r.n for r in got) == len(rows)


def test_recorded_sums_and_means(spark):
    # Yearly counts of three destinations, as the sample summaries list them.
    rows = ([("Anguilla", c) for c in (21, 21, 19, 22, 34, 41)]
            + [("Russia", c) for c in (152, 199, 183, 194, 213, 176)]
            + [("Chad", 1)] + [("Malaysia", c) for c in (1, 2, 2, 2, 2)]
            + [("Singapore", c) for c in (25, 27, 26, 21, 3)] + [("Afghanistan", c) for c in (11, 8, 5)])
    df = spark.createDataFrame(rows, "DEST_COUNTRY_NAME string, count bigint").repartition(3)
    from skyroute.operators import aggregates, mean_state

    sums = {r[0]: r[1] for r in aggregates.group_sum(df, ["DEST_COUNTRY_NAME"], "count", "s").collect()}
    assert (sums["Chad"], sums["Anguilla"], sums["Russia"]) == (1, 158, 1117)
    means = {r[0]: r.mean_count for r in mean_state.grouped_mean_sql(spark, df, ["DEST_COUNTRY_NAME"], "count").collect()}
    assert means["Anguilla"] == 26.333333333333332
    assert means["Russia"] == 186.16666666666666
    assert (means["Malaysia"], means["Singapore"], means["Afghanistan"], means["Chad"]) == (1.8, 20.4, 8.0, 1.0)


def _moves(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange") - plan.count("BroadcastExchange")


def test_route_year_totals_move_lines_once(spark, sf_dir):
    assert _moves(reports.route_year_totals(spark, sf_dir)) == 2  # the lines, then the totals of routes


def test_oversized_counts_do_not_move_lines_again(spark, sf_dir):
    assert _moves(summaries.oversized_route_counts(spark, sf_dir)) == 0


def test_distinct_rows_are_not_collected_before_they_move(spark, sf_dir):
    plan = reports.dedupe_report_lines(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange", 1)[1]
