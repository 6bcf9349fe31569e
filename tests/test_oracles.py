"""Every job whose result SQL can state exactly is compared with DuckDB over the same tables."""

import os

import pytest

from skyroute.plans import ingest, landings, reports, row_ops
from tests.conftest import data_root
from tests.support import assert_same_bag

CASES = {
    "distinct_destinations": (reports.distinct_destinations, reports.DISTINCT_DESTINATIONS_SQL),
    "destination_totals": (reports.destination_totals, reports.DESTINATION_TOTALS_SQL),
    "destination_means": (reports.destination_means, reports.DESTINATION_MEANS_SQL),
    "destination_means_null_as_zero": (
        reports.destination_means_null_as_zero, reports.DESTINATION_MEANS_NULL_AS_ZERO_SQL),
    "destination_mean_states": (reports.destination_mean_states, reports.DESTINATION_MEAN_STATES_SQL),
    "destination_year_means_sql": (
        reports.destination_year_means_sql, reports.DESTINATION_YEAR_MEANS_SQL_SQL),
    "destination_traffic_summary": (
        reports.destination_traffic_summary, reports.DESTINATION_TRAFFIC_SUMMARY_SQL),
    "route_totals": (reports.route_totals, reports.ROUTE_TOTALS_SQL),
    "route_year_totals": (reports.route_year_totals, reports.ROUTE_YEAR_TOTALS_SQL),
    "current_destination_totals": (
        reports.current_destination_totals, reports.CURRENT_DESTINATION_TOTALS_SQL),
    "country_traffic_balance": (reports.country_traffic_balance, reports.COUNTRY_TRAFFIC_BALANCE_SQL),
    "top_destinations_by_total": (
        reports.top_destinations_by_total, reports.TOP_DESTINATIONS_BY_TOTAL_SQL),
    "region_traffic_totals": (reports.region_traffic_totals, reports.REGION_TRAFFIC_TOTALS_SQL),
    "group_counts_by_origin": (reports.group_counts_by_origin, reports.GROUP_COUNTS_BY_ORIGIN_SQL),
    "unknown_country_names": (reports.unknown_country_names, reports.UNKNOWN_COUNTRY_NAMES_SQL),
    "report_restatement_diffs": (
        reports.report_restatement_diffs, reports.REPORT_RESTATEMENT_DIFFS_SQL),
    "dedupe_report_lines": (reports.dedupe_report_lines, reports.DEDUPE_REPORT_LINES_SQL),
    "lookup_expand": (reports.lookup_expand, reports.LOOKUP_EXPAND_SQL),
    "route_year_over_year": (reports.route_year_over_year, reports.ROUTE_YEAR_OVER_YEAR_SQL),
    "scan_parquet_counts": (row_ops.scan_parquet_counts, row_ops.SCAN_PARQUET_COUNTS_SQL),
    "project_columns": (row_ops.project_columns, row_ops.PROJECT_COLUMNS_SQL),
    "project_exprs": (row_ops.project_exprs, row_ops.PROJECT_EXPRS_SQL),
    "filter_after_project": (row_ops.filter_after_project, row_ops.FILTER_AFTER_PROJECT_SQL),
    "sql_power_function": (row_ops.sql_power_function, row_ops.SQL_POWER_FUNCTION_SQL),
    "count_power_lists": (row_ops.count_power_lists, row_ops.COUNT_POWER_LISTS_SQL),
    "count_power_rows": (row_ops.count_power_rows, row_ops.COUNT_POWER_ROWS_SQL),
    "map_rows_route_label": (row_ops.map_rows_route_label, row_ops.MAP_ROWS_ROUTE_LABEL_SQL),
    "scan_csv_schema": (landings.scan_csv_schema, landings.SCAN_CSV_SCHEMA_SQL),
    "scan_csv_malformed_null": (landings.scan_csv_malformed_null, landings.SCAN_CSV_MALFORMED_NULL_SQL),
    "scan_csv_header": (landings.scan_csv_header, landings.SCAN_CSV_HEADER_SQL),
    "scan_json_lines": (landings.scan_json_lines, landings.SCAN_JSON_LINES_SQL),
    "scan_text_part_dir": (landings.scan_text_part_dir, landings.SCAN_TEXT_PART_DIR_SQL),
    "csv_destination_totals": (landings.csv_destination_totals, landings.CSV_DESTINATION_TOTALS_SQL),
    "csv_distinct_destinations": (landings.csv_distinct_destinations, landings.CSV_DISTINCT_DESTINATIONS_SQL),
    "csv_count_cubes": (landings.csv_count_cubes, landings.CSV_COUNT_CUBES_SQL),
    "csv_power_lists": (landings.csv_power_lists, landings.CSV_POWER_LISTS_SQL),
    "csv_power_rows": (landings.csv_power_rows, landings.CSV_POWER_ROWS_SQL),
    "csv_destination_means": (landings.csv_destination_means, landings.CSV_DESTINATION_MEANS_SQL),
    "csv_file_validation_report": (
        landings.csv_file_validation_report, landings.CSV_FILE_VALIDATION_REPORT_SQL),
    "all_sources_destination_totals": (
        landings.all_sources_destination_totals, landings.ALL_SOURCES_DESTINATION_TOTALS_SQL),
    "ingest_csv_summaries": (ingest.ingest_csv_summaries, landings.CSV_VALID_RECORDS_SQL),
    "ingest_json_summaries": (ingest.ingest_json_summaries, landings.JSON_VALID_RECORDS_SQL),
    "ingest_text_part_files": (ingest.ingest_text_part_files, landings.TEXT_VALID_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    input_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_bag(job(spark, input_dir), input_dir, sql)
