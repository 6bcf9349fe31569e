"""The batch jobs by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyroute.plans import country_names, exports, ingest, landings, placement, reports, row_ops, summaries

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # reports over the typed report lines
    "distinct_destinations": reports.distinct_destinations,
    "destination_totals": reports.destination_totals,
    "destination_means": reports.destination_means,
    "destination_means_null_as_zero": reports.destination_means_null_as_zero,
    "destination_mean_states": reports.destination_mean_states,
    "destination_year_means_sql": reports.destination_year_means_sql,
    "destination_traffic_summary": reports.destination_traffic_summary,
    "route_totals": reports.route_totals,
    "route_year_totals": reports.route_year_totals,
    "current_destination_totals": reports.current_destination_totals,
    "country_traffic_balance": reports.country_traffic_balance,
    "top_destinations_by_total": reports.top_destinations_by_total,
    "region_traffic_totals": reports.region_traffic_totals,
    "approx_distinct_routes": reports.approx_distinct_routes,
    "approx_count_percentiles": reports.approx_count_percentiles,
    "group_counts_by_origin": reports.group_counts_by_origin,
    "unknown_country_names": reports.unknown_country_names,
    "report_restatement_diffs": reports.report_restatement_diffs,
    "dedupe_report_lines": reports.dedupe_report_lines,
    "lookup_expand": reports.lookup_expand,
    "canonical_destination_totals": reports.canonical_destination_totals,
    "route_year_over_year": reports.route_year_over_year,
    "origin_count_histograms": reports.origin_count_histograms,
    "report_line_history": reports.report_line_history,
    "country_hub_ranks": reports.country_hub_ranks,
    "region_country_year_subtotals": summaries.region_country_year_subtotals,
    "year_totals_by_month_end": summaries.year_totals_by_month_end,
    "routes_by_year_span": summaries.routes_by_year_span,
    "oversized_route_counts": summaries.oversized_route_counts,
    "suggest_country_names": country_names.suggest_country_names,
    "recover_text_export_lines": country_names.recover_text_export_lines,
    "reconcile_csv_json_summaries": landings.reconcile_csv_json_summaries,
    "yearly_delivery_merges": exports.yearly_delivery_merges,
    "destination_total_updates": exports.destination_total_updates,
    # row-level jobs
    "scan_parquet_counts": row_ops.scan_parquet_counts,
    "project_columns": row_ops.project_columns,
    "project_exprs": row_ops.project_exprs,
    "filter_after_project": row_ops.filter_after_project,
    "sql_power_function": row_ops.sql_power_function,
    "count_power_lists": row_ops.count_power_lists,
    "count_power_rows": row_ops.count_power_rows,
    "map_rows_route_label": row_ops.map_rows_route_label,
    "key_by_origin": row_ops.key_by_origin,
    "preview_rows": row_ops.preview_rows,
    # keying and placement
    "origin_partition_ids": placement.origin_partition_ids,
    "place_rows_by_origin": placement.place_rows_by_origin,
    "origin_partition_sizes": placement.origin_partition_sizes,
    "partition_by_rule_hot_origin": placement.partition_by_rule_hot_origin,
    "reduce_by_key_placed": placement.reduce_by_key_placed,
    "write_origin_partitioned_folders": placement.write_origin_partitioned_folders,
    "csv_origin_partition_take": placement.csv_origin_partition_take,
    # landed files
    "scan_csv_schema": landings.scan_csv_schema,
    "scan_csv_malformed_null": landings.scan_csv_malformed_null,
    "scan_csv_header": landings.scan_csv_header,
    "scan_json_lines": landings.scan_json_lines,
    "scan_text_part_dir": landings.scan_text_part_dir,
    "csv_destination_totals": landings.csv_destination_totals,
    "csv_distinct_destinations": landings.csv_distinct_destinations,
    "csv_count_cubes": landings.csv_count_cubes,
    "csv_power_lists": landings.csv_power_lists,
    "csv_power_rows": landings.csv_power_rows,
    "csv_destination_means": landings.csv_destination_means,
    "csv_file_validation_report": landings.csv_file_validation_report,
    "all_sources_destination_totals": landings.all_sources_destination_totals,
    "feed_quality_report": landings.feed_quality_report,
    # writers
    "ingest_csv_summaries": ingest.ingest_csv_summaries,
    "ingest_json_summaries": ingest.ingest_json_summaries,
    "ingest_text_part_files": ingest.ingest_text_part_files,
    "export_yearly_summary_csv": exports.export_yearly_summary_csv,
    "upsert_report_lines": exports.upsert_report_lines,
}
