"""The reports by name, for the command line and for scheduling code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runscope.plans import run_queries as rq
from runscope.plans import spec_report
from runscope.plans import table_queries as tq

# Report name -> function of (session, folder of tables).
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "align_schema": rq.align_schema,
    "approx_distinct_containers": rq.approx_distinct_containers,
    "approx_runtime_percentiles": rq.approx_runtime_percentiles,
    "chain_stage_report": rq.chain_stage_report,
    "burst_scaling_report": rq.burst_scaling_report,
    "cheapest_memory_per_function": rq.cheapest_memory_per_function,
    "cold_start_flag_agreement": rq.cold_start_flag_agreement,
    "cold_start_penalty": rq.cold_start_penalty,
    "cold_starts": rq.cold_starts,
    "combine_iterations": rq.combine_iterations,
    "compare_runtimes": rq.compare_runtimes,
    "concurrency_peak": rq.concurrency_peak,
    "container_lifetime": rq.container_lifetime,
    "container_reuse_between_experiments": rq.container_reuse_between_experiments,
    "container_summary": rq.container_summary,
    "containers_per_host": rq.containers_per_host,
    "cost_by_experiment": rq.cost_by_experiment,
    "cpu_deltas": tq.cpu_deltas,
    "cpu_heterogeneity": rq.cpu_heterogeneity,
    "cpu_summary": rq.cpu_summary,
    "cpu_tenancy_report": rq.cpu_tenancy_report,
    "cpu_time_profile": rq.cpu_time_profile,
    "cpu_type_report": rq.cpu_type_report,
    "cross_platform_runtime_prediction": rq.cross_platform_runtime_prediction,
    "detect_platform": tq.detect_platform,
    "error_summary": rq.error_summary,
    "estimate_cost": rq.estimate_cost,
    "experiment_compaction": rq.experiment_compaction,
    "experiment_inventory": rq.experiment_inventory,
    "first_run_per_container": rq.first_run_per_container,
    "fit_runtime_model": rq.fit_runtime_model,
    "host_summary": rq.host_summary,
    "infrastructure_report": rq.infrastructure_report,
    "label_runs": rq.label_runs,
    "late_landing_report": rq.late_landing_report,
    "live_response_ingest": tq.live_response_ingest,
    "load_balance": rq.load_balance,
    "load_experiment": rq.load_experiment,
    "memory_deltas": tq.memory_deltas,
    "memory_sweep_report": rq.memory_sweep_report,
    "merge_attributes": rq.merge_attributes,
    "metric_quality_report": rq.metric_quality_report,
    "normalize_dialects": rq.normalize_dialects,
    "parse_cpu_info": tq.parse_cpu_info,
    "parse_cpu_stat": tq.parse_cpu_stat,
    "parse_memory": tq.parse_memory,
    "phase_timings": tq.phase_timings,
    "payload_size_effect": rq.payload_size_effect,
    "platform_comparison": rq.platform_comparison,
    "probe_capture_enrichment": tq.probe_capture_enrichment,
    "purge_runs": rq.purge_runs,
    "raw_by_group": rq.raw_by_group,
    "recommend_memory": rq.recommend_memory,
    "report_archive_split": tq.report_archive_split,
    "report_counts": rq.report_counts,
    "report_document": rq.report_document,
    "report_history_trend": tq.report_history_trend,
    "runtime_variance_sources": rq.runtime_variance_sources,
    "stage_input_rules": rq.stage_input_rules,
    "report_from_spec": spec_report.report_from_spec,
    "response_rejects": tq.response_rejects,
    "result_file_import": tq.result_file_import,
    "run_report": rq.run_report,
    "runtime_histogram": rq.runtime_histogram,
    "runtime_overlap_all": rq.runtime_overlap_all,
    "runtime_overlap_by_function": rq.runtime_overlap_by_function,
    "runtime_overlap_by_function_memory": rq.runtime_overlap_by_function_memory,
    "runtime_stats": rq.runtime_stats,
    "sales_etl": tq.sales_etl,
    "sales_rejects": tq.sales_rejects,
    "stage_inputs": rq.stage_inputs,
    "stage_running_totals": rq.stage_running_totals,
    "tenancy": rq.tenancy,
    "tenancy_per_iteration": rq.tenancy_per_iteration,
    "union_experiments": rq.union_experiments,
    "valid_runs": rq.valid_runs,
    "with_latency": rq.with_latency,
    "core_utilization": tq.core_utilization,
    "freeze_thaw_report": rq.freeze_thaw_report,
    "host_contention_report": rq.host_contention_report,
    "sales_summary": tq.sales_summary,
    "write_sales_csv": tq.write_sales_csv,
}
