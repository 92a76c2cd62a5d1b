"""Each query against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from runscope.plans import run_queries as rq
from runscope.plans import run_queries_sql as rsql
from runscope.plans import table_queries as tq
from runscope.plans import table_queries_sql as tsql
from tests.compare import assert_same, duck

CASES = {
    "valid_runs": (rq.valid_runs, rsql.VALID_RUNS_SQL, ["record_id"]),
    "label_runs": (rq.label_runs, rsql.LABEL_RUNS_SQL, ["record_id"]),
    "with_latency": (rq.with_latency, rsql.WITH_LATENCY_SQL, ["record_id"]),
    "runtime_overlap_by_function": (rq.runtime_overlap_by_function, rsql.RUNTIME_OVERLAP_BY_FUNCTION_SQL, ["record_id"]),
    "runtime_overlap_all": (rq.runtime_overlap_all, rsql.RUNTIME_OVERLAP_ALL_SQL, ["record_id"]),
    "cpu_type_report": (rq.cpu_type_report, rsql.CPU_TYPE_REPORT_SQL, ["cpu_label"]),
    "run_report": (rq.run_report, rsql.RUN_REPORT_SQL, ["group_column", "group_value"]),
    "estimate_cost": (rq.estimate_cost, rsql.ESTIMATE_COST_SQL, ["function_name", "function_memory"]),
    "first_run_per_container": (rq.first_run_per_container, rsql.FIRST_RUN_PER_CONTAINER_SQL, ["uuid"]),
    "cold_starts": (rq.cold_starts, rsql.COLD_STARTS_SQL, ["record_id"]),
    "tenancy": (rq.tenancy, rsql.TENANCY_SQL, ["record_id"]),
    "containers_per_host": (rq.containers_per_host, rsql.CONTAINERS_PER_HOST_SQL, ["vm_uptime"]),
    "cpu_summary": (rq.cpu_summary, rsql.CPU_SUMMARY_SQL, ["cpu_type"]),
    "load_balance": (rq.load_balance, rsql.LOAD_BALANCE_SQL, ["level"]),
    "infrastructure_report": (rq.infrastructure_report, rsql.INFRASTRUCTURE_REPORT_SQL, ["experiment"]),
    "purge_runs": (rq.purge_runs, rsql.PURGE_RUNS_SQL, ["record_id"]),
    "report_counts": (rq.report_counts, rsql.REPORT_COUNTS_SQL, ["successful_runs"]),
    "stage_running_totals": (rq.stage_running_totals, rsql.STAGE_RUNNING_TOTALS_SQL, ["record_id"]),
    "runtime_stats": (rq.runtime_stats, rsql.RUNTIME_STATS_SQL, ["function_name", "function_memory"]),
    "runtime_histogram": (rq.runtime_histogram, rsql.RUNTIME_HISTOGRAM_SQL, ["bin"]),
    "raw_by_group": (rq.raw_by_group, rsql.RAW_BY_GROUP_SQL, ["record_id"]),
    "experiment_inventory": (rq.experiment_inventory, rsql.EXPERIMENT_INVENTORY_SQL, ["experiment"]),
    "concurrency_peak": (rq.concurrency_peak, rsql.CONCURRENCY_PEAK_SQL, ["function_name"]),
    "container_lifetime": (rq.container_lifetime, rsql.CONTAINER_LIFETIME_SQL, ["uuid"]),
    "sales_etl": (tq.sales_etl, tsql.SALES_ETL_SQL, ["order_id"]),
    "sales_rejects": (tq.sales_rejects, tsql.SALES_REJECTS_SQL, ["file_name", "line_no"]),
    "phase_timings": (tq.phase_timings, tsql.PHASE_TIMINGS_SQL, ["record_id"]),
    "memory_deltas": (tq.memory_deltas, tsql.MEMORY_DELTAS_SQL, ["record_id"]),
    "normalize_dialects": (rq.normalize_dialects, rsql.NORMALIZE_DIALECTS_SQL, ["record_id"]),
    "container_summary": (rq.container_summary, rsql.CONTAINER_SUMMARY_SQL, ["uuid"]),
    "host_summary": (rq.host_summary, rsql.HOST_SUMMARY_SQL, ["vm_uptime"]),
    "cpu_tenancy_report": (rq.cpu_tenancy_report, rsql.CPU_TENANCY_REPORT_SQL, ["cpu_type", "tenancy"]),
    "memory_sweep_report": (rq.memory_sweep_report, rsql.MEMORY_SWEEP_REPORT_SQL, ["function_name", "function_memory"]),
    "cheapest_memory_per_function": (rq.cheapest_memory_per_function, rsql.CHEAPEST_MEMORY_PER_FUNCTION_SQL,
                                     ["function_name"]),
    "cpu_time_profile": (rq.cpu_time_profile, rsql.CPU_TIME_PROFILE_SQL, ["function_memory"]),
    "chain_stage_report": (rq.chain_stage_report, rsql.CHAIN_STAGE_REPORT_SQL, ["iteration", "run_id", "thread_id"]),
    "tenancy_per_iteration": (rq.tenancy_per_iteration, rsql.TENANCY_PER_ITERATION_SQL, ["record_id"]),
    "combine_iterations": (rq.combine_iterations, rsql.COMBINE_ITERATIONS_SQL, ["record_id"]),
    "union_experiments": (rq.union_experiments, rsql.UNION_EXPERIMENTS_SQL, ["record_id"]),
    "load_experiment": (rq.load_experiment, rsql.LOAD_EXPERIMENT_SQL, ["record_id"]),
    "late_landing_report": (rq.late_landing_report, rsql.LATE_LANDING_REPORT_SQL, ["experiment"]),
    "error_summary": (rq.error_summary, rsql.ERROR_SUMMARY_SQL, ["platform", "kind"]),
    "metric_quality_report": (rq.metric_quality_report, rsql.METRIC_QUALITY_REPORT_SQL, ["lang", "key"]),
    "cold_start_penalty": (rq.cold_start_penalty, rsql.COLD_START_PENALTY_SQL, ["function_name", "function_memory"]),
    "platform_comparison": (rq.platform_comparison, rsql.PLATFORM_COMPARISON_SQL, ["platform", "lang"]),
    "cpu_heterogeneity": (rq.cpu_heterogeneity, rsql.CPU_HETEROGENEITY_SQL, ["function_name", "cpu_type"]),
    "compare_runtimes": (rq.compare_runtimes, rsql.COMPARE_RUNTIMES_SQL, ["function_name"]),
    "container_reuse_between_experiments": (rq.container_reuse_between_experiments,
                                            rsql.CONTAINER_REUSE_BETWEEN_EXPERIMENTS_SQL, ["base", "current"]),
    "parse_memory": (tq.parse_memory, tsql.PARSE_MEMORY_SQL, ["record_id", "poll_ts"]),
    "cpu_deltas": (tq.cpu_deltas, tsql.CPU_DELTAS_SQL, ["record_id"]),
    "detect_platform": (tq.detect_platform, tsql.DETECT_PLATFORM_SQL, ["record_id"]),
    "report_archive_split": (tq.report_archive_split, tsql.REPORT_ARCHIVE_SPLIT_SQL,
                             ["file_name", "section", "row_no", "column_name"]),
    "runtime_overlap_by_function_memory": (rq.runtime_overlap_by_function_memory,
                                           rsql.RUNTIME_OVERLAP_BY_FUNCTION_MEMORY_SQL, ["record_id"]),
    "cost_by_experiment": (rq.cost_by_experiment, rsql.COST_BY_EXPERIMENT_SQL, ["experiment"]),
    "cold_start_flag_agreement": (rq.cold_start_flag_agreement, rsql.COLD_START_FLAG_AGREEMENT_SQL,
                                  ["function_name", "function_memory"]),
    "experiment_compaction": (rq.experiment_compaction, rsql.EXPERIMENT_COMPACTION_SQL, ["record_id"]),
    "burst_scaling_report": (rq.burst_scaling_report, rsql.BURST_SCALING_REPORT_SQL,
                             ["experiment", "function_name", "function_memory", "burst_start"]),
    "freeze_thaw_report": (rq.freeze_thaw_report, rsql.FREEZE_THAW_REPORT_SQL, ["platform", "lang", "band"]),
    "host_contention_report": (rq.host_contention_report, rsql.HOST_CONTENTION_REPORT_SQL,
                               ["function_name", "function_memory", "neighbours"]),
    "core_utilization": (tq.core_utilization, tsql.CORE_UTILIZATION_SQL, ["record_id", "cpu", "to_ts"]),
    "sales_summary": (tq.sales_summary, tsql.SALES_SUMMARY_SQL, ["group_column", "group_value"]),
    "payload_size_effect": (rq.payload_size_effect, rsql.PAYLOAD_SIZE_EFFECT_SQL, ["function_name"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    fn, sql, keys = CASES[name]
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same(fn(spark, folder), duck(folder), sql, keys, rel=1e-9)
