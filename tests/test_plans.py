"""Physical plans: no Python evaluation in the run-record reports, no pairwise
join in the overlap, and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from runscope.plans import run_queries as rq
from runscope.plans import table_queries as tq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [rq.run_report, rq.cpu_type_report, rq.infrastructure_report, rq.container_summary, rq.memory_sweep_report,
     rq.normalize_dialects, rq.merge_attributes, tq.sales_etl, tq.live_response_ingest, tq.probe_capture_enrichment,
     tq.report_archive_split],
)
def test_no_python_evaluation(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("fn", [rq.runtime_overlap_all, rq.runtime_overlap_by_function, rq.concurrency_peak])
def test_overlap_has_no_pairwise_join(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(rq.with_latency(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "payload" not in scan and "metrics" not in scan
    assert "PushedFilters: [IsNotNull(version)]" in scan


@pytest.mark.parametrize("fn", [rq.memory_sweep_report, rq.stage_inputs, rq.load_experiment])
def test_experiment_filter_reaches_scan(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(experiment," in scan
