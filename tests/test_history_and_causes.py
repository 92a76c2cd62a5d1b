"""Report history, causes of variance and stage inputs by rules, against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from runscope.operators.analysis import variance_shares
from runscope.operators.report_archive import report_trend
from runscope.plans import run_queries as rq


def report(opening, runs, said, extra=""):
    """A made-up report document."""
    return "\n".join([f"{opening} - made up", "payload=[1, 2]", "", "Raw results of each run:", "runtime,latency,newcontainer,roundTripTime", *runs, f"Successful Runs: {said}", "", f"cpuType:\ncpuType,runtime\nX,99999{extra}"])


def test_history(spark):
    missing = "-999999999999"
    files = [
        ("h/a/3.csv", report("2026-01-03 00:00:00.5", ["30,1,1,5", f"{missing},n/a,1,{missing}", "60,2,0,7"], 3)),
        ("h/a/1.csv", report("2026-01-01 00:00:00", ["15,1,0,5"], 1)),
        ("h/a/2.csv", report("2026-01-01 00:00:00", ["0,1,0,5", "0.0,,1,"], 7)),
        ("h/a/0.csv", report("2026-13-01 00:00:00", ["15,1,0,5"], 1)),
        ("h/b/1.csv", "2026-01-09 10:00:00 - nothing listed"),
        ("top.csv", ""),
    ]
    found = {r.file_name: tuple(r)[1:] for r in report_trend(spark.createDataFrame(files, "file_name string, content string")).collect()}
    day = lambda n, us=0: datetime(2026, 1, n, 0, 0, 0, us)
    assert found == {
        "h/a/1.csv": ("h/a", day(1), 1, 15.0, 5.0, 1.0, 0, True, None, None),
        "h/a/2.csv": ("h/a", day(1), 2, 0.0, 5.0, 1.0, 1, False, "h/a/1.csv", 0.0),
        "h/a/3.csv": ("h/a", day(3, 500000), 3, 45.0, 6.0, 1.5, 2, True, "h/a/2.csv", None),
        "h/a/0.csv": ("h/a", None, 1, 15.0, 5.0, 1.0, 0, True, None, None),
        "h/b/1.csv": ("h/b", datetime(2026, 1, 9, 10), 0, None, None, None, 0, False, None, None),
        "top.csv": ("", None, 0, None, None, None, 0, False, None, None),
    }


def plain_shares(rows, factors):
    out = {}
    groups = defaultdict(list)
    for r in rows:
        groups[r["g"]].append(r)
    for g, members in groups.items():
        x = [r["x"] for r in members]
        for f in factors:
            levels = defaultdict(list)
            for r in members:
                levels[r[f]].append(r["x"])
            total = sum((v - fmean(x)) ** 2 for v in x)
            between = sum(len(v) * (fmean(v) - fmean(x)) ** 2 for v in levels.values())
            out[g, f] = (len(x), len(levels), None if min(x) == max(x) else 0.0 if len(levels) == 1 else between / total)
    return out


def test_variance_shares(spark):
    base = 1e9
    rows = [{"g": k % 3 or None, "x": base + (k * 37 % 11) / 4 + (k % 2), "a": "u" if k % 2 else None, "b": k % 5, "c": 1} for k in range(90)]
    rows += [{"g": 7, "x": 0.1, "a": str(k), "b": k, "c": 1} for k in range(9)]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "g int, x double, a string, b int, c int")
    found = {(r.g, r.factor): (r.runs, r.levels, r.share) for r in variance_shares(frame, ["g"], "x", ["a", "b", "c"]).collect()}
    expected = plain_shares(rows, ["a", "b", "c"])
    assert found.keys() == expected.keys()
    for key, (n, levels, share) in expected.items():
        assert found[key][:2] == (n, levels)
        assert found[key][2] == (share if share is None else pytest.approx(share, abs=1e-6))


def runs_of(spark, folder):
    return {r.record_id: r for r in spark.read.parquet(f"{folder}/run_records.parquet").where("version is not null").collect()}.values()


def test_variance_of_all_runs(spark, sf001):
    runs = runs_of(spark, sf001)
    tenants = Counter(r.vm_id for r in runs)
    rows = [{"g": (r.function_name, r.function_memory), "x": r.runtime, "cpu_type": r.cpu_type, "tenants": r.vm_id and tenants[r.vm_id], "new_container": r.new_container} for r in runs if r.function_name is not None and r.runtime is not None]
    found = {((r.function_name, r.function_memory), r.factor): (r.runs, r.levels, r.share) for r in rq.runtime_variance_sources(spark, sf001).collect()}
    expected = plain_shares(rows, ["cpu_type", "tenants", "new_container"])
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v, abs=1e-9) if v[2] is not None else found[k] == v for k, v in expected.items())


def test_stage_inputs_by_rules(spark, data_root):
    for folder in ("sf0.01", "odd"):
        chains = defaultdict(list)
        for r in runs_of(spark, f"{data_root}/{folder}"):
            if r.experiment == rq.PIPELINE_EXPERIMENT and r.pipeline_stage is not None:
                chains[r.iteration, r.run_id, r.thread_id].append(r)
        expected = {}
        for chain in chains.values():
            before = {}
            for r in sorted(chain, key=lambda r: (r.pipeline_stage, r.file_path, r.record_id)):
                rules = rq.STAGE_RULES.get(r.pipeline_stage, ())
                own = {k: v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for k, v in plain_payload(r.payload).items()}
                renamed = {new: before[old] for old, new in rules if new and old in before}
                kept = {k: v for k, v in before.items() if (k, None) not in rules}
                expected[r.record_id] = (r.pipeline_stage, kept | own | renamed)
                before = r.attrs or {}
        found = {r.record_id: (r.pipeline_stage, r.stage_input) for r in rq.stage_input_rules(spark, f"{data_root}/{folder}").collect()}
        assert found == expected


def plain_payload(text):
    try:
        found = json.loads(text, parse_float=str)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}
