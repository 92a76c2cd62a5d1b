"""Spec-driven reports against a plain-Python report of each experiment."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from runscope.plans import spec_report as sr
from runscope.sources.run_files import RUN_SCHEMA

CENT = Decimal("0.01")


def number(value):
    if isinstance(value, (int, float, Decimal)):
        return Decimal(str(value))
    text = str(value).strip()
    return Decimal(text) if re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", text) else None


def named(run, name):
    if name == "z_all":
        return "Final Results:"
    head, _, key = (name or "").partition(".")
    value = (run[head] or {}).get(key) if key and head in ("metrics", "attrs") else run.get(name)
    return None if value is None else str(value)


def plain_overlap(runs, by):
    timed = [r for r in runs if r["start_time"] is not None and r["end_time"] is not None and r["end_time"] > r["start_time"]]
    for r in runs:
        r["runtime_overlap"] = Decimal(0)
    for r in timed:
        shared = sum(max(0, min(r["end_time"], o["end_time"]) - max(r["start_time"], o["start_time"])) for o in timed if o is not r and named(o, by) == named(r, by))
        r["runtime_overlap"] = (Decimal(shared) / (r["end_time"] - r["start_time"])).quantize(CENT, ROUND_HALF_EVEN)


def plain_totals(runs):
    chains = defaultdict(list)
    for r in runs:
        r["runtime_pipeline"] = r["round_trip_pipeline"] = None
        if r["pipeline_stage"] is not None:
            chains[r["iteration"], r["run_id"], r["thread_id"]].append(r)
    for chain in chains.values():
        chain.sort(key=lambda r: (r["pipeline_stage"], r["file_path"], r["record_id"]))
        for out, c in (("runtime_pipeline", "runtime"), ("round_trip_pipeline", "round_trip_time")):
            total = Decimal(0)
            for r in chain:
                total = Decimal(0) if r[c] is None else total + Decimal(str(r[c])).quantize(CENT, ROUND_HALF_EVEN)
                r[out] = None if r[c] is None else total


def plain_report(records, specs):
    rows = set()
    newest = {}
    for s in sorted(specs, key=lambda s: (s["saved_at"], s["spec_id"])):
        newest[s["experiment"]] = s
    for experiment, s in newest.items():
        s = {k: [] if v is None and k not in ("overlap_filter", "warmup_buffer", "invalidators") else v for k, v in s.items()}
        runs = [dict(r) for r in {r["record_id"]: r for r in records if r["version"] is not None and r["experiment"] == experiment}.values() if r["iteration"] >= (s["warmup_buffer"] or 0)]
        plain_overlap(runs, s["overlap_filter"])
        plain_totals(runs)
        runs.sort(key=lambda r: (r["end_time"] is None, r["end_time"] or 0, r["file_path"], r["record_id"]))
        kept, seen = [], set()
        for r in runs:
            r["latency"] = None if r["round_trip_time"] is None or r["runtime"] is None else Decimal(str(r["round_trip_time"])) - int(r["runtime"])
            again = s["remove_duplicate_containers"] and r["uuid"] in seen
            seen |= {r["uuid"]} - {None}
            if not again and not any((named(r, k) or "").lower() == v.lower() and named(r, k) is not None for k, v in (s["invalidators"] or {}).items()):
                kept.append(r)
        plain_columns = [*sr.NUMBERS, *sr.TEXTS, *sr.ADDED]
        for g in set(s["groups"]) - {None}:
            if g not in (*plain_columns, "z_all", "record_id"):
                continue
            hidden = {*s["ignore_from_all"], *s["ignore_from_groups"], *(h["attribute"] for h in s["ignore_by_group"] if h["group_column"] == g)}
            groups = defaultdict(list)
            for r in kept:
                groups[named(r, g)].append(r)
            for value, members in groups.items():
                add = lambda *rest: rows.add((experiment, g, value, *rest))
                add("uses", None, None, Decimal(len(members)))
                if g in s["raw_groups"]:
                    for k, r in enumerate(members, 1):
                        add("run", None, str(r["record_id"]), Decimal(k))
                numbers = defaultdict(list)
                for r in members:
                    for a in s["show_as_list"]:
                        if a not in hidden and named(r, a) is not None:
                            add("list", a, named(r, a), None)
                    found = {c: r[c] for c in (*sr.NUMBERS, *sr.ADDED)} | {f"{m}.{k}": v for m in sr.MAPS for k, v in (r[m] or {}).items()}
                    for a, v in found.items():
                        if a not in hidden and a not in s["show_as_list"] and v is not None and number(v) is not None:
                            numbers[a].append(number(v))
                for a, values in numbers.items():
                    if a in s["show_as_sum"]:
                        add("sum", a, None, sum(values).quantize(Decimal("0.000001")))
                    else:
                        add("avg", a, None, (sum(values) / len(values)).quantize(CENT, ROUND_HALF_EVEN))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_report(spark, data_root, folder):
    read = lambda name: [r.asDict(recursive=True) for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()]
    expected = plain_report(read("run_records"), read("experiment_specs"))
    found = [tuple(r) for r in sr.report_from_spec(spark, f"{data_root}/{folder}").collect()]
    assert len(found) == len(set(found)) == len(expected)
    assert set(found) == expected


def test_spec_file_and_hidden_columns(spark):
    """Made-up runs of one experiment, with the options of a spec file."""
    run = lambda k, **more: {"record_id": k, "experiment": "e", "file_path": f"f{k}", "version": "1", "iteration": 0, "runtime": 10.5 + k, "cpu_type": "X", "metrics": {"cpuUserDelta": "4", "cpuIdleDelta": "n/a"}, "attrs": {"rows": "7"}, "end_time": 10 - k} | more
    runs = [run(1), run(2, cpu_type=None), run(3, lang="Bash"), run(3, lang="Bash"), run(4, version=None)]
    records = spark.createDataFrame([tuple(r.get(c) for c in RUN_SCHEMA.names) for r in runs], RUN_SCHEMA)
    text = json.dumps({"outputGroups": ["cpuType", "zAll", "unheard of"], "outputRawOfGroup": ["zAll"], "showAsList": ["cpuType"], "showAsSum": ["cpuUserDelta"], "ignoreFromAll": ["end_time", "iteration"], "ignoreFromGroups": ["rows"], "ignoreByGroup": {"cpuType": ["runtime", "runtimeOverlap"]}, "invalidators": {"lang": "bash"}})
    found = {tuple(r)[1:] for r in sr.report_rows(records, sr.spec_from_json(spark, "e", text)).collect()}
    one, four = Decimal("1.000000"), Decimal("4.000000")
    by_cpu = {("cpu_type", v, *rest) for v in ("X", None) for rest in [("uses", None, None, one), ("sum", "metrics.cpuUserDelta", None, four)]}
    everything = {("uses", None, None, one * 2), ("sum", "metrics.cpuUserDelta", None, four * 2), ("avg", "runtime", None, Decimal(12)), ("avg", "runtime_overlap", None, Decimal(0)), ("list", "cpu_type", "X", None), ("run", None, "2", one), ("run", None, "1", one * 2)}
    assert found == by_cpu | {("cpu_type", "X", "list", "cpu_type", "X", None)} | {("z_all", "Final Results:", *rest) for rest in everything}
    assert sr.report_rows(records, sr.spec_from_json(spark, "other", text)).collect() == []
