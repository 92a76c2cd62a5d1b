"""Result files in the form that probes and calling clients write."""

from __future__ import annotations

import json
import os
import shutil
from ast import literal_eval
from collections import Counter

import pytest

from runscope.plans import table_queries as tq
from runscope.sources.run_files import read_run_files

# Made-up results of three calls.
RUNS = [
    {"version": 0.2, "lang": "python", "cpuType": "Some CPU @ 2.50GHz", "cpuModel": 63, "vmuptime": 1551727835, "uuid": "u-1", "vmID": "tiUCnA", "newcontainer": 1, "cpuUsrDelta": "904", "vmcpustealDelta": "1594", "frameworkRuntime": 35.72, "message": "Hello Fred!", "runtime": 38.94},
    {"version": "0.7", "functionName": "f", "functionMemory": "1536.0", "runtime": "fast", "own": {"a": [1, 2.50]}, "ok": True, "none": None, "1_run_id": 4, "Runtime": 3},
    {"version": "0.7", "uuid": "u-3", "roundTripTime": 12.5, "landed_at": "2026-01-02T03:04:05", "experiment": "named"},
]


@pytest.fixture
def folder(tmp_path):
    where = tmp_path / "in" / "exp-one"
    where.mkdir(parents=True)
    for k, run in enumerate(RUNS):
        (where / f"run_{k}.json").write_text(json.dumps(run, indent=2))
    (where / "copy of run_0.json").write_text(json.dumps(RUNS[0], indent=2))
    (where / "cut.json").write_text('{"version": 1, ')
    (where / "notes.txt").write_text("no result")
    return str(tmp_path / "in")


def check(runs):
    a, b, c = sorted(runs, key=lambda r: (r.uuid is None, r.uuid != "u-1", r.uuid))[0], *[next(r for r in runs if r.uuid == u) for u in (None, "u-3")]
    assert len(runs) == 3 and len({r.record_id for r in runs}) == 3
    assert (a.version, a.cpu_type, a.cpu_model, a.vm_uptime, a.vm_id, a.new_container, a.framework_runtime, a.runtime) == ("0.2", "Some CPU @ 2.50GHz", "63", 1551727835, "tiUCnA", 1, 35.72, 38.94)
    assert a.metrics == {"cpuUsrDelta": "904", "vmcpustealDelta": "1594"} and a.attrs == {"message": "Hello Fred!"}
    assert (a.experiment, c.experiment, c.round_trip_time, str(c.landed_at), c.attrs) == ("exp_one", "named", 12.5, "2026-01-02 03:04:05", None)
    assert (b.function_name, b.function_memory, b.runtime, b.run_id) == ("f", 1536, None, 4)
    assert b.attrs == {"own": '{"a":[1,2.5]}', "ok": "true", "Runtime": "3"} or b.attrs == {"own": '{"a":[1,2.50]}', "ok": "true", "Runtime": "3"}
    assert a.landed_at is not None and a.file_path.endswith(".json")


def test_read_a_folder(spark, folder):
    runs, bad = read_run_files(spark, folder)
    check(runs.collect())
    assert [(os.path.basename(r.file), r.text) for r in bad.collect()] == [("cut.json", '{"version": 1, ')]


def test_import_keeps_every_field(spark, sf001):
    """Against plain JSON and literal parsing, for bodies that clients leave as they are."""
    bodies = {r.call_id: r.body for r in spark.read.parquet(f"{sf001}/call_responses.parquet").where("cli in ('http', 'ibm')").collect()}
    found = {r.call_id: r for r in tq.result_file_import(spark, sf001).collect()}
    seen = Counter()
    for call, body in bodies.items():
        record = None
        for parse in (json.loads, literal_eval):
            try:
                record = record or parse(body)
            except (ValueError, SyntaxError):
                pass
        if not isinstance(record, dict):
            assert call not in found
            continue
        row, text = found[call], lambda x: None if x is None else x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))
        for column, name in {"version": "version", "uuid": "uuid", "vm_id": "vmID", "function_name": "functionName", "cpu_type": "cpuType"}.items():
            assert row[column] == text(record.pop(name, None))
        for column, name in {"function_memory": "functionMemory", "new_container": "newcontainer", "start_time": "startTime", "end_time": "endTime", "runtime": "runtime"}.items():
            value = record.pop(name, None)
            assert row[column] == (None if value is None else float(value))
        left = {k: text(v) for k, v in record.items() if v is not None and k not in ("lang", "platform", "cpuModel")}
        assert row.other_fields == left
        seen[bool(left)] += 1
    assert seen[True]
