"""Queries without reference SQL, checked against plain-Python versions over
the same tables (pandas reads of the Parquet files)."""

from __future__ import annotations

import ast
import json
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from runscope.plans import run_queries as rq
from runscope.plans import table_queries as tq

SCALES = ["sf0.01", "odd"]
DECODE_SCALES = ["sf0.01", "sf0.1", "odd"]


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _runs(folder: str) -> pd.DataFrame:
    df = _table(folder, "run_records")
    return df[df["version"].notna()].drop_duplicates("record_id")


def _folder(data_root: str, scale: str) -> str:
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def _record_text(cli: str, body: str) -> str:
    if cli == "aws2":
        return body.split("}{", 1)[0] + "}"
    if cli == "aws1":
        return body.split("\n", 1)[0][:-1]
    if cli == "google":
        flat = body.replace("\r", "").replace("\n", "")
        return flat[34:-1]
    return body


def _decode(text: str):
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except Exception:
            continue
        return value if isinstance(value, dict) else None
    return None


@pytest.mark.parametrize("scale", DECODE_SCALES)
def test_response_decoding(spark, data_root, scale):
    folder = _folder(data_root, scale)
    calls = _table(folder, "call_responses")
    want_runs, want_rejects = {}, {}
    for r in calls.itertuples():
        rec = _decode(_record_text(r.cli, r.body))
        if rec is None:
            want_rejects[r.call_id] = "undecodable"
        elif rec.get("version") is None:
            want_rejects[r.call_id] = "no_version"
        else:
            want_runs[r.call_id] = rec
    got_rejects = {x.call_id: x.reason for x in tq.response_rejects(spark, folder).collect()}
    assert got_rejects == want_rejects
    got = {x.call_id: x for x in tq.live_response_ingest(spark, folder).collect()}
    assert set(got) == set(want_runs)
    for cid, rec in want_runs.items():
        row = got[cid]
        assert row.function_name == rec.get("functionName")
        try:
            runtime = float(rec.get("runtime")) if rec.get("runtime") is not None else None
        except ValueError:
            runtime = None
        assert row.runtime == runtime
        t, m = rec.get("cpuType"), rec.get("cpuModel")
        assert row.cpu_type == (f"{t} - Model {m}" if t is not None and m is not None else t)
        call = calls[calls["call_id"] == cid].iloc[0]
        if runtime is not None and not pd.isna(call.call_end_time):
            rtt = (call.call_end_time - call.call_start_time) * 1000
            assert row.round_trip_time == rtt and row.latency == round(rtt - int(runtime), 2)


@pytest.mark.parametrize("scale", SCALES)
def test_cpu_info_and_stat(spark, data_root, scale):
    folder = _folder(data_root, scale)
    cap = _table(folder, "probe_captures").drop_duplicates(["record_id", "poll_ts"])
    firsts = cap[cap["cpuinfo"].notna()].sort_values("poll_ts").drop_duplicates("record_id")
    got = {r.record_id: r for r in tq.parse_cpu_info(spark, folder).collect()}
    assert set(got) == set(firsts["record_id"])
    for r in firsts.itertuples():
        pairs = []
        for line in r.cpuinfo.split("\n"):
            if ":" in line:
                k, v = line.split(":", 1)
                pairs.append((k.strip(" \t"), v.strip(" \t")))
        first = {}
        for k, v in pairs:
            first.setdefault(k, v)
        flags = first.get("flags", first.get("Features"))
        row = got[r.record_id]
        assert (row.cpu_type, row.cpu_model) == (first.get("model name"), first.get("model"))
        assert row.cpu_cores == sum(1 for k, _ in pairs if k == "processor")
        assert row.architecture == ("x86" if "model name" in first else "arm64")
        assert row.flags == (flags.split(" ") if flags is not None else None)
    stat = {(r.record_id, r.poll_ts, r.cpu): r for r in tq.parse_cpu_stat(spark, folder).collect()}
    n = 0
    for r in cap.itertuples():
        for line in r.stat.split("\n"):
            w = line.split()
            if w and w[0].startswith("cpu"):
                n += 1
                row = stat[(r.record_id, r.poll_ts, w[0])]
                assert row.user_ms == int(w[1]) * 10 and row.steal_ms == int(w[8]) * 10
    assert n == len(stat)


@pytest.mark.parametrize("scale", SCALES)
def test_merged_attributes_and_stage_inputs(spark, data_root, scale):
    folder = _folder(data_root, scale)

    def obj(text):
        try:
            v = json.loads(text)
        except Exception:
            return {}
        if not isinstance(v, dict):
            return {}
        return {k: (x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))) for k, x in v.items()
                if x is not None}

    recs = _table(folder, "run_records").drop_duplicates("record_id")
    got = {r.record_id: r.merged for r in rq.merge_attributes(spark, folder).collect()}
    for r in recs.itertuples():
        want = obj(r.payload)
        want.update(dict(r.attrs) if r.attrs is not None else {})
        assert {k: v for k, v in got[r.record_id].items() if v is not None} == want

    runs = _runs(folder)
    runs = runs[(runs["experiment"] == "exp_pipeline_chain") & runs["pipeline_stage"].notna()]
    runs = runs.sort_values(["iteration", "run_id", "thread_id", "pipeline_stage", "file_path", "record_id"])
    inputs = {r.record_id: r.stage_input for r in rq.stage_inputs(spark, folder).collect()}
    prev_key, prev = None, {}
    for r in runs.itertuples():
        key = (r.iteration, r.run_id, r.thread_id)
        if key != prev_key:
            prev = {}
        want = dict(prev)
        want.update(obj(r.payload))
        if "message" in prev:
            want["name"] = prev["message"]
        assert {k: v for k, v in inputs[r.record_id].items() if v is not None} == want
        prev_key, prev = key, (dict(r.attrs) if r.attrs is not None else {})


def _number(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text.strip()):
        return None
    return float(text)


def _normalized(metrics: dict) -> dict:
    scale = 1 if "cpuUserDelta" in metrics else 10

    def pick(*keys):
        for k in keys[:-1]:
            if k in metrics:
                return _number(metrics[k])
        return _number(metrics.get(keys[-1]))

    user, kernel = pick("cpuUserDelta", "cpuUsrDelta"), pick("cpuKernelDelta", "cpuKrnDelta")
    return {
        "user": None if user is None else user * scale,
        "kernel": None if kernel is None else kernel * scale,
        "idle": None if pick("cpuIdleDelta") is None else pick("cpuIdleDelta") * scale,
        "iowait": None if pick("cpuIOWaitDelta", "cpuIowaitDelta") is None
        else pick("cpuIOWaitDelta", "cpuIowaitDelta") * scale,
        "steal": None if pick("cpuStealDelta", "vmcpustealDelta") is None
        else pick("cpuStealDelta", "vmcpustealDelta") * scale,
    }


@pytest.mark.parametrize("scale", DECODE_SCALES)
def test_memory_recommendation(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {r.record_id: r for r in rq.recommend_memory(spark, folder).collect()}
    want = {}
    for r in _runs(folder).itertuples():
        m = _normalized(dict(r.metrics))
        if r.platform != "AWS Lambda" or pd.isna(r.function_memory) or not (r.user_runtime > 0):
            continue
        if m["user"] is None or m["kernel"] is None:
            continue
        available = r.function_memory / 1792
        utilized = (m["user"] + m["kernel"]) / r.user_runtime
        x = available * 1.1 if available - utilized < 0.1 else utilized

        def clamp(v):
            return int(min(max(round(v), 128), 10240))

        want[r.record_id] = (clamp(0.000556 * x + 0.012346), clamp((x - 0.012346) / 0.000556), available, utilized)
    assert set(got) == set(want)
    for rid, (lit, inv, available, utilized) in want.items():
        row = got[rid]
        assert (row.recommended_memory, row.recommended_memory_inverted) == (lit, inv)
        assert (row.available_cpus, row.utilized_cpus) == (round(available, 3), round(utilized, 3))


@pytest.mark.parametrize("scale", SCALES)
def test_runtime_model_matches_lstsq(spark, data_root, scale):
    folder = _folder(data_root, scale)
    rows = []
    for r in _runs(folder).itertuples():
        m = _normalized(dict(r.metrics))
        if r.function_name is None or not (r.runtime > 0) or any(m[k] is None for k in m):
            continue
        rows.append((r.function_name, r.runtime, r.function_memory, m["user"], m["kernel"], m["idle"], m["iowait"],
                     m["steal"]))
    df = pd.DataFrame(rows, columns=["fn", "y", "mem", "u", "k", "i", "w", "s"])
    got = {r.function_name: r for r in rq.fit_runtime_model(spark, folder).collect()}
    want = {}
    for fn, g in df.groupby("fn"):
        if len(g) < 7:
            continue
        x = np.column_stack([np.ones(len(g)), g[["u", "k", "i", "w", "s"]].to_numpy(float)])
        beta = np.linalg.lstsq(x, g["y"].to_numpy(float), rcond=None)[0]
        fitted = x @ beta
        mape = 100 * np.mean(np.abs(fitted - g["y"]) / g["y"])
        unit = 0.00001667 * g["mem"].fillna(0).to_numpy(float) / 1_000_000
        want[fn] = (len(g), mape, float(np.sum(g["y"] * unit)), float(np.sum(fitted * unit)))
    assert set(got) == set(want)
    for fn, (n, mape, actual, predicted) in want.items():
        assert got[fn].n == n
        assert got[fn].mape == pytest.approx(mape, rel=1e-4, abs=1e-6)
        assert got[fn].actual_cost == pytest.approx(actual, rel=1e-9)
        assert got[fn].predicted_cost == pytest.approx(predicted, rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_approximations_within_bounds(spark, data_root, scale):
    folder = _folder(data_root, scale)
    runs = _runs(folder)
    got = {r.function_name: r for r in rq.approx_runtime_percentiles(spark, folder).collect()}
    for fn, g in runs.groupby(runs["function_name"].fillna("<null>"), dropna=False):
        key = None if fn == "<null>" else fn
        values = sorted(g["runtime"].dropna())
        row = got[key]
        assert row.n == len(values)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not values:
                assert v is None
                continue
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values)
    recs = _table(folder, "run_records").drop_duplicates("record_id")
    est = {(r.experiment, r.function_name): r for r in rq.approx_distinct_containers(spark, folder).collect()}
    for (exp, fn), g in recs.groupby(["experiment", recs["function_name"].fillna("<null>")]):
        row = est[(exp, None if fn == "<null>" else fn)]
        exact = g["uuid"].dropna().nunique()
        assert row.runs == len(g)
        assert abs(row.containers_estimate - exact) <= 0.05 * exact + 1


@pytest.mark.parametrize("scale", SCALES)
def test_csv_lines_and_aligned_columns(spark, data_root, scale):
    folder = _folder(data_root, scale)
    lines = [r.line for r in tq.write_sales_csv(spark, folder).collect()]
    sales = tq.sales_etl(spark, folder).collect()
    assert lines.count(lines[0]) == 1 and lines[0].startswith("Region,Country,") and len(lines) == len(sales) + 1
    def date(d):
        return f"{d.month}/{d.day}/{d.year}"

    want = sorted(
        ",".join([r.region, r.country, r.item_type, r.sales_channel, r.order_priority, date(r.order_date),
                  str(r.order_id), date(r.ship_date), str(r.units_sold), f"{r.unit_price:.2f}", f"{r.unit_cost:.2f}",
                  f"{r.total_revenue:.2f}", f"{r.total_cost:.2f}", f"{r.total_profit:.2f}",
                  str(r.order_processing_time), f"{r.gross_margin:.2f}"])
        for r in sales
    )
    assert sorted(lines[1:]) == want
    aligned = rq.align_schema(spark, folder)
    keys = set()
    for m in _table(folder, "run_records")["metrics"]:
        keys |= {k for k, _ in m}
    assert len(aligned.columns) - 1 == len(keys)


def test_held_out_prediction_matches_lstsq(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    rows = []
    for r in _runs(folder).itertuples():
        m = _normalized(dict(r.metrics))
        if r.function_name is None or not (r.runtime > 0) or any(m[k] is None for k in m):
            continue
        rows.append((r.function_name, r.platform, r.cpu_type, r.function_memory, r.runtime,
                     m["user"], m["kernel"], m["idle"], m["iowait"], m["steal"]))
    df = pd.DataFrame(rows, columns=["fn", "platform", "cpu", "mem", "y", "u", "k", "i", "w", "s"])
    df["mem"] = df["mem"].astype("Int64")
    got = {(r.function_name, r.platform, r.cpu_type, r.function_memory): r
           for r in rq.cross_platform_runtime_prediction(spark, folder).collect()}
    checked = 0
    for (fn, plat, cpu, mem), held in df.groupby(["fn", "platform", "cpu", "mem"], dropna=False):
        rest = df[(df["fn"] == fn) & ~df.index.isin(held.index)]
        row = got[(fn, None if pd.isna(plat) else plat, None if pd.isna(cpu) else cpu,
                   None if pd.isna(mem) else int(mem))]
        assert row.runs == len(held) and row.training_runs == len(rest)
        if len(rest) < 6:
            assert row.predicted_runtime is None
            continue
        x = np.column_stack([np.ones(len(rest)), rest[["u", "k", "i", "w", "s"]].to_numpy(float)])
        beta = np.linalg.lstsq(x, rest["y"].to_numpy(float), rcond=None)[0]
        xh = np.column_stack([np.ones(len(held)), held[["u", "k", "i", "w", "s"]].to_numpy(float)])
        fitted = xh @ beta
        if np.linalg.matrix_rank(x) == x.shape[1]:
            assert row.predicted_runtime == pytest.approx(float(np.mean(fitted)), rel=1e-6, abs=1e-6)
            assert row.mape == pytest.approx(float(100 * np.mean(np.abs(fitted - held["y"]) / held["y"])),
                                             rel=1e-6, abs=1e-6)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment_equals_its_parts(spark, data_root, scale):
    folder = _folder(data_root, scale)
    whole = {r.record_id: r.asDict() for r in tq.probe_capture_enrichment(spark, folder).collect()}
    plat = {r.record_id: r for r in tq.detect_platform(spark, folder).collect()}
    cpu = {r.record_id: r for r in tq.parse_cpu_info(spark, folder).collect()}
    cd = {r.record_id: r for r in tq.cpu_deltas(spark, folder).collect()}
    md = {r.record_id: r for r in tq.memory_deltas(spark, folder).collect()}
    assert set(whole) == set(cd) == set(md)
    for rid, w in whole.items():
        p, c = plat.get(rid), cpu.get(rid)
        assert (w["platform"], w["function_name"], w["vm_id"]) == (
            (p.platform, p.function_name, p.vm_id) if p else (None, None, None))
        assert (w["cpu_type"], w["cpu_cores"]) == ((c.cpu_type, c.cpu_cores) if c else (None, None))
        assert (w["cpu_user_ms"], w["context_switches"], w["delta_error"]) == (
            cd[rid].cpu_user_ms, cd[rid].context_switches, cd[rid].delta_error)
        assert (w["page_faults"], w["major_page_faults"]) == (md[rid].page_faults, md[rid].major_page_faults)
