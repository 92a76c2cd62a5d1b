"""Overlap kept current as runs land equals overlap over all runs at once."""

from __future__ import annotations

import os
import random

from runscope.operators.overlap import runtime_overlap
from runscope.sources.run_files import RUN_SCHEMA
from runscope.streaming.overlap_window import current_overlap, start_overlap_window

HOUR = 3_600_000


def made_up_runs():
    rng = random.Random(8)
    runs = []
    for k in range(260):
        start = 1_767_000_000_000 + rng.randrange(12 * 24 * HOUR) if k % 3 else 1_767_000_000_000 + rng.randrange(5000)
        length = rng.choice([200, 5000, 5000, HOUR, 30 * HOUR, 900 * HOUR, 0, -40])
        runs.append({"record_id": k, "version": "1" if k % 17 else None, "function_name": rng.choice(["f", "f", "g", None]), "start_time": start, "end_time": None if k % 29 == 0 else start + length})
    return runs


def land(spark, rows, landing):
    full = [tuple(r.get(c) for c in RUN_SCHEMA.names) for r in rows]
    spark.createDataFrame(full, RUN_SCHEMA).coalesce(2).write.mode("append").parquet(landing)


def test_any_landing_order_gives_the_batch_result(spark, tmp_path):
    runs = made_up_runs()
    whole = spark.createDataFrame([(r["record_id"], r["function_name"], r["start_time"], r["end_time"]) for r in runs if r["version"]], "record_id long, function_name string, start_time long, end_time long")
    expected = {tuple(r) for r in runtime_overlap(whole, ["function_name"]).select("record_id", "function_name", "runtime_overlap").collect()}
    random.Random(2).shuffle(runs)
    landing, work, written = str(tmp_path / "landing"), str(tmp_path / "work"), {}
    # Some files land twice, in a later delivery.
    for part in (runs[:120], runs[100:121], runs[121:]):
        land(spark, part, landing)
        start_overlap_window(spark, landing, work, max_files=2).awaitTermination()
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for t in ("intervals", "shared") for d, _, names in os.walk(f"{work}/{t}") for f in names if f.startswith("part-")}
        # What was stored before stays as it is.
        assert written.items() <= files.items()
        written = files
    found = [tuple(r) for r in current_overlap(spark, work).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[2] > 0 for r in found)


def test_nothing_landed(spark, tmp_path):
    assert current_overlap(spark, str(tmp_path)).collect() == []
