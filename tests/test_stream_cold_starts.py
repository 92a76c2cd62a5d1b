"""Cold starts kept current as runs land equal those over all runs at once."""

from __future__ import annotations

import os
import random

import pytest

from runscope.operators.ordered import cold_starts
from runscope.sources.run_files import RUN_SCHEMA
from runscope.streaming.cold_starts import FOLDERS, add_batch, current_cold_starts, start_cold_starts


def made_up_runs():
    """Runs made up for the test: one busy container, ties and unknown times."""
    rng = random.Random(4)
    runs = []
    for k in range(240):
        start = None if k % 31 == 0 else rng.randrange(90)
        uuid = None if k % 19 == 0 else "busy" if k % 3 == 0 else f"c{rng.randrange(12)}"
        runs.append({"record_id": k, "version": "1" if k % 17 else None, "uuid": uuid, "start_time": start, "file_path": f"f{k % 5}", "new_container": rng.choice([0, 1, None])})
    return runs


def land(spark, rows, landing):
    full = [tuple(r.get(c) for c in RUN_SCHEMA.names) for r in rows]
    spark.createDataFrame(full, RUN_SCHEMA).coalesce(2).write.mode("append").parquet(landing)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_landing_order_gives_the_batch_result(spark, tmp_path, seed):
    runs = made_up_runs()
    columns = ["record_id", "uuid", "start_time", "file_path", "new_container"]
    valid = [tuple(r[c] for c in columns) for r in runs if r["version"]]
    whole = spark.createDataFrame(valid, "record_id long, uuid string, start_time long, file_path string, reported_new_container int")
    names = ["record_id", "uuid", "invocation", "new_container", "reported_new_container"]
    expected = sorted(tuple(r) for r in cold_starts(whole).select(*names).collect())
    random.Random(seed).shuffle(runs)
    landing, work, written = str(tmp_path / "landing"), str(tmp_path / "work"), {}
    # Some files land twice, in a later delivery; the last holds a single run.
    for part in (runs[:110], runs[90:239], runs[239:]):
        land(spark, part, landing)
        start_cold_starts(spark, landing, work, max_files=2).awaitTermination()
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{work}/calls") for f in fs if f.startswith("part-")}
        assert written.items() <= files.items()
        written = files
    assert sorted(tuple(r) for r in current_cold_starts(spark, work).select(*names).collect()) == expected


def test_a_batch_adds_few_files(spark, tmp_path):
    calls = spark.range(3000).selectExpr("id as record_id", "concat('c', id % 900) as uuid", "id as start_time", "'f' as file_path", "0 as reported_new_container")
    # As in streams that keep state, which run without adaptive execution.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        add_batch(calls, 0, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = [f for _, _, names in os.walk(tmp_path / "calls") for f in names if f.startswith("part-")]
    assert len(files) <= FOLDERS + 8


def test_nothing_landed(spark, tmp_path):
    assert current_cold_starts(spark, str(tmp_path)).collect() == []
