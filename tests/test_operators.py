"""Operators on small hand-made tables, with odd rows, checked against values
worked out by hand or against brute-force versions."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from runscope.functions.numeric import avg_exact
from runscope.operators import analysis, pipelines, purge, tenancy
from runscope.operators.combine import once_per_record
from runscope.operators.ordered import container_lifetime
from runscope.operators.overlap import concurrency_peak, runtime_overlap
from runscope.operators.running import positions, running_aggregates

D = Decimal
INTERVALS = "record_id long, function_name string, start_time long, end_time long"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_overlap_worked_example(spark):
    data = [(1, "f", 0, 100), (2, "f", 50, 150), (3, "f", 0, 100), (4, "f", 150, 200), (5, "f", 60, 60),
            (6, "g", 0, 100), (7, "f", 120, 90), (8, "f", None, 100)]
    df = spark.createDataFrame(data, INTERVALS)
    by_fn = dict(rows(runtime_overlap(df, ["function_name"]), "record_id", "runtime_overlap"))
    assert by_fn == {1: D("1.50"), 2: D("1.00"), 3: D("1.50"), 4: D("0.00"), 5: D("0.00"), 6: D("0.00"),
                     7: D("0.00"), 8: D("0.00")}
    all_runs = dict(rows(runtime_overlap(df, []), "record_id", "runtime_overlap"))
    assert all_runs == {1: D("2.50"), 2: D("1.50"), 3: D("2.50"), 4: D("0.00"), 5: D("0.00"), 6: D("2.50"),
                        7: D("0.00"), 8: D("0.00")}


def _brute_overlap(data, keyed):
    good = [r for r in data if r[2] is not None and r[3] is not None and r[3] > r[2]]
    out = {}
    for rid, fn, s, e in data:
        if s is None or e is None or e <= s:
            out[rid] = D("0.00")
            continue
        shared = sum(max(0, min(e, b[3]) - max(s, b[2])) for b in good if b[0] != rid and (not keyed or b[1] == fn))
        out[rid] = (D(shared) / D(e - s)).quantize(D("0.01"), rounding="ROUND_HALF_EVEN")
    return out


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_overlap_equals_all_pairs(spark, slices):
    rnd = random.Random(slices)
    data = []
    for i in range(300):
        s = rnd.randint(0, 2000)
        e = s + rnd.choice([0, 1, 5, 50, 400, -3])
        fn = rnd.choice(["a", "b", None, "a"])
        data.append((i, fn, s if rnd.random() > 0.03 else None, e))
    # One key holds most rows and many share the same instants.
    data += [(1000 + i, "a", 700, 900) for i in range(40)]
    df = spark.createDataFrame(data, INTERVALS).repartition(5)
    for keyed in (True, False):
        got = dict(rows(runtime_overlap(df, ["function_name"] if keyed else [], slices=slices),
                        "record_id", "runtime_overlap"))
        assert got == _brute_overlap(data, keyed)


def test_concurrency_peak(spark):
    data = [(1, "f", 0, 10), (2, "f", 5, 15), (3, "f", 10, 20), (4, "f", 12, 13), (5, "g", 0, 1), (6, "g", 1, 2),
            (7, None, 3, 3)]
    got = rows(concurrency_peak(spark.createDataFrame(data, INTERVALS), ["function_name"], slices=3),
               "function_name", "peak", "peak_at", "runs")
    assert got == [("f", 3, 12, 4), ("g", 1, 0, 2)]


@pytest.mark.parametrize("slices", [1, 4])
def test_positions_equal_row_number(spark, slices):
    rnd = random.Random(7)
    data = [(i, rnd.choice(["x", "y", None]), rnd.choice([None, 1, 2, 2, 3]), f"p{rnd.randint(0, 9)}")
            for i in range(400)]
    df = spark.createDataFrame(data, "record_id long, g string, t long, path string")
    order = [F.col("t").isNull(), F.col("t"), F.col("path"), F.col("record_id")]
    got = positions(df, ["g"], order, slices=slices)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows(got, "record_id", "position") == rows(want, "record_id", "position")


def test_running_max_exclusive(spark):
    data = [(1, "c", 0, 10), (2, "c", 5, 8), (3, "c", 30, 40), (4, "c", 35, 36), (5, "d", 0, 5)]
    df = spark.createDataFrame(data, "record_id long, uuid string, start_time long, end_time long")
    out = running_aggregates(df, ["uuid"], [F.col("start_time"), F.col("record_id")],
                             {"busy": ("max", F.col("end_time"))}, exclusive=True, slices=2)
    assert rows(out, "record_id", "busy") == [(1, None), (2, 10), (3, 10), (4, 40), (5, None)]


def test_container_lifetime(spark):
    data = [(1, "c", 0, 10, "e1", "a"), (2, "c", 5, 8, "e1", "b"), (3, "c", 30, 40, "e2", "c"),
            (4, "d", 0, 5, "e1", "d"), (5, None, 0, 5, "e1", "e"), (6, "c", None, 50, "e3", "f")]
    df = spark.createDataFrame(data, "record_id long, uuid string, start_time long, end_time long, experiment string,"
                                     " file_path string")
    got = rows(container_lifetime(df), "uuid", "uses", "first_start", "last_end", "span_ms", "max_idle_ms",
               "experiments")
    assert got == [("c", 3, 0, 40, 40, 20, 2), ("d", 1, 0, 5, 5, 0, 1)]


def test_exact_mean_half_even(spark):
    df = spark.createDataFrame(
        [("a", 0.12), ("a", 0.13), ("b", 0.13), ("b", 0.14), ("c", 10.0), ("c", None), ("c", 20.0), ("d", None),
         ("e", -0.12), ("e", -0.13)],
        "k string, v double",
    )
    got = dict(rows(df.groupBy("k").agg(avg_exact("v").alias("m")), "k", "m"))
    assert got == {"a": D("0.12"), "b": D("0.14"), "c": D("15.00"), "d": None, "e": D("-0.12")}


def test_runs_without_container_spread_over_tasks(spark):
    runs = spark.range(8000).selectExpr("id as record_id", "if(id % 100 = 0, concat('c', id), null) as uuid", "id as end_time", "'f' as file_path")
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        dealt = purge.purge_flags(runs).where("not duplicate").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in dealt) == 8000
    assert max(r["count"] for r in dealt) < 2000


def test_purge_rules_judge_unpurged_runs(spark):
    data = [(1, "a", "bash", 256, 1, "p1"), (2, "a", "python", 256, 2, "p2"), (3, "b", "python", 128, 3, "p3"),
            (4, "b", "bash", 512, 4, "p4"), (5, None, "python", 512, 5, "p5"), (6, "c", "BASH", 256, 6, "p6")]
    df = spark.createDataFrame(data, "record_id long, uuid string, lang string, function_memory int, end_time long,"
                                     " file_path string")
    flagged = purge.purge_flags(df, {"lang": "bash", "function_memory": "128"})
    assert rows(purge.purge(flagged), "record_id") == [(5,)]
    counts = purge.report_counts(flagged, ["lang"]).first()
    # Run 4 is both a repeated container and invalid: removed once, two rule hits.
    assert (counts.successful_runs, counts.removed_runs, counts.rule_hits) == (6, 5, 6)


def test_tenancy_labels(spark):
    data = [(1, "vm1", 1, "X", 1, "a"), (2, "vm1", 1, "Y", 2, "b"), (3, "vm1", 2, "Y", 3, "c"),
            (4, "vm2", 1, None, 1, "d"), (5, None, 1, "X", 1, "e")]
    df = spark.createDataFrame(data, "record_id long, vm_id string, iteration int, cpu_type string, end_time long,"
                                     " file_path string")
    assert rows(tenancy.tenancy(df), "record_id", "z_tenancy") == [(1, "X - 3"), (2, "X - 3"), (3, "X - 3"),
                                                                   (4, "None - 1")]
    per_it = tenancy.tenancy(df, F.concat("vm_id", F.lit("["), F.col("iteration").cast("string"), F.lit("]")),
                             "vm_iteration")
    assert rows(per_it, "record_id", "vm_iteration", "z_tenancy") == [
        (1, "vm1[1]", "X - 2"), (2, "vm1[1]", "X - 2"), (3, "vm1[2]", "Y - 1"), (4, "vm2[1]", "None - 1")]


def test_stage_totals_restart_after_null(spark):
    data = [(1, 0, 0, 0, 10, 10.0, "a"), (2, 0, 0, 0, 20, 20.0, "b"), (3, 0, 0, 0, 30, 30.0, "c"),
            (4, 0, 1, 0, 10, 10.0, "a"), (5, 0, 1, 0, 20, None, "b"), (6, 0, 1, 0, 30, 30.0, "c"),
            (7, 0, 1, 0, 40, 0.005, "d")]
    df = spark.createDataFrame(data, "record_id long, iteration int, run_id int, thread_id int, pipeline_stage int,"
                                     " runtime double, file_path string")
    out = pipelines.stage_running_totals(df, {"total": "runtime"})
    assert rows(out, "record_id", "total") == [(1, D("10.00")), (2, D("30.00")), (3, D("60.00")), (4, D("10.00")),
                                                (5, None), (6, D("30.00")), (7, D("30.00"))]


def test_stage_inputs_rename(spark):
    data = [(1, 0, 0, 0, 1, '{"x": 0}', {"message": "m", "a": "1"}, "p1"),
            (2, 0, 0, 0, 2, '{"name": "n", "a": 2}', None, "p2"),
            (3, 0, 0, 0, 3, "not json", {"k": "v"}, "p3")]
    df = spark.createDataFrame(data, "record_id long, iteration int, run_id int, thread_id int, pipeline_stage int,"
                                     " payload string, attrs map<string,string>, file_path string")
    got = {r.record_id: r.stage_input for r in pipelines.stage_inputs(df, {"message": "name"}).collect()}
    assert got[1] == {"x": "0"}
    assert got[2] == {"message": "m", "a": "2", "name": "m"}
    assert got[3] == {}


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(3)
    data = [("hot", float(rnd.choice([5, 5, 5, 7, 9, 11]))) for _ in range(500)]
    data += [("g2", float(rnd.randint(0, 1000)) / 4) for _ in range(37)] + [("one", 3.5), ("none", None)]
    df = spark.createDataFrame(data, "fn string, runtime double")
    out = {r.fn: r for r in analysis.exact_percentiles(df, ["fn"], "runtime", {"p50": 0.5, "p90": 0.9,
                                                                               "p99": 0.99}).collect()}
    for g in ("hot", "g2", "one"):
        v = np.array([x for k, x in data if k == g and x is not None])
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert getattr(out[g], name) == pytest.approx(float(np.percentile(v, p * 100)), rel=1e-12)
        assert out[g].n == len(v)
    assert out["one"].stddev is None
    assert out["none"].n == 0 and out["none"].p50 is None


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 5, 9.99, 10, 10]], "runtime double")
    got = rows(analysis.histogram(df, "runtime", 10), "bin", "runs")
    assert got == [(1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (6, 1), (7, 0), (8, 0), (9, 0), (10, 3)]
    flat = spark.createDataFrame([(4.0,), (4.0,)], "runtime double")
    assert rows(analysis.histogram(flat, "runtime"), "bin", "runs")[0] == (1, 2)


def test_welch_t(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0]
    data = [("f", "python", x) for x in a] + [("f", "java", x) for x in b] + [("g", "python", 1.0), ("g", "java", 1.0)]
    r = analysis.welch_t(spark.createDataFrame(data, "fn string, lang string, runtime double"), "fn", "lang",
                         "python", "java", "runtime").collect()
    assert len(r) == 1
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    t = (np.mean(a) - np.mean(b)) / np.sqrt(va / 4 + vb / 3)
    assert r[0].t == pytest.approx(t)


def test_linear_model_recovers_plane(spark):
    rnd = random.Random(11)
    data = []
    for i in range(60):
        u, k = rnd.uniform(0, 100), rnd.uniform(0, 50)
        data.append(("f", 3.0 + 2.0 * u + 0.5 * k, u, k, 2 * u, 1024))
    df = spark.createDataFrame(data, "function_name string, runtime double, a double, b double, c double,"
                                     " function_memory int")
    model = analysis.fit_linear(df, "function_name", "runtime", ["a", "b", "c"])
    q = analysis.model_quality(df, model, "function_name", "runtime", ["a", "b", "c"]).first()
    # The third feature is collinear with the first; fitted values are still exact.
    assert q.mape == pytest.approx(0.0, abs=1e-8)
    assert q.cost_error == pytest.approx(0.0, abs=1e-12)


def test_union_iterations_and_fold_output(spark):
    from runscope.functions.json_maps import fold_output
    from runscope.operators.combine import combine_iterations

    it = [spark.createDataFrame([(i, "vm")], "record_id long, vm_id string") for i in range(3)]
    out = combine_iterations([it[0], None, it[2]], warmup=1)
    assert rows(out, "record_id", "iteration", "vm_iteration") == [(2, 2, "vm[2]")]
    df = spark.createDataFrame([({"a": "1"}, '{"a": 2, "b": "x"}'), (None, "plain text"), ({"a": "1"}, None)],
                               "attrs map<string,string>, out string")
    got = [r.m for r in df.select(fold_output(F.col("attrs"), F.col("out")).alias("m")).collect()]
    assert got == [{"a": "2", "b": "x"}, {"standard_output": "plain text"}, {"a": "1"}]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 60)),
                          st.integers(-5, 40)), min_size=1, max_size=40))
def test_overlap_property(spark, intervals):
    data = [(i, fn, s, None if s is None else s + d) for i, (fn, s, d) in enumerate(intervals)]
    df = spark.createDataFrame(data, INTERVALS)
    for keyed in (True, False):
        got = dict(rows(runtime_overlap(df, ["function_name"] if keyed else [], slices=3), "record_id",
                        "runtime_overlap"))
        assert got == _brute_overlap(data, keyed)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
                          st.integers(-80000, 80000).map(lambda i: i / 8),
                          st.integers(-100000, 100000).map(lambda i: i / 1000)), min_size=1, max_size=200))
def test_round_binary_matches_float_rounding(spark, values):
    from runscope.functions.numeric import round_binary

    values = values + [2.675, 679.125, -0.125, 0.5, 1.5, 2.5, 0.0, 1e-5, 0.0009, 123456.785]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_binary(F.col("x"), 0).alias("r0"), round_binary(F.col("x"), 2).alias("r2"),
                    round_binary(F.col("x"), 3).alias("r3")).collect()
    for r in got:
        assert r.r2 == round(r.x, 2) and r.r3 == round(r.x, 3) and r.r0 == float(round(r.x)), r


def test_records_without_an_id_all_stay(spark):
    runs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")], "record_id long, uuid string")
    assert sorted((r.record_id or 0, r.uuid) for r in once_per_record(runs).collect()) == [(0, "b"), (0, "b"), (1, "a"), (2, "c")]
