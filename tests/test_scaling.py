"""Bursts, rests and neighbours of runs at their limits, on hand-made runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from runscope.functions.numeric import half_up_ratio
from runscope.operators.scaling import bursts, rest_band, with_neighbours


def made_up_runs(spark, spans):
    rows = [(k, None, s, e, "c", 7, 1 if k == 0 else 0, 10.0 * k) for k, (s, e) in enumerate(spans)]
    return spark.createDataFrame(rows, "record_id long, fn string, start_time long, end_time long, uuid string, vm_uptime long, new_container int, runtime double")


def test_a_pause_of_exactly_the_limit_parts_bursts(spark):
    # The run of no length is never active; one that ends before it starts and one without an end are left out.
    runs = made_up_runs(spark, [(0, 100), (0, 300), (100, 200), (5299, 5299), (10299, 10300), (9, 5), (4, None)])
    found = bursts(runs, ["fn"]).orderBy("burst_start").select("burst_start", "burst_end", "runs", "peak", "containers", "cold_starts", "avg_runtime").collect()
    assert [tuple(r) for r in found] == [(0, 5299, 4, 2, 1, 1, 15.0), (10299, 10300, 1, 1, 1, 0, 40.0)]


def test_neighbours_share_time(spark):
    runs = made_up_runs(spark, [(0, 10), (10, 20), (5, 15), (0, 10), (12, 12), (30, 40)])
    found = {r.record_id: r.neighbours for r in with_neighbours(runs, "vm_uptime", ["fn"]).collect()}
    assert found == {0: 2, 1: 1, 2: 3, 3: 2, 5: 0}


def test_bands_of_rest_include_their_lower_limit(spark):
    rests = [None, -1, 0, 299_999, 300_000, 900_000, 2_699_999, 2_700_000]
    found = [r.band for r in spark.createDataFrame([(x,) for x in rests], "rest long").coalesce(1).select(rest_band(F.col("rest")).alias("band")).collect()]
    assert found == ["first", "busy", "under 5", "under 5", "5 to 15", "15 to 45", "15 to 45", "45 and over"]


def test_halves_round_away_from_zero(spark):
    pairs = [(1, 200), (-1, 200), (1, -200), (-1, -200), (49, 10_000), (7, 0), (0, 5), (10**20, 3)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string").coalesce(1)
    ratio = half_up_ratio(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"))
    found = [None if r.x is None else str(r.x) for r in df.select(ratio.alias("x")).collect()]
    assert found == ["0.01", "-0.01", "-0.01", "0.01", "0.00", None, "0.00", "33333333333333333333.33"]
