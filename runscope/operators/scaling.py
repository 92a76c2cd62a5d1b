"""How platforms scale and share: bursts of calls, rested functions and hosts
that several runs use at once.

All three follow runs through time. Runs that begin or end at one instant are
handled together, so ties need no order, and the sliced running aggregates
spread a function or host with very many runs over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.operators.running import running_aggregates

# Milliseconds without a run that part two bursts: the pause between iterations.
BURST_PAUSE_MS = 5000

MINUTE_MS = 60_000
# Bands of rest before a call: lower limit in minutes, name.
REST_BANDS = ((0, "under 5"), (5, "5 to 15"), (15, "15 to 45"), (45, "45 and over"))


def bursts(runs: DataFrame, by: Sequence[str], pause_ms: int = BURST_PAUSE_MS) -> DataFrame:
    """Per burst of calls within a group of `by` (nulls are values): its span,
    runs, the most runs active at one instant, and what the platform used.

    A burst begins with a run that starts at least `pause_ms` after every
    earlier run has ended. Runs need both times and must not end before they
    start; others are left out. A run is active from its start up to, but not
    at, its end, so runs without length are never active."""
    by = list(by)
    used = runs.where(F.col("end_time") >= F.col("start_time"))
    ends = F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("d"), F.col("end_time").alias("reach")),
        F.struct(F.col("end_time").alias("t"), F.lit(-1).alias("d"), F.lit(None).cast("long").alias("reach")),
    )
    instants = used.select(*by, F.explode(ends).alias("e")).groupBy(*by, F.col("e.t").alias("t")).agg(
        F.sum("e.d").alias("change"), F.max("e.reach").alias("reach")
    )
    order = [F.col("t")]
    swept = running_aggregates(instants, by, order, {"active": ("sum", F.col("change")), "busy_until": ("max", F.col("reach"))}, exclusive=True)
    opens = F.col("reach").isNotNull() & F.coalesce(F.col("t") - F.col("busy_until") >= pause_ms, F.lit(True))
    swept = swept.select(*by, "t", "reach", (F.coalesce("active", F.lit(0)) + F.col("change")).alias("active"), F.when(opens, F.col("t")).alias("opened"))
    # The last opening so far is the burst that an instant belongs to.
    placed = running_aggregates(swept, by, order, {"burst_start": ("max", F.col("opened"))})

    burst = [*by, "burst_start"]
    peaks = placed.groupBy(*burst).agg(F.max("active").alias("peak"))
    starts = placed.where("reach is not null").select(*(F.col(c).alias(f"_{c}") for c in by), F.col("t").alias("_t"), "burst_start")
    same = used["start_time"] == starts["_t"]
    for c in by:
        same &= used[c].eqNullSafe(starts[f"_{c}"])
    found = used.join(starts, same).groupBy(*burst).agg(
        F.max("end_time").alias("burst_end"),
        F.count("*").alias("runs"),
        F.count_distinct("uuid").alias("containers"),
        F.count_distinct("vm_uptime").alias("hosts"),
        F.count_if(F.col("new_container") == 1).alias("cold_starts"),
        F.avg("runtime").alias("avg_runtime"),
    )
    peaks = peaks.select(*(F.col(c).alias(f"_{c}") for c in burst), "peak")
    same = found["burst_start"] == peaks["_burst_start"]
    for c in by:
        same &= found[c].eqNullSafe(peaks[f"_{c}"])
    return found.join(peaks, same).select(*burst, "burst_end", "runs", "peak", "containers", "hosts", "cold_starts", "avg_runtime")


def rest_band(rest: Column) -> Column:
    """Name of the band that a rest in ms falls into; null: no call before."""
    band = F.when(rest.isNull(), "first").when(rest < 0, "busy")
    for lower, name in reversed(REST_BANDS):
        band = band.when(rest >= lower * MINUTE_MS, name)
    return band


def calls_after_rest(runs: DataFrame, deployment: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per `by` (columns of `deployment`) and band of rest: calls, how many of
    them were cold starts (`new_container` = 1) and their mean `latency`.

    A call's rest is the time from the last end of all runs of its deployment
    that started earlier; it is negative while one is running."""
    deployment = list(deployment)
    timed = runs.where("start_time is not null and end_time is not null")
    instants = timed.groupBy(*deployment, "start_time").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("new_container") == 1).alias("cold_runs"),
        F.sum("latency").alias("latency"),
        F.count("latency").alias("timed_runs"),
        F.max("end_time").alias("reach"),
    )
    swept = running_aggregates(instants, deployment, [F.col("start_time")], {"busy_until": ("max", F.col("reach"))}, exclusive=True)
    banded = swept.withColumn("band", rest_band(F.col("start_time") - F.col("busy_until")))
    cold, all_runs = F.sum("cold_runs"), F.sum("runs")
    return banded.groupBy(*by, "band").agg(
        all_runs.alias("runs"),
        cold.alias("cold_runs"),
        (cold / all_runs).alias("cold_share"),
        F.try_divide(F.sum("latency").cast("double"), F.sum("timed_runs")).alias("avg_latency"),
    )


def with_neighbours(runs: DataFrame, host: str, keep: Sequence[str]) -> DataFrame:
    """Per run with a host and a positive length: the columns `keep` and
    `neighbours`, the other runs on its host that share time with it.

    Those are the runs that started before it ended, less the ones that had
    ended when it started, and less itself. Both counts come from one sweep."""
    timed = runs.where(F.col(host).isNotNull() & (F.col("end_time") > F.col("start_time")))
    kept = F.struct(*keep)
    # At one instant ends come first: runs that only touch share no time.
    ends = F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("begins"), kept.alias("run")),
        F.struct(F.col("end_time").alias("t"), F.lit(0).alias("begins"), F.lit(None).alias("run")),
    )
    events = timed.select("record_id", host, F.explode(ends).alias("e")).select("record_id", host, "e.*")
    counts = {"begun": ("sum", F.col("begins").cast("long")), "ended": ("sum", (1 - F.col("begins")).cast("long"))}
    swept = running_aggregates(events, [host], [F.col("t"), F.col("begins"), F.col("record_id")], counts)
    met = F.when(F.col("begins") == 1, -F.col("ended")).otherwise(F.col("begun"))
    per_run = swept.groupBy("record_id").agg((F.sum(met) - 1).alias("neighbours"), F.max("run").alias("run"))
    return per_run.select("record_id", "run.*", "neighbours")


def host_contention(runs: DataFrame, host: str = "vm_uptime", by: Sequence[str] = ("function_name", "function_memory")) -> DataFrame:
    """Per function and memory size (nulls are values) and number of
    neighbours: runs, their mean runtime and CPU steal, and the mean runtime
    over that of runs that had their host to themselves."""
    found = with_neighbours(runs, host, [*by, "runtime", "cpu_steal_ms"])
    means = found.groupBy(*by, "neighbours").agg(
        F.count("*").alias("runs"), F.avg("runtime").alias("avg_runtime"), F.avg("cpu_steal_ms").alias("avg_cpu_steal_ms")
    )
    alone = means.where("neighbours = 0").select(*(F.col(c).alias(f"_{c}") for c in by), F.col("avg_runtime").alias("alone"))
    same = F.lit(True)
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    slowdown = F.try_divide("avg_runtime", "alone")
    return means.join(alone, same, "left").select(*by, "neighbours", "runs", "avg_runtime", "avg_cpu_steal_ms", slowdown.alias("slowdown"))
