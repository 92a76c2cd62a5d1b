"""Interval overlap between runs, as a sweep over start and end events.

For run a on [s, e] the overlap is the time other runs spent running inside
[s, e], summed, over its length L = e - s. Comparing every pair of runs is
quadratic; instead each run emits a start and an end event, and the running
sums over events in time order give, at any instant t,

    A(t) = integral of the number of active runs up to t = t * P1(t) - P2(t)

with P1 = (starts - ends) so far and P2 = (sum of start times - sum of end
times) so far. Then overlap(a) = (A(e) - A(s) - L) / L. Events that share an
instant contribute zero to A there, so ties need no special order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.numeric import INT_DEC, half_even_ratio
from runscope.operators.running import running_aggregates


def _valid_interval(start: str, end: str) -> Column:
    """Runs that give and get overlap: known times and positive length."""
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))


def runtime_overlap(
    runs: DataFrame,
    by: Sequence[str] = (),
    *,
    start: str = "start_time",
    end: str = "end_time",
    out: str = "runtime_overlap",
    slices: int | None = None,
) -> DataFrame:
    """Adds `out`: decimal(38,2) overlap ratio, rounded half to even. Runs with an
    unknown, zero or negative length give and get 0. `by` limits overlap to runs
    with equal (null-safe) values of those columns."""
    by = list(by)
    good = runs.filter(_valid_interval(start, end)).select("record_id", *by, start, end)
    s, e = F.col(start), F.col(end)
    events = good.select(
        "record_id",
        *by,
        F.explode(
            F.array(
                F.struct(s.alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("w1"), s.cast(INT_DEC).alias("w2")),
                F.struct(e.alias("t"), F.lit(2).alias("kind"), F.lit(-1).alias("w1"), (-e).cast(INT_DEC).alias("w2")),
            )
        ).alias("ev"),
        (e - s).alias("len"),
    ).select("record_id", *by, "len", "ev.*")
    swept = running_aggregates(
        events,
        by,
        [F.col("t"), F.col("record_id"), F.col("kind")],
        {"p1": ("sum", F.col("w1").cast("long")), "p2": ("sum", F.col("w2"))},
        slices=slices,
    )
    area = (F.col("t").cast(INT_DEC) * F.col("p1").cast(INT_DEC) - F.col("p2")).cast(INT_DEC)
    per_run = swept.groupBy("record_id").agg(
        F.sum(F.when(F.col("kind") == 2, area).otherwise(-area)).alias("_both"),
        F.first("len").alias("_len"),
    )
    ratio = per_run.select(
        "record_id",
        half_even_ratio(F.col("_both") - F.col("_len").cast(INT_DEC), F.col("_len")).alias("_ov"),
    )
    joined = runs.join(ratio, "record_id", "left")
    return joined.withColumn(out, F.coalesce(F.col("_ov"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")).drop(
        "_ov"
    )


def shared_time(runs: DataFrame, is_new: Column, by: Sequence[str] = (), *, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """What new runs change: per `record_id`, `shared` is the time (summed, in
    the unit of the times) that a new run shares with all other runs, and that
    any other run shares with new ones. All runs need a positive length.

    One sweep gives both, since the area under the new runs alone and that under
    all runs are sums over the same events."""
    by = list(by)
    ends = F.explode(F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("w")), F.struct(F.col(end).alias("t"), F.lit(-1).alias("w"))))
    events = runs.select("record_id", *by, is_new.alias("new"), (F.col(end) - F.col(start)).alias("len"), ends.alias("ev")).select("record_id", *by, "new", "len", "ev.*")
    weight, time = F.col("w").cast("long"), F.col("t").cast(INT_DEC) * F.col("w")
    sums = {"p1": ("sum", weight), "p2": ("sum", time), "n1": ("sum", F.when(F.col("new"), weight).otherwise(0)), "n2": ("sum", F.when(F.col("new"), time).otherwise(0))}
    swept = running_aggregates(events, by, [F.col("t"), F.col("record_id"), F.desc("w")], sums)
    area = lambda p, q: F.col("t").cast(INT_DEC) * F.col(p).cast(INT_DEC) - F.col(q)
    seen = F.when(F.col("new"), area("p1", "p2")).otherwise(area("n1", "n2")).cast(INT_DEC)
    # A run's own time lies in the area that it is compared with only if it is new.
    own = F.when(F.first("new"), F.first("len")).otherwise(0).cast(INT_DEC)
    return swept.groupBy("record_id").agg((F.sum(-F.col("w") * seen) - own).cast(INT_DEC).alias("shared"))


def concurrency_peak(
    runs: DataFrame,
    by: Sequence[str],
    *,
    start: str = "start_time",
    end: str = "end_time",
    slices: int | None = None,
) -> DataFrame:
    """Per group: the most runs active at one instant (active on [start, end)),
    the earliest instant it is reached, and the runs used."""
    by = list(by)
    good = runs.filter(_valid_interval(start, end))
    events = good.select(
        *by,
        F.explode(F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("d")),
                          F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")))).alias("ev"),
    ).select(*by, "ev.*")
    # Net change per instant first: ends and starts at the same instant cancel.
    per_instant = events.groupBy(*by, "t").agg(F.sum("d").alias("d"))
    active = running_aggregates(per_instant, by, [F.col("t")], {"active": ("sum", F.col("d").cast("long"))}, slices=slices)
    peaks = active.groupBy(*by).agg(F.max(F.struct(F.col("active"), (-F.col("t")).alias("neg_t"))).alias("_pk"))
    counts = good.groupBy(*by).agg(F.count(F.lit(1)).alias("runs"))
    res = peaks.select(*by, F.col("_pk.active").alias("peak"), (-F.col("_pk.neg_t")).alias("peak_at"))
    cond = [res[c].eqNullSafe(counts[c]) for c in by]
    return res.join(counts, cond, "inner").select(*[res[c] for c in by], "peak", "peak_at", "runs")
